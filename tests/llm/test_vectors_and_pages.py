"""Nearest neighbours and web archives against brute force."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from auditflow.llm import nearest, warc


def test_nearest(text_spark):
    draw = random.Random(5)
    vectors = {i: [draw.gauss(0, 1) for _ in range(8)] for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 340)}  # many equal vectors
    odd = {400: None, 410: [], 420: [0.0] * 8, 430: [float("nan")] * 8, 440: [None] * 8, 450: [1.0] * 3}
    table = text_spark.createDataFrame([*vectors.items(), *odd.items()], "vec_id long, embedding array<double>")
    found = {(row["query_id"], row["rank"]): row["vec_id"]
             for row in nearest.nearest(table, F.col("vec_id") % 10 == 0, k=5).collect()}
    matrix = np.array(list(vectors.values()))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = {}
    for query in range(0, 340, 10):
        scores = np.round(matrix @ matrix[query], 12)
        order = [i for i in np.lexsort((np.arange(340), -scores)) if i != query][:5]
        expected |= {(query, rank): int(i) for rank, i in enumerate(order, 1)}
    assert found == expected
    assert nearest.nearest(table.where("vec_id < 0"), F.lit(True)).count() == 0


def test_neighbours_of_repeated_rows(text_spark):
    draw = random.Random(6)
    rows = [(i, [draw.gauss(0, 1) for _ in range(4)]) for i in range(60)]
    rows += [(i, rows[7][1]) for i in (60, 61)]
    rows += [(i, [draw.gauss(0, 1) for _ in range(4)]) for i in (0, 3, 3, 3, 8, 20)]  # more vectors of the same ids
    table = text_spark.createDataFrame(rows * 2 + rows[:9] * 6, "vec_id long, embedding array<double>").repartition(3)
    found = {(row["query_id"], row["rank"]): row["vec_id"]
             for row in nearest.nearest(table, F.col("vec_id") % 10 == 0, k=5).collect()}
    ids, matrix = np.array([i for i, _ in rows]), np.array([vector for _, vector in rows])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = {}
    for query in range(0, 61, 10):
        scores = np.round(matrix @ matrix[ids == query].T, 12).max(1)
        best = {i: scores[ids == i].max() for i in set(ids.tolist()) - {query}}
        expected |= {(query, rank): i for rank, i in enumerate(sorted(best, key=lambda i: (-best[i], i))[:5], 1)}
    assert found == expected


def test_archives(text_spark):
    # Made-up pages.
    pages = {1: ("http://www.a.example/x", "<p>é</p>"), 2: ("https://b.example", "<p>é</p>"), 3: (None, None),
             4: ("http://A.example:80/x?q#f", ""), 5: ("not a url [", "<p>other</p>"), 6: ("http://a.example/x", "<p>é</p>")}
    table = text_spark.createDataFrame([(i, *page) for i, page in pages.items()], "page_id long, url string, html string")
    index = warc.write_archives(table)
    keys = [(row["url_key"], row["captured_at"]) for row in index.collect()]
    assert keys == sorted(keys) and keys.count(keys[keys.index((warc.url_key("http://a.example/x"), keys[0][1]))]) == 2
    rows = {row["page_id"]: row for row in warc.read_archives(index).collect()}
    payloads = {i: (html or "").encode() for i, (_, html) in pages.items()}
    for i, payload in payloads.items():
        last = max(j for j, other in payloads.items() if other == payload)
        assert rows[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[i]["payload_bytes"] == len(payload)
        assert (rows[i]["record_type"], rows[i]["refers_to"]) == (("response", None) if i == last else ("revisit", last))
        assert bytes(rows[i]["payload"]) == (payload if i == last else b"")
    assert warc.read_archives(warc.write_archives(table.where("page_id < 0"))).count() == 0


def test_loser_tree_merges_runs():
    draw = random.Random(1)
    for n in range(9):
        runs = [sorted((draw.randint(0, 30),) for _ in range(draw.randint(0, 20))) for _ in range(n)]
        assert list(warc.LoserTree([iter(run) for run in runs])) == sorted(row for run in runs for row in run)
