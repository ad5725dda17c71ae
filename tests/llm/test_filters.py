"""The filter audit against a plain walk through all orders, and the URL filter
against plain rules and held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from auditflow.llm.filter_audit import audit, positional_popcount
from auditflow.llm.url_filter import judge_urls


def test_positional_popcount_counts_every_bit():
    words = np.random.default_rng(1).integers(0, 1 << 32, 1001, np.uint32)
    for size in (0, 1, 2, 3, 4, 1001):
        expected = [sum(int(word) >> bit & 1 for word in words[:size]) for bit in range(32)]
        assert positional_popcount(words[:size]).tolist() == expected


def expected_audit(docs: list[tuple], labels: dict[int, tuple]) -> set[tuple]:
    failed = []
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                  100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search("[#$%&*|]", text),
                  any((other or "") == text and at is not None and i is not None and at < i for at, other, _ in docs))
        failed.append((part or "", {name for name, bad in zip("ABCDE", checks) if bad}, *labels.get(i, (0, 0))))
    out = set()
    for part in {row[0] for row in failed}:
        rows, steps, shares = [row for row in failed if row[0] == part], {}, Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone, left = [row for row in left if name in row[1]], [row for row in left if name not in row[1]]
                shares[name] += len(gone)
                steps["".join(order), step] = (
                    len(left), len(gone), sum(name in row[1] for row in rows) - len(gone),
                    sum(row[1] == {name} for row in rows), sum(row[2] for row in gone), sum(row[3] for row in gone))
        out |= {(part, order, step, *found, shares[order[step - 1]]) for (order, step), found in steps.items()}
    return out


def test_audit_equals_all_orders_in_turn(text_spark, texts):
    draw = random.Random(2)
    rows = [(i, text, draw.choice(["en", "fr", "", None])) for i, text in texts.items()]
    rows += [(i, " ".join(f"w{n}" for n in range(250)), "en") for i in range(100, 130)]  # copies that pass all but one
    rows += [(7, texts[7], "en"), (None, texts[7], "en"), (None, None, None)]
    labels = {i: (draw.randint(0, 1), draw.randint(0, 1)) for i in range(0, 130, 2)}
    docs = text_spark.createDataFrame([(*row, "clash", 1) for row in rows],
                                      "doc_id long, text string, lang string, digest string, failed int").repartition(3)
    marks = text_spark.createDataFrame([(i, *flags) for i, flags in labels.items()] * 2 + [(None, 1, 1)],
                                       "doc_id long, quality int, toxic int")
    found = [tuple(row) for row in audit(docs, marks).collect()]
    assert len(found) == len(set(found)) == 600 * 3
    assert set(found) == expected_audit(rows, labels)
    assert audit(docs.where("false"), marks).collect() == []


RULES = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}


def test_longest_rule_decides(text_spark):
    expected = {  # made-up URLs
        "http://a.Example.ORG/es/1?x=/": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/1#top": ("example.org", "/en/1", "org/", "allow"),
        "https://example.org": ("example.org", "", None, None), "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "ftp://x.com/de/://org/": ("x.com", "/de/://org/", "com/de/", "block"), "org/es/": ("", "", None, None),
        "http://x.com?a/de/": ("x.com", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
        "http://É.org/é é\n/" + "x" * 5000: ("É.org", "/é é\n/" + "x" * 5000, "org/", "allow")}
    urls = [*expected, *expected]
    pages = text_spark.createDataFrame([(i, url, "clash", 1) for i, url in enumerate(urls)], "page_id long, url string, host string, score int")
    rows = judge_urls(pages, RULES).collect()
    assert sorted(row["page_id"] for row in rows) == list(range(len(urls)))
    for row in rows:
        host, path, rule, verdict = expected[urls[row["page_id"]]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict or verdict is None and row["verdict"] in ("allow", "block")
    assert judge_urls(pages.where("false"), RULES).collect() == []
    assert {row["verdict"] for row in judge_urls(pages, {}).collect()} == {"allow"}


def test_classifier_learns_how_blocked_urls_are_written(text_spark):
    draw = random.Random(4)

    def made_up(blocked: bool) -> str:
        name = "".join(draw.choices("abcdefgh", k=6))
        if blocked:
            return f"http://{name}.example.net/" + "/".join(str(draw.randint(0, 9999)) for _ in range(4)) + "?a=1&b=2"
        return f"http://{name}.example.net/{name}/{draw.randint(0, 9)}" + draw.choice(["", "?page=2"])

    truth = {i: draw.random() < 0.4 for i in range(600)}
    urls = text_spark.createDataFrame([(i, made_up(blocked), blocked) for i, blocked in truth.items()],
                                      "page_id long, url string, blocked boolean")
    found = judge_urls(urls.where("page_id >= 300"), {}, labelled=urls.where("page_id < 300")).collect()
    assert sum((row["verdict"] == "block") == truth[row["page_id"]] for row in found) >= 0.97 * 300 and len(found) == 300
