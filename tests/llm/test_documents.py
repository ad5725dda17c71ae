"""Repeated passages, near-duplicates, quality rules and scores against plain
versions of their rules."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np

import corpus_pipeline
from auditflow.llm import near_duplicates, quality_rules, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def test_repeated_passages(docs, texts):
    seen, kept = set(), {}
    for i, text in sorted(texts.items()):
        own, gone = words(text), set()
        for at in range(len(own) - 19):
            window = tuple(own[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        kept[i] = [word for at, word in enumerate(own) if at not in gone]
    for row in repeated_passages.kept_words(docs, window=20).collect():
        expected = kept[row["doc_id"]]
        assert row["n_words"] - row["n_removed"] == len(expected)
        assert row["kept_sha256"] == hashlib.sha256(" ".join(expected).encode()).hexdigest()
    cut = repeated_passages.remove_repeats(docs, window=20)
    assert cut.columns == docs.columns
    assert {row["doc_id"]: words(row["text"]) for row in cut.collect()} == kept


def test_near_duplicates(docs, texts):
    def shingles(text):
        own = (text or "").encode().lower().split()
        return {tuple(own[at:at + 3]) for at in range(max(1, len(own) - 2))} if own else set()

    sets = {i: shingles(text) for i, text in texts.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if one == high else one for i, one in group.items()}
    for row in near_duplicates.near_duplicates(docs, length=3, percent=85).collect():
        i = row["doc_id"]
        assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(sets[i]), group[i], group[i] == i)


def test_repeated_rows_are_one_document(text_spark):
    # Made-up texts: 2 is just under the asked similarity to 1, 3 is equal to 1.
    words = [f"w{i}" for i in range(100)]
    texts = {1: words, 2: words[:88] + [f"x{i}" for i in range(12)], 3: words, 4: [f"y{i}" for i in range(60)]}
    rows = [(i, " ".join(text), "web") for i, text in texts.items() for _ in range(3)] + [(None, " ".join(words), "web")] * 2
    table = text_spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    found = Counter((row["doc_id"], row["component_id"], row["kept"])
                    for row in near_duplicates.near_duplicates(table, length=1, percent=80).collect())
    assert found == {(1, 1, True): 3, (2, 2, True): 3, (3, 1, False): 3, (4, 4, True): 3, (None, None, True): 2}
    left = corpus_pipeline.keep_one_of_each_group(text_spark, table, "")
    assert left.columns == table.columns
    assert Counter(row["doc_id"] for row in left.collect()) == {1: 1, 2: 1, 4: 1, None: 2}


def test_quality_statistics_and_rules(docs, texts):
    for row in quality_rules.assess(docs).collect():
        text = texts[row["doc_id"]] or ""
        own = words(text)
        windows = list(zip(own, own[1:], own[2:]))
        counts = Counter(windows)
        repeated = {at + i for at, window in enumerate(windows) if counts[window] > 1 for i in range(3)}
        lines = [line for line in text.split("\n") if words(line)]
        failed = len(own) < 50 or 100 * len(repeated) > 50 * len(own)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == failed and not (failed and row["kept"])


def test_outliers_are_rejected_and_usual_texts_stay(text_spark):
    # Made-up texts; every tenth is full of symbols.
    usual = " ".join(f"word{i}" for i in range(80))
    docs = text_spark.createDataFrame([(i, usual + (" #|$" * 40 if i % 10 == 0 else f" end{i}"), "en", "web")
                                       for i in range(100)], "doc_id long, text string, lang string, source string")
    kept = {row["doc_id"] for row in quality_rules.keep_good(docs).collect()}
    assert kept == {i for i in range(100) if i % 10}


def test_repeats_and_duplicate_lines_alone_are_rejected(text_spark):
    # Made-up texts of equal word lengths: of every 50, one repeats nearly half
    # of its words in a single line, and one repeats a line of two words.
    def text(i: int) -> str:
        own = [f"w{i:03}x{n:03}" for n in range(300)]
        if i % 50 == 1:
            own[230:] = own[:70]
        if i % 50 == 2:
            return " ".join(own) + "\nsame line" * 60
        return " ".join(own)

    docs = text_spark.createDataFrame([(i, text(i), "en", "web") for i in range(200)] * 2,
                                      "doc_id long, text string, lang string, source string")
    rows = quality_rules.assess(docs).collect()
    assert len(rows) == 400 and not any(row["base_failed"] for row in rows)
    assert {row["doc_id"] for row in rows if not row["kept"]} == {i for i in range(200) if i % 50 in (1, 2)}
