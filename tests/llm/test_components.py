"""Components of chains, stars and rings, and the rounds that a chain takes."""

from __future__ import annotations

import random

from auditflow.llm import components as module


def test_long_chains_take_few_rounds(text_spark, monkeypatch):
    ids = list(range(1000))
    random.Random(1).shuffle(ids)
    shuffled = list(zip(ids, ids[1:]))
    ascending = [(i, i + 1) for i in range(2000, 3000)]
    star = [(5000, i) for i in range(5001, 5100)]
    ring = [(6000 + i, 6000 + (i + 1) % 7) for i in range(7)]
    rounds = []
    write = module.materialize
    monkeypatch.setattr(module, "materialize", lambda df, name: rounds.append(name) or write(df, name))
    links = text_spark.createDataFrame([*shuffled, *ascending, *star, *ring, (7, 7)], "a long, b long")
    found = {row["id"]: row["component"] for row in module.components(links).collect()}
    assert found == ({i: 0 for i in range(1000)} | {i: 2000 for i in range(2000, 3001)} | {i: 5000 for i in range(5000, 5100)}
                     | {i: 6000 for i in range(6000, 6007)})
    assert rounds.count("moves") <= 15
