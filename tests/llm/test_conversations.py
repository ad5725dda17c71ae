"""Openings of conversations against a plain count of all prefixes."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from auditflow.llm.conversation_trie import prefix_nodes

_SCHEMA = "conv_id long, turn int, role string, text string, depth string, node int"
_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def expected_nodes(convs: dict[int, tuple]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
        ends[turns].append(conv)
    out = set()
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        words = {other: len(re.findall(r"[^\x20\x09-\x0D]+", other[-1][1])) if other else 0 for other in below}
        inner = {other[:-1] for other in members if other}
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                 sum(len(other) == len(node) + 1 for other in below), sum(other not in inner for other in below),
                 sum((len(members[other]) - 1) * words[other] for other in below),
                 hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("trie_turns", [5, 100_000])
def test_nodes_equal_counted_prefixes(text_spark, trie_turns):
    # Made-up turns: few different ones, so that openings are shared; a third
    # of the conversations are copies, one is long, some have odd values.
    draw = random.Random(5)
    turn = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["", "a", "a b", " é\tü \n x", "中 文"]))
    convs = {i: tuple(turn() for _ in range(draw.randint(1, 5))) for i in range(80)}
    convs |= {i: (("user", "hi"), ("assistant", "yes ?")) for i in range(200, 240)}
    convs |= {300: tuple(turn() for _ in range(400)), 301: (("", ""),), -7: (("user", "w" * 5000),)}
    rows = [(conv, at if at else None, role or None, text or None, "clash", 1)
            for conv, turns in convs.items() for at, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    more = text_spark.createDataFrame([(900,), (900,), (3,), (None,)], "conv_id long")
    turns = text_spark.createDataFrame([*rows, (None, 1, "user", "lost", "", 0)], _SCHEMA).repartition(3)
    found = [tuple(row[name] for name in _COLUMNS) for row in prefix_nodes(turns, more, trie_turns).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected_nodes(convs | {900: ()})


def test_repeated_rows_are_turns_and_no_rows_give_no_nodes(text_spark):
    turns = text_spark.createDataFrame([(1, 0, "user", "a", "", 0)] * 3, _SCHEMA)
    assert {tuple(row) for row in prefix_nodes(turns).collect()} == expected_nodes({1: (("user", "a"),) * 3})
    assert prefix_nodes(turns.where("false")).collect() == []
