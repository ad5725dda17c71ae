"""How quality filters interact: what each removes, alone and after others.

Five filters have 32 subsets. A document becomes a word of 32 bits, one for
each subset that it survives. Adding up these words bit by bit gives the
survivors of every subset at once, and from them follows what any order of the
filters removes at each step. The words are added with carry-save adders: bit
``i`` of the counts of 32 positions lies in one word, so that a few logical
operations count a whole array of documents.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.session import materialize

FILTERS = "ABCDE"
_SUBSETS = 1 << len(FILTERS)
_COPY = 1 << FILTERS.index("E")
_OPEN_PARTS = 2000  # parts that a task counts at a time
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_FOLLOWING = bytes(range(0x80, 0xC0))  # bytes inside a UTF-8 character
_MARKS = b"#$%&*|"


def failed_filters(text: bytes) -> int:
    """Bits of the filters A to D that reject a text."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    points = len(text.translate(None, _FOLLOWING))
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1 | (100 * capitals > 3 * points) << 2
            | (len(text.translate(None, _MARKS)) < len(text)) << 3)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text or b"" for text in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(1), pa.array(map(failed_filters, texts), pa.int32()),
            pa.array([hashlib.sha256(text).digest() for text in texts])], ["doc_id", "part", "failed", "digest"])


def survival_words() -> np.ndarray:
    """Per set of failed filters, the subsets of filters that let it pass."""
    subsets = np.arange(_SUBSETS)
    return np.array([np.bitwise_or.reduce(np.where(subsets & failed, 0, 1 << subsets)) for failed in subsets], np.uint32)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of ``words`` have each of the 32 bits set.

    Three words of one weight become one of the same and one of twice the
    weight, until there is one word for every weight.
    """
    counts = np.zeros(32, np.int64)
    weight, level = 0, words.astype(np.uint32)
    while len(level):
        carries = []
        while len(level) > 1:
            third = len(level) // 3
            if third:
                a, b, c = level[:third], level[third:2 * third], level[2 * third:3 * third]
                carries.append(a & b | (a ^ b) & c)
                level = np.concatenate([a ^ b ^ c, level[3 * third:]])
            else:
                carries.append(level[:1] & level[1:])
                level = level[:1] ^ level[1:]
        counts += (level[0] >> np.arange(32, dtype=np.uint32) & 1).astype(np.int64) << weight
        weight, level = weight + 1, np.concatenate(carries) if carries else level[:0]
    return counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of every subset by part and label, for the rows of a task."""
    table = survival_words()
    sums: dict[tuple, np.ndarray] = defaultdict(lambda: np.zeros(32, np.int64))

    def done() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([
            pa.array([part for part, _ in sums], pa.string()), pa.array([label for _, label in sums], pa.string()),
            pa.array([counts.tolist() for counts in sums.values()], pa.list_(pa.int64()))], ["part", "label", "survivors"])
        sums.clear()
        return out

    for batch in batches:
        parts = batch.column(0).dictionary_encode()
        names, codes = parts.dictionary.to_pylist(), np.asarray(parts.indices)
        words = table[np.asarray(batch.column(1))]
        order = np.argsort(codes, kind="stable")
        edges = np.searchsorted(codes[order], np.arange(len(names) + 1))
        labels = {"all": None, "good": np.asarray(batch.column(2).cast(pa.int8())),
                  "toxic": np.asarray(batch.column(3).cast(pa.int8()))}
        for name, low, high in zip(names, edges, edges[1:]):
            rows = order[low:high]
            for label, chosen in labels.items():
                sums[name, label] += positional_popcount(words[rows if chosen is None else rows[chosen[rows] == 1]])
        if len(sums) > 3 * _OPEN_PARTS:
            yield done()
    if sums:
        yield done()


def _steps() -> list[tuple[str, int, int, int]]:
    """Order, step, subset applied before it and its filter, for all orders."""
    return [("".join(order), step + 1, sum(1 << FILTERS.index(name) for name in order[:step]), FILTERS.index(order[step]))
            for order in permutations(FILTERS) for step in range(len(FILTERS))]


def audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          part_col: str = "lang") -> DataFrame:
    """What five filters do to each part of ``docs``, in all 120 orders.

    A document fails A with under 200 words, B if fewer than half of its words
    are distinct, C if over 3 % of its characters are capitals A-Z, D if it
    holds one of ``#$%&*|``, and E if a document of smaller id has the same
    text. ``labels`` has ``doc_id`` and the flags ``quality`` and ``toxic``.

    Returns per ``part``, ``filter_order`` and ``step`` what is ``kept`` after
    the step, ``removed`` by it and ``redundant`` (failing its filter, but gone
    before); ``unique_fails`` (failing no other filter); ``good_lost`` and
    ``toxic_lost`` (labelled documents removed by the step); and ``shapley``,
    what its filter removes in all orders together.

    A null text or part is empty. Rows of one id count each; they are no
    copies of each other. A row without id fails no filter E, nor makes others
    fail it. A flag holds if any label row of the document sets it. Other
    columns are ignored; an empty table gives no rows.
    """
    found = materialize(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.col(text_col).cast("binary").alias("text")).mapInArrow(
            _measure, "doc_id long, part string, failed int, digest binary"), "filter_results")
    # Joins are on the document's id, so a text with very many copies meets
    # in no single task: its copies are counted before the shuffle.
    first = found.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn(
        "first", F.lit(True))
    flags = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = found.join(first, ["doc_id", "digest"], "left").join(flags, "doc_id", "left").select(
        "part", F.expr(f"failed + if(first or doc_id is null, 0, {_COPY})").alias("failed"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    counts = judged.mapInArrow(_count, "part string, label string, survivors array<long>")
    totals = counts.groupBy("part").agg(*[F.expr("array(" + ", ".join(
        f"coalesce(sum(survivors[{subset}]) filter (where label = '{label}'), 0)" for subset in range(_SUBSETS)) + f") as {label}")
        for label in ("all", "good", "toxic")])
    return _report(materialize(totals, "survivors"))


def _report(totals: DataFrame) -> DataFrame:
    size = len(FILTERS)
    steps = ", ".join(f"struct('{order}' as filter_order, {step} as step, {before} as before, {at} as at)"
                      for order, step, before, at in _steps())

    def removed(label: str, before: str, bit: str) -> str:
        return f"{label}[{before}] - {label}[{before} | {bit}]"

    def shapley(at: int) -> str:
        bit = 1 << at
        return " + ".join(f"{factorial(before.bit_count()) * factorial(size - 1 - before.bit_count())} * ("
                          + removed("all", str(before), str(bit)) + ")"
                          for before in range(_SUBSETS) if not before & bit)

    parts = totals.withColumn("shares", F.expr("array(" + ", ".join(map(shapley, range(size))) + ")"))
    rows = parts.withColumn("one", F.expr(f"explode(array({steps}))")).select("*", "one.*").withColumn("bit", F.expr("shiftleft(1, at)"))
    return rows.selectExpr(
        "part", "filter_order", "step", "all[before | bit] as kept", removed("all", "before", "bit") + " as removed",
        f"all[0] - all[bit] - ({removed('all', 'before', 'bit')}) as redundant",
        f"all[{_SUBSETS - 1} - bit] - all[{_SUBSETS - 1}] as unique_fails",
        removed("good", "before", "bit") + " as good_lost", removed("toxic", "before", "bit") + " as toxic_lost",
        "shares[at] as shapley")
