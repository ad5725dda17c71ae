"""Best-fit packing of documents into sequences of a fixed number of tokens.

Only the histogram of piece lengths decides how sequences are filled, and it
has at most as many entries as a sequence has tokens. A linear program over
filling patterns is solved on it: prices of lengths fall multiplicatively as
they are covered, and a knapsack at these prices gives the next pattern.
Fractional uses are rounded down, and what is left goes best-fit. The pieces
themselves are ranked within their length and placed where they stand.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditflow.llm.vocabulary import fragment_encoder, share_vocabulary
from auditflow.session import materialize

# The linear program is solved again on what rounding leaves, until at most so
# many pieces are left to be placed one by one, best-fit.
SINGLE_PIECES = 50_000


def cut_pieces(docs: DataFrame, vocabulary: str, folder: str | None = None, end_id: int = 2,
               capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text",
               keep_ids: bool = False) -> DataFrame:
    """Encode every text, add ``end_id`` and cut longer ones into pieces of
    ``capacity`` tokens, the first of which may be shorter.

    Returns per piece: the id, ``piece``, ``start``, ``length``,
    ``ids_crc32`` and, with ``keep_ids``, ``ids``. A null text counts as
    empty: one piece with only ``end_id``.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary, folder)
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = fragment_encoder(shared.value), struct.pack("<I", end_id)
        for batch in batches:
            rows, pieces, starts, lengths, sums, kept = [], [], [], [], [], []
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for row, ids in enumerate(encoder.encode_all(texts)):
                ids += end
                total = len(ids) // 4
                begin = 0
                for number, stop in enumerate(range((total - 1) % capacity + 1, total + 1, capacity)):
                    part = ids[4 * begin:4 * stop]
                    rows.append(row)
                    pieces.append(number)
                    starts.append(begin)
                    lengths.append(stop - begin)
                    sums.append(zlib.crc32(part))
                    if keep_ids:
                        kept.append(np.frombuffer(part, np.int32))
                    begin = stop
            columns = {id_col: batch.column(0).take(pa.array(rows, pa.int64())),
                       "piece": pa.array(pieces, pa.int32()), "start": pa.array(starts, pa.int64()),
                       "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())}
            if keep_ids:
                columns["ids"] = pa.array(kept, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {id_type}, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * keep_ids)


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> dict[int, int]:
    """The filling of one sequence with the highest total price: an unbounded
    knapsack, solved for every smaller capacity first."""
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        if count := fitting[room]:
            totals = best[room - sizes[:count]] + prices[:count]
            choice = int(totals.argmax())
            best[room], taken[room] = totals[choice], sizes[choice]
    pattern, room = {}, capacity
    while room > 0 and taken[room]:
        pattern[int(taken[room])] = pattern.get(int(taken[room]), 0) + 1
        room -= int(taken[room])
    return pattern


def solve_patterns(counts: np.ndarray, capacity: int, rounds: int = 1500, step: float = 1.0,
                   rate: float = 1.0, least_fill: float = 0.998) -> list[tuple[dict[int, int], int]]:
    """Patterns and how often to use each, never more than ``counts`` allow.

    A length's price starts at its share of a sequence, to a power over 1
    because long pieces are harder to place, and falls exponentially with its
    covered part. Each round uses the best pattern
    for ``step`` of what its scarcest length still has.
    """
    covered = np.zeros(len(counts))
    uses: dict[tuple, float] = {}
    for _ in range(rounds):
        sizes = np.flatnonzero(counts - covered >= 1)
        if not len(sizes):
            break
        prices = (sizes / capacity) ** 1.2 * np.exp(-rate * covered[sizes] / counts[sizes])
        pattern = _best_pattern(prices, sizes, capacity)
        if sum(size * times for size, times in pattern.items()) < least_fill * capacity:
            break
        room = min((counts[size] - covered[size]) / times for size, times in pattern.items())
        amount = room if room < 2 else max(1.0, step * room)
        if room < 1:  # more copies than are left: such lengths go best-fit
            for size, times in pattern.items():
                if counts[size] - covered[size] < times:
                    covered[size] = counts[size]
            continue
        uses[key] = uses.get(key := tuple(sorted(pattern.items())), 0) + amount
        for size, times in pattern.items():
            covered[size] += times * amount
    return [(dict(key), int(amount + 1e-9)) for key, amount in uses.items() if amount >= 1]


def plan_sequences(histogram: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Places for all pieces of a length histogram, and how many sequences.

    Each row of the plan: length, first rank, pieces per sequence, first
    sequence, offset. It holds up to the next row's first rank.
    """
    left = np.zeros(capacity + 1, np.int64)
    for size, count in histogram.items():
        left[size] = count
    done, rows, sequence = np.zeros(capacity + 1, np.int64), [], 0

    def place(pattern: dict[int, int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for size, copies in sorted(pattern.items(), reverse=True):
            rows.append((size, int(done[size]), copies, sequence, offset))
            done[size] += copies * times
            left[size] -= copies * times
            offset += size * copies
        sequence += times

    if left[capacity]:
        place({capacity: 1}, int(left[capacity]))
    remaining = left.sum()
    while remaining:
        before = sequence
        for pattern, times in solve_patterns(left.astype(float), capacity):
            times = min([times, *(int(left[size]) // copies for size, copies in pattern.items())])
            if times:
                place(pattern, times)
        remaining = left.sum()
        if sequence == before or remaining <= SINGLE_PIECES:
            break
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    filled: list[dict[int, int]] = []
    rooms = 0  # bit r is set if a sequence with r free tokens is open
    for size in range(capacity, 0, -1):
        for _ in range(int(left[size])):
            fitting = rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                number = open_bins[room].pop()
                if not open_bins[room]:
                    rooms &= ~(1 << room)
            else:
                room, number = capacity, len(filled)
                filled.append({})
            filled[number][size] = filled[number].get(size, 0) + 1
            open_bins[room - size].append(number)
            rooms |= 1 << room - size
    same: dict[tuple, int] = {}
    for pattern in filled:
        same[key] = same.get(key := tuple(pattern.items()), 0) + 1
    for key, times in same.items():
        place(dict(key), times)
    return np.array(sorted(rows), np.int64).reshape(-1, 5), sequence


def pack(pieces: DataFrame, capacity: int = 1024, id_col: str = "doc_id") -> DataFrame:
    """Place every row of ``pieces`` in a sequence of ``capacity`` tokens.

    ``pieces`` must be a stored table (it is read several times) with the
    columns of ``cut_pieces``. Adds ``sequence_id`` and ``offset``; sequences
    have no gaps. Equal rows are interchangeable; an empty table stays empty.
    """
    spark = pieces.sparkSession
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = spark.sparkContext.broadcast(plan_sequences(histogram, capacity)[0])
    # Ranks within a length: each length is dealt into buckets that are
    # ranked on their own and follow each other.
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), sum(histogram.values()) // 50_000)
    order = [id_col, "piece", "start", "ids_crc32"]
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = dealt.groupBy("length", "_bucket").count().select(
        "length", "_bucket", (F.sum("count").over(Window.partitionBy("length").orderBy("_bucket"))
                              - F.col("count")).alias("_before"))
    ranked = dealt.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(*order)) - 1
    ).join(before, ["length", "_bucket"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    names = [field.name for field in pieces.schema]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, copies, sequence, offset = plan.value.T
        # Lengths and ranks in one sorted key.
        top = int(first.max(initial=0)) + 1
        keys = length.astype(object) * top + first if top > 1 << 50 else length * top + first
        for batch in batches:
            size, rank = (batch.column(name).to_numpy() for name in ("length", "_rank"))
            at = np.searchsorted(keys, size * top + np.minimum(rank, top - 1), "right") - 1
            within = rank - first[at]
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in names]
                + [pa.array(sequence[at] + within // copies[at]),
                   pa.array(offset[at] + within % copies[at] * size)],
                names=[*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    return ranked.select(*names, "_rank").mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, folder: str | None = None, end_id: int = 2,
                   capacity: int = 1024, keep_ids: bool = False) -> DataFrame:
    """``cut_pieces`` stored in the shared folder, then ``pack``."""
    return pack(materialize(cut_pieces(docs, vocabulary, folder, end_id, capacity, keep_ids=keep_ids),
                            "pieces"), capacity)
