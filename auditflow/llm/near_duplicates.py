"""Near-duplicate documents by MinHash, with exactly verified links.

Every document gets a signature of minimum hashes over its distinct word
shingles. Documents that agree on a band of it are candidates. Their
signatures are compared batch by batch; a pair is dropped as soon as the
posterior chance that it is similar enough falls below the chosen miss rate.
Survivors are compared on their full shingle sets.

A signature keeps one byte of each minimum. Unequal minima then agree once in
256 times, which adds a few candidates and loses none.

Groups of copies may be very large, so pairs within a group are not listed.
Equal shingle sets form one class first. Then each band's classes are
compared with their smallest id, and only classes that this leaves apart are
compared among themselves.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.llm.components import components
from auditflow.llm.words import in_small_parts, numbers_of, sequence_numbers
from auditflow.session import materialize

HASHES = 256
_BATCH = 32


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct 64-bit numbers of the text's runs of ``length`` words,
    A-Z lowered; a text of fewer words is one run."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(sequence_numbers(numbers_of(words), min(length, len(words))))


def shared(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sets."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common, len(a) + len(b) - common


@lru_cache(maxsize=1)
def _factors() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 1 << 32, (2, HASHES, 1), np.uint32) | np.uint32(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One byte of the minimum of each hash function over a set."""
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for begin in range(0, len(shingles), 1024):
        part = slice(begin, begin + 1024)
        least = np.minimum(least, (_factors()[0] * low[part] + _factors()[1] * high[part]).min(1))
    return (least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)


def band_rows(similarity: float, miss: float) -> int:
    """Most hashes per band that lose a pair of exactly ``similarity`` with
    at most the chance ``miss``."""
    return max([rows for rows in range(1, HASHES + 1)
                if (1 - similarity ** rows) ** (HASHES // rows) <= miss] or [1])


def least_matches(similarity: float, miss: float) -> list[int]:
    """For each number of compared batches, the fewest equal hashes at which
    a pair may still be similar enough: from a uniform prior, the posterior
    chance of at least ``similarity`` is a tail of a binomial sum."""
    least = []
    for n in range(_BATCH, HASHES + 1, _BATCH):
        total, matches = 0.0, -1
        while total <= miss:
            matches += 1
            total += math.comb(n + 1, matches) * similarity ** matches * (1 - similarity) ** (n + 1 - matches)
        least.append(matches)
    return least


def possible(a: np.ndarray, b: np.ndarray, least: list[int]) -> np.ndarray:
    """Rows of two signature matrices that no batch rules out."""
    rows, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for number, fewest in enumerate(least):
        part = slice(number * _BATCH, (number + 1) * _BATCH)
        matches = matches + (a[rows, part] == b[rows, part]).sum(1)
        stay = matches >= fewest
        rows, matches = rows[stay], matches[stay]
    return rows


def sketch(docs: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: ``id``, ``n_shingles``, ``digest`` of the set, ``signature``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, length) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0), "n_shingles": pa.array([len(one) for one in sets], pa.int64()),
                "digest": pa.array([hashlib.blake2b(one.tobytes(), digest_size=16).digest() for one in sets]),
                "signature": pa.array([signature(one).tobytes() for one in sets])})

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        in_small_parts(run), "id long, n_shingles long, digest binary, signature binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, HASHES)


def _likely(pairs: DataFrame, sketches: DataFrame, least: list[int]) -> DataFrame:
    """Pairs ``a``, ``b`` whose signatures leave them possible."""
    for side in "ab":
        pairs = pairs.join(sketches.select(F.col("id").alias(side), F.col("signature").alias(f"of_{side}")), side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(possible(_matrix(batch.column(2)), _matrix(batch.column(3)), least))
            yield pa.RecordBatch.from_arrays([batch.column(i).take(rows) for i in range(2)], names=["a", "b"])

    return pairs.select("a", "b", "of_a", "of_b").mapInArrow(run, "a long, b long")


def _compared(pairs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Pairs with the sizes of intersection and union of their full shingle
    sets. ``texts`` is shuffled once, and both texts of a pair then meet."""
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("id"))
    met = ends.join(texts, "id").repartition("a", "b").sortWithinPartitions("a", "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, kept = None, (None, None)  # the pair's first set; the set of the last a
        for batch in batches:
            found = []
            for a, b, one, text in zip(*(column.to_pylist() for column in batch.columns)):
                if one == a and kept[0] == a:
                    shingles = kept[1]
                else:
                    shingles = shingle_set(text, length)
                    if one == a:
                        kept = (a, shingles)
                if held is None or held[0] != (a, b):
                    held = ((a, b), shingles)
                else:
                    found.append((a, b, *shared(held[1], shingles)))
            columns = list(zip(*found)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns],
                                             names=["a", "b", "common", "total"])

    return met.select("a", "b", "id", "text").mapInArrow(
        in_small_parts(run), "a long, b long, common long, total long")


def repeated_ids(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Ids that several rows share, and ``copies``, the number of rows."""
    return materialize(docs.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.count("*").alias("copies")).where("copies > 1"), "repeated_ids")


def one_row_each(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a single row of each of the ``repeated`` ids. If their
    texts differ, a hash of the text decides, so every call keeps the same
    text. Rows without an id all stay."""
    if repeated.isEmpty():
        return docs
    first = docs.join(repeated, id_col, "left_semi").groupBy(id_col).agg(
        F.min_by(F.struct(*docs.columns), F.xxhash64(text_col)).alias("row"))
    return docs.join(repeated, id_col, "left_anti").select(*docs.columns).unionByName(first.select("row.*"))


def _labelled(reps: DataFrame, labels: DataFrame) -> DataFrame:
    return reps.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels after more links: components of components."""
    for side in "ab":
        links = links.join(labels.select(F.col("id").alias(side), F.col("component").alias(f"of_{side}")), side,
                           "left").withColumn(f"of_{side}", F.coalesce(f"of_{side}", side))
    more = components(links.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
    more = more.withColumnsRenamed({"id": "old", "component": "new"})
    known = labels.join(more, labels["component"] == more["old"], "left").select(
        "id", F.coalesce("new", "component").alias("component"))
    fresh = more.select(F.col("old").alias("id"), F.col("new").alias("component")).join(labels, "id", "left_anti")
    return materialize(known.unionByName(fresh), "components")


def _with_leaders(members: DataFrame) -> DataFrame:
    """Pairs of each bucket's smallest id (``a``) with its other members."""
    leaders = members.groupBy("bucket").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a <> last")
    return members.join(leaders, "bucket").where("id <> a").select("a", F.col("id").alias("b")).distinct()


def _anchors(compared: DataFrame) -> DataFrame:
    """One document that each id was exactly compared with, and the distance
    (1 - similarity); ids that others were compared with are their own."""
    distance = (1 - F.col("common") / F.col("total")).alias("distance")
    seen = compared.select(F.explode(F.array(
        F.struct(F.col("b").alias("id"), F.col("a").alias("anchor"), distance),
        F.struct(F.col("a").alias("id"), F.col("a").alias("anchor"), F.lit(0.0).alias("distance")))).alias("seen"))
    return seen.groupBy("seen.id").agg(F.min(F.struct("seen.anchor", "seen.distance")).alias("near")).select(
        "id", "near.*")


def _still_apart(members: DataFrame, details: DataFrame, rows: int, least: list[int], farthest: float, block: int = 512) -> DataFrame:
    """Pairs in the same bucket but different components that stay possible.

    The distance of shingle sets obeys the triangle inequality: two documents
    whose distances to a common anchor differ by more than ``farthest`` are
    farther apart than that, and need no comparison. ``details`` (signature,
    anchor and distance of each id) join only the rows of mixed buckets.

    A bucket's largest component need not be compared with itself. All others
    are dealt into blocks that meet every block of the bucket, so no task
    holds more than two blocks of one bucket at once.
    """
    parts = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("bucket").agg(
        F.sum("n").alias("n_all"), F.count("*").alias("n_parts"),
        F.max(F.struct("n", "component")).alias("main")).where("n_parts > 1").select(
        "bucket", F.col("main.component").alias("main"), F.ceil(F.col("n_all") / block).cast("int").alias("n_blocks"),
        F.ceil((F.col("n_all") - F.col("main.n")) / block).cast("int").alias("n_other_blocks"))
    dealt = members.join(mixed, "bucket").join(details, "id").withColumn("deal", F.xxhash64("id"))
    own = lambda n: F.pmod("deal", F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["band", "id", "component", "signature", "anchor", "distance"]
    others = dealt.where("component <> main").select("bucket", own("n_other_blocks").alias("i"),
                                                     every("n_blocks").alias("j"), F.lit(0).alias("side"), *columns)
    everyone = dealt.select("bucket", every("n_other_blocks").alias("i"), own("n_blocks").alias("j"),
                            F.lit(1).alias("side"), *columns)
    cells = others.unionByName(everyone).repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j", "side")

    def compare(cell: pa.Table) -> np.ndarray:
        side = cell["side"].to_numpy()
        ids, parts = cell["id"].to_numpy(), cell["component"].to_numpy()
        signatures, band = _matrix(cell["signature"]), cell["band"][0].as_py()
        anchors, distances = cell["anchor"].to_numpy(), cell["distance"].to_numpy()
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        found = [np.empty((0, 2), np.int64)]
        for at in left:
            to = right[parts[right] != parts[at]]
            to = to[(anchors[to] != anchors[at]) | (np.abs(distances[to] - distances[at]) <= farthest)]
            # Pairs of two others meet in both orders; each pair counts in
            # its first common band.
            here = np.broadcast_to(signatures[at], (len(to), HASHES))
            to = to[possible(here, signatures[to], least)]
            size = HASHES // rows * rows
            same = (signatures[to, :size] == signatures[at, :size]).reshape(len(to), HASHES // rows, rows).all(2)
            to = to[same.argmax(1) == band]
            found.append(np.stack([np.minimum(ids[at], ids[to]), np.maximum(ids[at], ids[to])], 1))
        place = [np.full(sum(map(len, found)), cell[name][0].as_py(), np.int64) for name in ("bucket", "i", "j")]
        return np.stack([*np.concatenate(found).T, *place])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def result(cell: pa.Table) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column) for column in compare(cell)], names=["a", "b", "bucket", "i", "j"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = np.stack([table[name].to_numpy() for name in ("bucket", "i", "j")])
            cuts = (np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist()
            if held and batch.num_rows and any(held[-1][name][-1] != table[name][0] for name in ("bucket", "i", "j")):
                cuts.insert(0, 0)
            begin = 0
            for cut in cuts:
                yield result(pa.concat_tables([*held, table.slice(begin, cut - begin)]))
                held, begin = [], cut
            held.append(table.slice(begin))
        if held := [table for table in held if len(table)]:
            yield result(pa.concat_tables(held))

    found = cells.mapInArrow(run, "a long, b long, bucket long, i long, j long")
    return found.groupBy("a", "b").agg(F.min(F.struct("bucket", "i", "j")).alias("cell"))


def _links_by_cell(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Links among ``pairs``, compared on their full shingle sets.

    Each text goes once to a cell, however many of the cell's pairs it is in.
    Pairs that earlier links of the cell have joined need no comparison, so the
    links of a cell form no circles.
    """
    ends = pairs.select("cell", F.explode(F.array("a", "b")).alias("id")).distinct()
    rows = ends.join(texts, "id").unionByName(pairs.select("cell", "a", "b"), allowMissingColumns=True)
    cells = rows.select(F.to_json("cell").alias("cell"), F.coalesce("a", F.lit(-1 << 63)).alias("a"), "b", "id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, sets, above = None, {}, {}

        def top(one: int) -> int:
            while above.get(one, one) != one:
                above[one] = one = above.get(above[one], above[one])
            return one

        for batch in batches:
            found = []
            for place, a, b, one, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place != cell:
                    cell, sets, above = place, {}, {}
                if b is None:
                    sets[one] = shingle_set(text, length)
                elif top(a) != top(b):
                    common, total = shared(sets[a], sets[b])
                    if common * 100 >= total * percent:
                        above[top(a)] = top(b)
                        found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], pa.int64()) for i in range(2)], names=["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell", F.col("b").isNotNull()).select(
        "cell", "a", "b", "id", "text").mapInArrow(in_small_parts(run), "a long, b long")


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80, miss: float = 1e-3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose sets of ``length``-word shingles share at least
    ``percent`` of their union; A-Z and a-z are the same.

    Returns per row the id, ``n_shingles``, ``component_id`` (smallest id it
    is linked to, over any number of links, or its own) and ``kept`` (whether
    that is itself). ``miss`` is the chance to overlook a link of just the
    asked similarity, for the candidate search and for the pruning. Documents
    without words are linked with nothing, and so are rows without an id
    (``component_id`` is null, ``kept`` true). Rows that share an id are one
    document: each gets the result of the one that ``one_row_each`` keeps.
    Other columns are ignored.
    """
    repeated = repeated_ids(docs, id_col)
    docs = one_row_each(docs.select(id_col, text_col), repeated, id_col, text_col)
    similarity = percent / 100
    rows, least = band_rows(similarity, miss), least_matches(similarity, miss)
    sketches = materialize(sketch(docs, length, id_col, text_col), "sketches")
    sets = sketches.where("n_shingles > 0 and id is not null")
    classes = materialize(sets.groupBy("digest").agg(F.min(F.struct("id", "signature")).alias("first")).select(
        "digest", "first.*"), "classes")
    reps = classes.groupBy("id").agg(F.first("signature").alias("signature"))
    bands = F.posexplode(F.array(*[
        F.xxhash64(F.lit(band), F.substring("signature", 1 + rows * band, rows))
        for band in range(HASHES // rows)])).alias("band", "bucket")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    linked = F.col("common") * 100 >= F.col("total") * percent
    members = reps.select("id", F.col("id").alias("component"), bands)
    compared = materialize(_compared(_likely(_with_leaders(members), reps, least), texts, length), "compared")
    labels = components(compared.where(linked))
    members = _labelled(reps, labels).select("id", "component", bands)
    details = reps.join(_anchors(compared), "id", "left").select(
        "id", "signature", F.coalesce("anchor", "id").alias("anchor"),
        F.coalesce("distance", F.lit(0.0)).alias("distance"))
    apart = _still_apart(members, details, rows, least, 1 - similarity + 1e-9)
    labels = _joined(labels, _links_by_cell(materialize(apart, "apart"), texts, length, percent))
    joined = _labelled(classes.select("digest", "id"), labels).select("digest", "component")
    found = sketches.join(joined, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.coalesce("component", "id")).otherwise(
            F.col("id")).alias("component_id"))
    if not repeated.isEmpty():
        found = found.join(repeated, id_col, "left").withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1))))).drop("copies", "copy")
    return found.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
