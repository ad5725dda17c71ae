"""Find and remove passages that occur earlier in the corpus.

A passage counts from ``window`` consecutive words on. Consecutive windows
that share a minimiser (the smallest hash of the short word runs in them)
travel together as one packed string to the minimiser's bucket. Equal windows
have equal minimisers, so sorting the windows of a bucket finds all repeats
exactly.

Most minimisers occur once, and their windows cannot repeat; a bit table of
those that occur again keeps the rest at home. Equal packed strings are
joined before they meet in a bucket. Windows of the few most frequent
minimisers travel on their own, each to the bucket of its own hash.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.llm.words import in_small_parts, numbers_of, sequence_numbers
from auditflow.session import materialize

# Minimisers with at least this share of all strings are dealt by window, so
# there are at most as many of them as its inverse.
_FREQUENT = 1 / 4096
_BLOCK_BITS = 15  # of bitmap_construct_agg
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _span(window: int) -> int:
    """Words in the short runs that a window's minimiser is chosen from."""
    return max(1, window * 3 // 10)


def _run_hashes(words: list[bytes], window: int) -> np.ndarray:
    if len(words) < window:
        return np.empty(0, np.uint64)
    return sequence_numbers(numbers_of(words), _span(window))


def minimiser_runs(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and number of windows of each run of windows
    that share their minimiser."""
    least, width, wanted = hashes, 1, window - _span(window) + 1
    while width < wanted and len(least):
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    if not len(least):
        return (np.empty(0, np.int64),) * 3
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    return least[starts].view(np.int64), starts, np.diff(np.append(starts, len(least)))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents in their order: null ids last, and then by a text hash."""
    return docs.select(_place(id_col).alias("doc"), F.xxhash64(text_col).alias("tie"),
                       F.col(text_col).alias("text"))


def _place(id_col: str) -> Column:
    return F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))


def _minimisers(docs: DataFrame, window: int) -> DataFrame:
    """How often each minimiser occurs; ``n`` is at least 2 if a text that
    repeats itself has it twice in one run."""

    def minimisers(text: str | None) -> np.ndarray:
        hashes = _run_hashes((text or "").encode().split(), window)
        values, starts, sizes = minimiser_runs(hashes, window)
        in_order = np.sort(hashes)
        if (in_order[1:] == in_order[:-1]).any():
            ends = starts + sizes + window - _span(window)
            within = [(hashes[begin:end].view(np.int64) == value).sum() > 1
                      for value, begin, end in zip(values, starts, ends)]
            values = np.concatenate([values, values[within]])
        return values

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [minimisers(text) for text in batch.column(0).to_pylist()]
            values, counts = np.unique(np.concatenate([np.empty(0, np.int64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], names=["bucket", "n"])

    return docs.select("text").mapInArrow(in_small_parts(run), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def _strings(docs: DataFrame, window: int, filter_bits: int) -> DataFrame:
    """Packed strings of windows that may repeat: ``bucket``, ``content``
    (words joined by a space), ``doc``, ``tie``, ``start``, ``n`` windows."""
    counts = materialize(_minimisers(docs, window).where("n > 1"), "minimisers")
    slot = F.pmod("bucket", F.lit(1 << filter_bits))
    table = np.zeros(1 << max(0, filter_bits - 3), np.uint8)
    for row in counts.groupBy(F.floor(slot / (1 << _BLOCK_BITS)).alias("block")).agg(F.bitmap_construct_agg(
            slot % (1 << _BLOCK_BITS)).alias("bits")).toLocalIterator():
        bits = np.frombuffer(bytes(row["bits"]), np.uint8)
        table[row["block"] * len(bits):][:len(bits)] = bits[:len(table)]
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = np.array(sorted(row["bucket"] for row in counts.where(
        F.col("n") >= max(100, total * _FREQUENT)).select("bucket").collect()), np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((table, frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, frequent = shared.value
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for doc, tie, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = (text or "").encode().split()
                buckets, starts, sizes = minimiser_runs(_run_hashes(words, window), window)
                slots = buckets & ((1 << filter_bits) - 1)
                again = np.flatnonzero(table[slots >> 3] >> (slots & 7) & 1)
                alone = np.isin(buckets[again], frequent)
                for bucket, start, n, split in zip(buckets[again].tolist(), starts[again].tolist(),
                                                   sizes[again].tolist(), alone.tolist()):
                    for at, count in [(start + i, 1) for i in range(n)] if split else [(start, n)]:
                        content = b" ".join(words[at:at + count + window - 1])
                        if split:
                            bucket = xxhash.xxh3_64_intdigest(content) - (1 << 63)
                        rows.append((bucket, content, doc, tie, at, count))
                        size += len(content)
                if size > 1 << 24:
                    yield _batch(rows)
                    rows, size = [], 0
            yield _batch(rows)

    return docs.select("doc", "tie", "text").mapInArrow(
        in_small_parts(run), "bucket long, content binary, doc long, tie long, start int, n int")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                                      names=["bucket", "content", "doc", "tie", "start", "n"])


def _later_windows(strings: list[tuple], window: int) -> Iterator[tuple[int, int, int]]:
    """Windows of a bucket's distinct strings, each at its first place, that
    also start earlier: ``doc``, ``tie``, ``start``."""
    windows = []
    for content, doc, tie, start in strings:
        ends = [at for at, byte in enumerate(content) if byte == 32] + [len(content)]
        begin = 0
        for number, end in enumerate(ends[window - 1:]):
            windows.append((content[begin:end], doc, tie, start + number))
            begin = ends[number] + 1
    if len(windows) > 1:
        windows.sort()
        for before, (text, *place) in zip(windows, windows[1:]):
            if text == before[0]:
                yield tuple(place)


def repeated_ranges(docs: DataFrame, window: int, filter_bits: int) -> DataFrame:
    """Per ``doc`` and ``tie``: ``ranges`` of windows (first, number) whose
    words also start earlier. ``docs`` comes from ``_keyed``."""
    strings = materialize(_strings(docs, window, filter_bits).withColumn("digest", F.xxhash64("content")), "strings")
    distinct = strings.groupBy("bucket", "content").agg(
        F.min(F.struct("doc", "tie", "start")).alias("first"), F.count("*").alias("copies"))
    sorted_buckets = distinct.select("bucket", "content", "first.*", "copies").repartition(
        "bucket").sortWithinPartitions("bucket")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(column.to_pylist() for column in batch.columns))

        out: list[tuple] = []
        for bucket, group in groupby(rows(), itemgetter(0)):
            strings = []
            for _, content, doc, tie, start, copies in group:
                strings.append((content, doc, tie, start))
                if copies > 1:
                    out.append((bucket, content, doc, tie, start, 0))
            out += [(bucket, None, *place, 1) for place in _later_windows(strings, window)]
            if len(out) > 20_000:
                yield _batch(out)
                out = []
        yield _batch(out)

    found = materialize(sorted_buckets.mapInArrow(
        run, "bucket long, content binary, doc long, tie long, start int, n int"
    ).withColumn("digest", F.xxhash64("content")).drop("content"), "repeats")
    # Every copy of a string but the first repeats in all its windows.
    firsts = found.where("n = 0").select("bucket", "digest", F.struct("doc", "tie", "start").alias("first"))
    copies = strings.select("bucket", "digest", "doc", "tie", "start", "n").join(firsts, ["bucket", "digest"]).where(
        F.struct("doc", "tie", "start") != F.col("first"))
    return found.where("n > 0").select("doc", "tie", "start", "n").unionByName(
        copies.select("doc", "tie", "start", "n")).groupBy("doc", "tie").agg(
        F.collect_list(F.struct("start", "n")).alias("ranges"))


def covered(ranges: list[dict] | None, n_words: int, window: int) -> np.ndarray:
    """Which words lie in a repeated window."""
    edges = np.zeros(n_words + 1, np.int64)
    if ranges is not None and len(ranges):
        starts, sizes = (np.array([one[name] for one in ranges], np.int64) for name in ("start", "n"))
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + sizes + window - 1, -1)
    return edges.cumsum()[:-1] > 0


def _with_ranges(docs: DataFrame, window: int, filter_bits: int, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with the keys ``_doc``, ``_tie`` and ``_ranges``."""
    ranges = repeated_ranges(_keyed(docs, id_col, text_col), window, filter_bits).withColumnsRenamed(
        {"doc": "_doc", "tie": "_tie", "ranges": "_ranges"})
    return docs.withColumns({"_doc": _place(id_col), "_tie": F.xxhash64(text_col)}).join(
        ranges, ["_doc", "_tie"], "left")


def kept_words(docs: DataFrame, window: int = 20, filter_bits: int = 27, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Per row the id, ``n_words``, ``n_removed`` and ``kept_sha256`` of the
    words that stay, joined by one space.

    A word goes if a window over it has the same words as one that starts
    earlier: in a document of smaller id, or before it in its own. Documents
    with fewer words than a window stay whole; a null text has no words. Null
    ids come last; rows of equal id and text are one document.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = (text or "").encode().split()
                gone = covered(ranges, len(words), window)
                if gone.any():
                    kept = [words[i] for i in np.flatnonzero(~gone)]
                else:
                    kept = words
                out.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            columns = list(zip(*out)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string())))],
                names=[id_col, "n_words", "n_removed", "kept_sha256"])

    return _with_ranges(docs.select(id_col, text_col), window, filter_bits, id_col, text_col).select(
        id_col, text_col, "_ranges").mapInArrow(
        in_small_parts(run), f"`{id_col}` {id_type}, n_words long, n_removed long, kept_sha256 string")


def cut_text(text: str | None, ranges: list[dict] | None, window: int) -> str | None:
    """The text without its repeated words and the white space after them."""
    if text is None or ranges is None or not len(ranges):
        return text
    starts = [match.start() for match in _WORD.finditer(text)]
    gone = covered(ranges, len(starts), window)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
    places = [0, *((*starts, len(text))[edge] for edge in edges), len(text)]
    return "".join(text[begin:end] for begin, end in zip(places[::2], places[1::2]))


def remove_repeats(docs: DataFrame, window: int = 50, filter_bits: int = 27, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``docs`` with the texts cut by the rule of ``kept_words``. All rows
    and columns stay; a text that only repeats others becomes empty."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([cut_text(text, one, window) for text, one in zip(texts, ranges)], dtype=object)

    return _with_ranges(docs, window, filter_bits, id_col, text_col).withColumn(
        text_col, cut(text_col, "_ranges")).select(*docs.columns)
