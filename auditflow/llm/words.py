"""Words of a text as numbers, for work on word sequences.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. These are exactly the bytes that
``bytes.split`` splits at, and ``bytes.lower`` lowers exactly A-Z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Odd 64-bit multipliers that spread each word of a sequence differently.
_GOLDEN = 0x9E3779B97F4A7C15
_ROWS = 1000
_LONGEST = 4096  # longer words are first replaced by a digest


def in_small_parts(run: Callable, rows: int = _ROWS) -> Callable:
    """``run`` for ``mapInArrow``, given few rows at a time. Workers live on
    after their task, so memory it no longer uses is given back at its end."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, rows):
                yield batch.slice(begin, rows)

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(parts(batches))
        finally:
            pa.default_memory_pool().release_unused()

    return run_and_release


def in_chunks(values: list, limit: int = 16_000) -> Iterator[slice]:
    """Slices of about ``limit`` bytes or characters, whatever their lengths."""
    ends = np.cumsum([len(value) for value in values])
    begin = 0
    while begin < len(values):
        end = int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + limit, "right"))
        yield slice(begin, max(end, begin + 1))
        begin = max(end, begin + 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


_FACTORS = mix(np.arange(1, _LONGEST + 1, dtype=np.uint64)) | np.uint64(1)


def numbers_of(words: list[bytes]) -> np.ndarray:
    """64-bit numbers of words: the sum of their bytes, each multiplied by the
    factor of its place, and of their length, for many words at once."""
    out = [np.empty(0, np.uint64)]
    for begin in range(0, len(words), 20_000):
        part = words[begin:begin + 20_000]
        sizes = np.fromiter(map(len, part), np.int64, len(part))
        if sizes.max() > _LONGEST:
            part = [word if len(word) <= _LONGEST else xxhash.xxh3_128_digest(word) for word in part]
            sizes = np.fromiter(map(len, part), np.int64, len(part))
        ends = sizes.cumsum()
        starts = ends - sizes
        data = np.frombuffer(b"".join(part), np.uint8)
        places = np.arange(len(data), dtype=np.int32) - np.repeat(starts.astype(np.int32), sizes)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(_FACTORS.take(places), data, out=sums[1:], dtype=np.uint64)
        np.cumsum(sums, out=sums)
        out.append(mix(sums[ends] - sums[starts] + sizes.astype(np.uint64)))
    return np.concatenate(out)


def numbers_within(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ``numbers_of`` all words of the texts, and how many each text has."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    blank = (data == 32) | (data - np.uint8(9) < 5)
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    last = np.cumsum([len(text) + 1 for text in texts])
    counts = np.diff(np.searchsorted(starts, last), prepend=0)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    # Blanks count on from the word before them; no word's sum includes them.
    places = np.arange(len(data), dtype=np.int32)
    places[starts[0]:] -= np.repeat(starts.astype(np.int32), np.diff(starts, append=len(data)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(_FACTORS.take(places, mode="clip"), data, out=sums[1:], dtype=np.uint64)
    np.cumsum(sums, out=sums)
    numbers = mix(sums[ends] - sums[starts] + (ends - starts).astype(np.uint64))
    if len(long := np.flatnonzero(ends - starts > _LONGEST)):
        numbers[long] = numbers_of([data[starts[at]:ends[at]].tobytes() for at in long])
    return numbers, counts


def sequence_numbers(words: np.ndarray, length: int) -> np.ndarray:
    """64-bit numbers of every run of ``length`` consecutive words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    factor = 1
    for shift in range(length):
        factor = factor * _GOLDEN % (1 << 64) | 1
        total += words[shift:shift + count] * np.uint64(factor)
    return mix(total)
