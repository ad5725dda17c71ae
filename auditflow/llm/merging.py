"""Byte-pair merging of many short pieces of text at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

LONGEST = 64  # bytes of a piece; merging takes a pass per merge over its bytes
_TOGETHER = 4096  # pieces that are merged in step
_NONE = np.iinfo(np.int64).max


class PairMerger:
    """Merges bytes to token ids by the ranks of a byte-pair vocabulary.

    ``first`` is the id of each single byte, and ``merges`` gives for each
    pair of ids its rank and the id that it becomes.
    """

    def __init__(self, first: list[int], merges: dict[tuple[int, int], tuple[int, int]]):
        self.first = np.array(first, np.int64)
        pairs = np.array([*merges], np.int64).reshape(-1, 2)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        ranks, made = np.array([*merges.values()], np.int64).reshape(-1, 2).T
        self.made = np.zeros(ranks.max(initial=0) + 1, np.int64)
        self.made[ranks] = made
        # A pair is stored at its place or, if taken, at the next free one.
        self.bits = max(4, len(keys).bit_length() + 2)
        places = self._places(keys)
        order = np.argsort(places, kind="stable")
        counted = np.arange(len(keys))
        stored = np.maximum.accumulate(places[order] - counted) + counted
        size = max(1 << self.bits, int(stored.max(initial=0)) + 1) + 1  # the last one stays free
        self.keys, self.ranks = np.full(size, -1), np.full(size, _NONE)
        self.keys[stored], self.ranks[stored] = keys[order], ranks[order]
        self.byte_ranks = self._ranks(np.repeat(self.first, 256), np.tile(self.first, 256))

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``_NONE``."""
        keys = left << 32 | right
        places = self._places(keys)
        found = self.keys[places]
        ranks = np.where(found == keys, self.ranks[places], _NONE)
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while len(open_):
            places[open_] += 1
            found = self.keys[places[open_]]
            hit = found == keys[open_]
            ranks[open_[hit]] = self.ranks[places[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return ranks

    def merge(self, data: np.ndarray, ends: np.ndarray, long: Callable[[bytes], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces of ``data``, which end at ``ends``, and how many
        each has. None is empty; ``long`` merges those over ``LONGEST`` bytes."""
        starts = np.concatenate([[0], ends])
        alone = np.flatnonzero(np.diff(starts) > LONGEST)
        borders = np.unique(np.concatenate([np.arange(0, len(ends), _TOGETHER), alone, alone + 1, [len(ends)]])).tolist()
        ids, counts, alone = [np.empty(0, np.int64)], [np.empty(0, np.int64)], set(alone.tolist())
        for begin, end in zip(borders, borders[1:]):
            part = data[starts[begin]:starts[end]]
            if begin in alone:
                ids.append(long(part.tobytes()))
                counts.append(np.array([len(ids[-1])]))
            else:
                own, count = self._merge(part.astype(np.int64), starts[begin:end + 1] - starts[begin])
                ids.append(own)
                counts.append(count)
        return np.concatenate(ids), np.concatenate(counts)

    def _merge(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, last = starts[:-1], starts[1:] - 1
        # One more place than bytes: what stands before the first and after the last.
        count, none = len(data), len(data)
        ids = np.append(self.first[data], 0)
        after, before = np.arange(1, count + 2), np.arange(-1, count)
        after[last] = before[starts] = none
        # Of the pairs with the least rank the leftmost is merged first, so
        # pairs are ordered by rank and place.
        bits = count.bit_length()
        ranks = np.append(self.byte_ranks[data[:-1] << 8 | data[1:]], _NONE)
        ranks[last] = _NONE
        pairs = np.append(np.where(ranks < _NONE, ranks << bits | np.arange(count), _NONE), _NONE)
        kept = np.ones(count, bool)
        while True:
            least = np.minimum.reduceat(pairs[:-1], starts)
            least = least[least < _NONE]
            if not len(least):
                break
            at = least & (1 << bits) - 1
            gone = after[at]
            ids[at], kept[gone], pairs[gone] = self.made[least >> bits], False, _NONE
            after[at] = right = after[gone]
            before[right] = at
            # Both pairs of each new token.
            left = before[at]
            first, second = np.concatenate([left, at]), np.concatenate([at, right])
            ranks = self._ranks(ids[first], ids[second])
            pairs[first] = np.where((ranks < _NONE) & (first < none) & (second < none), ranks << bits | first, _NONE)
        return ids[:-1][kept], np.add.reduceat(kept, starts, dtype=np.int64)
