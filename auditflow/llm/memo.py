"""A dictionary that computes missing values and stays within a size."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """Remember ``compute(key)``. Text repeats its words, so most lookups hit.

    Holds at most ``limit`` recent entries and as many older ones; keys over
    ``longest`` characters are computed each time. What is forgotten is
    computed again, so the bound never changes a result.
    """

    def __init__(self, compute: Callable, limit: int = 300_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
            if len(key) > self.longest:
                return value
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
