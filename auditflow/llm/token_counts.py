"""Token counts at every prefix of a text.

A byte-pair encoding of a prefix ends in exactly one token that can follow
the encoding before it. So the last token and the count of every prefix
follow from those of shorter prefixes, in one pass over the text. The counts
of all prefixes tell how many tokens a text has, how many any truncation of
it has, and where to cut it for a token budget, without encoding again.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from auditflow.llm.memo import Memo
from auditflow.llm.vocabulary import PIECES, byte_symbols, share_vocabulary

_BLANKS = regex.compile(r"\s+")
# A fragment ends where a space follows a non-blank character.
_RUN = regex.compile(r"\s ")
_CUT = regex.compile(r"(?<=\S)(?= )")


class PrefixCounter:
    """Token counts of all prefixes under a byte-level BPE tokenizer file."""

    def __init__(self, spec: str):
        parts = json.loads(spec)
        before, model = parts.get("pre_tokenizer") or {}, parts["model"]
        if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or parts.get("normalizer"):
            raise ValueError("prefix counts need a byte-level BPE vocabulary without normalizer")
        symbols = byte_symbols()
        to_bytes = lambda token: bytes(symbols[char] for char in token)
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.ranks = {(to_bytes(a), to_bytes(b)): rank for rank, (a, b) in enumerate(merges)}
        self.special = [token["content"] for token in parts.get("added_tokens", ())]
        self.special_split = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        special = set(self.special)
        # Every token and every beginning of one; its number if it is a token.
        self.numbers: dict[bytes, int] = {}
        for number, token in enumerate(to_bytes(token) for token in model["vocab"] if token not in special):
            self.numbers.update((token[:end], 0) for end in range(1, len(token))
                                if token[:end] not in self.numbers)
            self.numbers[token] = number + 1
        # For each merge and each token it makes: its rank, and its two parts.
        pairs = [(self.numbers[a], self.numbers[b], self.numbers[a + b]) for a, b in self.ranks]
        self.rank_of = {left << 32 | right: rank for rank, (left, right, _) in enumerate(pairs)}
        self.made = {whole: (rank, left, right) for rank, (left, right, whole) in enumerate(pairs)}
        self.follows: dict[int, bool] = {}
        self.piece_steps = Memo(lambda piece: _steps(self._char_counts(piece)))
        self.steps_of = Memo(self._fragment_steps)

    def _merge(self, data: bytes) -> list[bytes]:
        """Plain byte-pair merging, for the one or two tokens of a check."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 30), i)
                           for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, last: int, number: int, token: bytes) -> bool:
        """Whether merging leaves the tokens ``last`` and ``number`` apart.

        Merges are undone from the latest on. At each state the two tokens
        that then met at the border must not have been merged first; of equal
        merges the one further left comes first.
        """
        if not last:
            return self._merge(token) == [token]
        alone = self.follows.get(number)
        if alone is None:
            alone = self.follows[number] = self._merge(token) == [token]
        if not alone:
            return False
        made, undone, on_right = self.made, 1 << 30, False
        while True:
            rank = self.rank_of.get(last << 32 | number, 1 << 30)
            if rank < undone or rank == undone < 1 << 30 and on_right:
                return False
            left, right = made.get(last, (-1,)), made.get(number, (-1,))
            if left[0] < 0 and right[0] < 0:
                return True
            on_right = right[0] >= left[0]
            if on_right:
                undone, number = right[:2]
            else:
                undone, last = left[0], left[2]

    def piece_counts(self, data: bytes) -> list[int]:
        """Token counts of ``data[:0]``, ``data[:1]``, ... as single pieces."""
        size = len(data)
        counts, last = [0] + [-1] * size, [0] * (size + 1)
        number_of, follows = self.numbers.get, self.follows
        for begin in range(size):
            before, count = last[begin] << 32, counts[begin] + 1
            for end in range(begin + 1, size + 1):
                token = data[begin:end]
                number = number_of(token)
                if number is None:
                    break
                if number and counts[end] < 0:
                    fits = follows.get(before | number)
                    if fits is None:
                        if len(follows) > 500_000:
                            follows.clear()
                        fits = follows[before | number] = self._may_follow(last[begin], number, token)
                    if fits:
                        counts[end], last[end] = count, number
        return counts

    def _char_counts(self, text: str) -> list[int]:
        """``piece_counts`` at character ends, without the empty prefix."""
        counts = self.piece_counts(text.encode())
        if len(counts) == len(text) + 1:
            return counts[1:]
        ends, at = [], 0
        for char in text:
            at += len(char.encode())
            ends.append(counts[at])
        return ends

    def _fragment_steps(self, text: str) -> bytes:
        """Change of the token count with each character of a fragment."""
        if "'" not in text and not _BLANKS.search(text, 1) and not text.isspace():
            return b"".join(map(self.piece_steps.__getitem__, PIECES.findall(text)))
        counts = [0] * (len(text) + 1)
        for match in PIECES.finditer(text):
            begin, end = match.span()
            piece = match.group()
            base = counts[begin]
            if piece[0] == "'" and len(piece) > 1 and piece[1:].isalpha():
                # A cut contraction falls apart into its mark and letters.
                for at in range(1, len(piece)):
                    counts[begin + at] = base + at
                counts[end] = base + self._char_counts(piece)[-1]
            else:
                counts[begin + 1:end + 1] = [base + count for count in self._char_counts(piece)]
        for match in _BLANKS.finditer(text):
            # White space at the end of a prefix is one piece; before more
            # text its last character belongs to what follows.
            begin, end = match.span()
            counts[begin + 1:end + 1] = [counts[begin] + count
                                         for count in self._char_counts(match.group())]
        return _steps(counts[1:])

    def _plain_steps(self, text: str) -> bytes:
        if _RUN.search(text):
            return b"".join(map(self.steps_of.__getitem__, _CUT.split(text)))
        first, *rest = text.split(" ")
        return self.steps_of[first] + b"".join([self.steps_of[" " + word] for word in rest])

    def steps(self, text: str) -> bytes:
        """One signed byte per character: how much it changes the token
        count of the text so far. Their sum is the text's token count."""
        if not any(token in text for token in self.special):
            return self._plain_steps(text)
        out, at = [], 0
        for match in self.special_split.finditer(text):
            before = text[at:match.start()]
            joined = self._plain_steps(before + match.group())
            # Until its last character a special string is ordinary text.
            whole, cut = self._plain_steps(before), joined[:-1]
            last = _total(whole) + 1 - _total(cut)
            out.append(cut + array("b", [last]).tobytes())
            at = match.end()
        return b"".join(out) + self._plain_steps(text[at:])


def _steps(counts: list[int]) -> bytes:
    return array("b", map(int.__sub__, counts, [0, *counts])).tobytes()


def _total(steps: bytes) -> int:
    return int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))


def tokens_in_prefix(steps: bytes, n_chars: int) -> int:
    """Tokens of the first ``n_chars`` characters, from the stored steps."""
    return _total(steps[:n_chars])


def longest_prefix(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix of at most ``budget`` tokens."""
    counts = np.frombuffer(steps, np.int8).cumsum(dtype=np.int64)
    fits = np.flatnonzero(counts <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


@lru_cache(maxsize=2)
def prefix_counter(spec: str) -> PrefixCounter:
    """One counter per worker process, kept between tasks."""
    return PrefixCounter(spec)


def count_tokens(docs: DataFrame, vocabulary: str, folder: str | None = None, budget: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text", keep_steps: bool = False) -> DataFrame:
    """Count the tokens of every text and find where ``budget`` tokens end.

    Returns one row per row of ``docs``: the id, ``n_bytes`` (UTF-8),
    ``n_tokens``, ``over_limit`` (more than ``budget`` tokens) and
    ``fitting_chars`` (length of the longest prefix within the budget). With
    ``keep_steps``, ``token_steps`` holds the count at every prefix for
    ``tokens_in_prefix`` and ``longest_prefix``. A null text counts as empty;
    ids may be null or repeat; other columns are ignored.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary, folder)
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(shared.value)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            steps = [counter.steps(text) for text in texts.to_pylist()]
            totals = pa.array([_total(one) for one in steps], pa.int64())
            columns = {
                id_col: batch.column(0), "n_bytes": pc.cast(pc.binary_length(texts), pa.int64()),
                "n_tokens": totals, "over_limit": pc.greater(totals, budget),
                "fitting_chars": pa.array([longest_prefix(one, budget) for one in steps], pa.int64()),
            }
            if keep_steps:
                columns["token_steps"] = pa.array(steps, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    schema = (f"`{id_col}` {id_type}, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"
              + ", token_steps binary" * keep_steps)
    return docs.select(id_col, text_col).mapInArrow(count, schema)
