"""Exact token ids of whole texts with a tokenizer file, one fragment at a time.

Encoding one word costs far more than looking it up, and texts repeat their
words. A byte-level tokenizer never joins a non-blank character with the
space after it, so texts are cut there, each fragment is encoded once, and
the ids are put together again. For many texts this is done for all their
fragments in step.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from auditflow.llm.memo import Memo
from auditflow.llm.merging import PairMerger
from auditflow.llm.words import in_chunks

# A space with white space (or the text's edge) on both sides: pieces may
# span it. \s covers all that the tokenizers count as white space.
_SPANNED = re.compile(r"\s (?:\s|\Z)")
_CUT = re.compile(r"(?<=\S) ")
# How a byte-level tokenizer splits text before it merges bytes.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters below this one have the same classes in all versions of Unicode.
_SETTLED = "\u0250"
# What keeps a text from being cut by its bytes: other characters, and white
# space that is not a single byte or not white space to all.
_APART = re.compile(f"[\x1c-\x1f\x85\xa0{_SETTLED}-\U0010ffff]")
_AT_ONCE = 1 << 22  # characters of texts that are encoded together


def vocabulary_text(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` as text; ``folder`` defaults to the
    TOKENIZER_DIR environment variable. Only the calling process reads it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def share_vocabulary(spark: SparkSession, name: str, folder: str | None = None):
    """Send a tokenizer file (a few MB, whatever the input) to the executors."""
    return spark.sparkContext.broadcast(vocabulary_text(name, folder))


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself where printable, else the next one from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class FragmentEncoder:
    """Encode texts to little-endian unsigned 32-bit ids.

    Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``
    without truncation or padding; special strings inside a text become
    their special token, as is the library's default.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(spec)
        before = parts.get("pre_tokenizer") or {}
        self.by_fragment = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                            and not before.get("add_prefix_space") and not parts.get("normalizer"))
        self.added = [token["content"] for token in parts.get("added_tokens", ())]
        self.after_space = Memo(lambda fragment: self._fragment(" " + fragment))
        self.symbols = {byte: symbol for symbol, byte in byte_symbols().items()}
        self.merged = Memo(self._piece)
        self.beginnings = Memo(self.whole)
        self.merger = self._merger(parts["model"]) if self.by_fragment else None

    def _merger(self, model: dict) -> PairMerger | None:
        """For plain merges over all bytes; other models are left to the library."""
        vocab, symbols = model.get("vocab", {}), [self.symbols[byte] for byte in range(256)]
        special = ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
        if model.get("type") != "BPE" or any(map(model.get, special)) or not all(symbol in vocab for symbol in symbols):
            return None
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        return PairMerger([vocab[symbol] for symbol in symbols], {
            (vocab[left], vocab[right]): (rank, vocab[left + right]) for rank, (left, right) in enumerate(pairs)})

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        symbols = piece.encode().decode("latin-1").translate(self.symbols)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(symbols)]).tobytes()

    def _fragment(self, text: str) -> bytes:
        """Merging piece by piece skips what the library does around it."""
        if max(text) < _SETTLED:
            return b"".join(map(self.merged.__getitem__, PIECES.findall(text)))
        return self.whole(text)

    def encode(self, text: str) -> bytes:
        if not self.by_fragment or any(token in text for token in self.added):
            return self.whole(text)
        first, *rest = _CUT.split(text) if _SPANNED.search(text) else text.split(" ")
        return self.whole(first) + b"".join(map(self.after_space.__getitem__, rest))

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """``encode`` of each text, for far less when there are many."""
        for part in in_chunks(texts, _AT_ONCE):
            begins = [self._beginning(text) for text in texts[part]]
            found = iter(self._after([text[begin:] for text, begin in zip(texts[part], begins) if begin]))
            for text, begin in zip(texts[part], begins):
                yield self.beginnings[text[:begin]] + next(found) if begin else self.encode(text)

    def _beginning(self, text: str) -> int:
        """Where the first certain cut of a text is, or 0 if it is encoded alone."""
        if not self.merger or _APART.search(text) or any(token in text for token in self.added):
            return 0
        begin = text.find(" ")
        return len(text) if begin < 0 else 0 if text[begin - 1:begin].isspace() else begin

    def _after(self, texts: list[str]) -> list[bytes]:
        """Ids of texts that are empty or begin with a space after a cut."""
        data = [text.encode() for text in texts]
        last = np.array([len(one) for one in data], np.int64).cumsum()
        data = b"".join(data)
        held = np.frombuffer(data, np.uint8)
        cut = held == 32
        cut[1:] &= (held[:-1] != 32) & (held[:-1] - np.uint8(9) > 4)
        cut[last[last < len(held)]] = True
        starts = np.append(np.flatnonzero(cut), len(held))
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
        ids, ends = self._distinct(fragments.dictionary)
        which = fragments.indices.to_numpy()
        counts = np.diff(ends, prepend=0)[which]
        total = np.concatenate([[0], counts.cumsum()])
        joined = ids[np.arange(total[-1]) + np.repeat(ends[which] - total[1:], counts)].astype("<u4").tobytes()
        ends = (total[np.searchsorted(starts, last)] * 4).tolist()
        return [joined[begin:end] for begin, end in zip([0, *ends], ends)]

    def _distinct(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all fragments, and where those of each end."""
        _, ends, data = fragments.buffers()
        ends = np.frombuffer(ends, np.int64, len(fragments) + 1)[1:]
        held = np.frombuffer(data or b"", np.uint8)[:ends[-1] if len(ends) else 0]
        text = held.tobytes().decode()
        places = np.append(np.flatnonzero(held & 0xC0 != 0x80), len(held))  # of characters

        def ends_of(pieces: list[str]) -> np.ndarray:
            return places[np.fromiter(map(len, pieces), np.int64, len(pieces)).cumsum()]

        pieces = ends_of(PIECES.findall(text))
        last = np.searchsorted(pieces, ends)
        if (pieces[last] != ends).any():  # white space of two fragments was taken as one piece
            pieces = ends_of([piece for one in fragments.to_pylist() for piece in PIECES.findall(one.decode())])
            last = np.searchsorted(pieces, ends)
        ids, counts = self.merger.merge(held, pieces, lambda piece: np.frombuffer(self._piece(piece.decode()), "<u4"))
        return ids, counts.cumsum()[last]


@lru_cache(maxsize=2)
def fragment_encoder(spec: str) -> FragmentEncoder:
    """One encoder per worker process, kept between tasks."""
    return FragmentEncoder(spec)
