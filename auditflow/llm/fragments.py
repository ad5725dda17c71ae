"""Byte-pair encoding by certain cuts, and decoding.

Byte pairs that stand next to each other inside no token of the vocabulary
can never be merged across. A text may be cut at each of them, its fragments
encoded on their own, and the ids put together: the result is the encoding
of the whole. White space is such a cut in vocabularies with word ends, so
most fragments are words, which repeat and are encoded once.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE

from auditflow.llm.memo import Memo
from auditflow.llm.vocabulary import share_vocabulary

# str.split also splits at these separators, which tokenizers keep as text.
_KEPT_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE_SPACE = re.compile("[^\\S\x1c-\x1f]+")


class CutEncoder:
    """Encode and decode with a BPE tokenizer file that drops white space and
    marks word ends, or with any other file (then each text is one fragment).
    """

    def __init__(self, spec: str):
        parts = json.loads(spec)
        model = parts["model"]
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token["content"] for token in parts.get("added_tokens", ())]
        suffix = model.get("end_of_word_suffix") or ""
        self.cuts = bool(suffix) and parts.get("pre_tokenizer") is not None
        self.ends = self.tokenizer.model
        # The same merges for fragments that do not end their word.
        merges = [tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
        self.inside = BPE(model["vocab"], merges) if self.cuts else None
        self.joined = {pair for token in model["vocab"] for body in [token.removesuffix(suffix)]
                       for pair in zip(body, body[1:])}
        self.ids = Memo(self._word_ids)
        self.pieces = None
        if parts.get("decoder") is None:
            size = self.tokenizer.get_vocab_size(with_added_tokens=True)
            self.pieces = [self.tokenizer.id_to_token(number) for number in range(size)]

    def _word_ids(self, word: str) -> bytes:
        """Ids of text without white space."""
        if any(token in word for token in self.special):
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if self.tokenizer.normalizer:
            word = self.tokenizer.normalizer.normalize_str(word)
        out = array("I")
        for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word):
            begin = 0
            for at, pair in enumerate(zip(piece, piece[1:]), 1):
                if pair not in self.joined:
                    out.extend(token.id for token in self.inside.tokenize(piece[begin:at]))
                    begin = at
            out.extend(token.id for token in self.ends.tokenize(piece[begin:]))
        return out.tobytes()

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of a whole text."""
        if not self.cuts:
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        words = filter(None, _WHITE_SPACE.split(text)) if _KEPT_SEPARATORS.search(text) else text.split()
        return b"".join(map(self.ids.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The text that the tokenizer gives for ``ids``, special tokens kept."""
        numbers = array("I", ids)
        if self.pieces is None:
            return self.tokenizer.decode(numbers.tolist(), skip_special_tokens=False)
        return " ".join(map(self.pieces.__getitem__, numbers))


@lru_cache(maxsize=2)
def cut_encoder(spec: str) -> CutEncoder:
    """One encoder per worker process, kept between tasks."""
    return CutEncoder(spec)


def encode_texts(docs: DataFrame, vocabulary: str, folder: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text", outputs: tuple[str, ...] = ("ids", "decoded")) -> DataFrame:
    """Encode every text and decode it again.

    Returns one row per row of ``docs``: the id, ``n_tokens`` and the columns
    that ``outputs`` names: ``ids`` (array of int), ``decoded`` (string),
    ``ids_sha256`` and ``decoded_sha256`` (lowercase hex, of the ids as
    little-endian unsigned 32-bit integers and of the decoded text in UTF-8).
    A null text counts as empty; ids may be null or repeat; other columns are
    ignored.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary, folder)
    kinds = {"ids": "array<int>", "decoded": "string", "ids_sha256": "string", "decoded_sha256": "string"}
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = cut_encoder(shared.value)
        for batch in batches:
            columns = {"n_tokens": [], **{name: [] for name in outputs}}
            for text in batch.column(1).to_pylist():
                ids = encoder.encode(text or "")
                columns["n_tokens"].append(len(ids) // 4)
                if "ids" in columns:
                    columns["ids"].append(array("i", ids))
                if "ids_sha256" in columns:
                    columns["ids_sha256"].append(hashlib.sha256(ids).hexdigest())
                if "decoded" in columns or "decoded_sha256" in columns:
                    decoded = encoder.decode(ids)
                    if "decoded" in columns:
                        columns["decoded"].append(decoded)
                    if "decoded_sha256" in columns:
                        columns["decoded_sha256"].append(hashlib.sha256(decoded.encode()).hexdigest())
            arrays = {"n_tokens": pa.int64(), "ids": pa.list_(pa.int32())}
            yield pa.RecordBatch.from_pydict({id_col: batch.column(0)} | {
                name: pa.array(values, arrays.get(name, pa.string())) for name, values in columns.items()})

    schema = f"`{id_col}` {id_type}, n_tokens long" + "".join(f", {name} {kinds[name]}" for name in outputs)
    return docs.select(id_col, text_col).mapInArrow(encode, schema)
