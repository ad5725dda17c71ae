"""Token counts, encodings, record files and packing against the tokenizers
library itself."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from array import array

import pytest
from tokenizers import Tokenizer

from auditflow.llm import fragments, packing, records, token_counts
from auditflow.llm.checksums import crc32c
from auditflow.llm.vocabulary import FragmentEncoder, vocabulary_text

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def load(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = load(BYTES)
    return {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in texts.items()}


def packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def test_counts_at_every_prefix(docs, texts, ids):
    found = {row["doc_id"]: row for row in token_counts.count_tokens(docs, BYTES, budget=50, keep_steps=True).collect()}
    assert {i: row["n_tokens"] for i, row in found.items()} == {i: len(one) for i, one in ids.items()}
    assert all(found[i]["n_bytes"] == len((text or "").encode()) for i, text in texts.items())
    assert all(found[i]["over_limit"] == (len(one) > 50) for i, one in ids.items())
    tokenizer = load(BYTES)
    for i in (0, 53, 54):
        counts = [len(tokenizer.encode(texts[i][:end], add_special_tokens=False).ids)
                  for end in range(len(texts[i]) + 1)]
        steps = bytes(found[i]["token_steps"])
        assert [token_counts.tokens_in_prefix(steps, end) for end in range(len(counts))] == counts
        assert found[i]["fitting_chars"] == max(end for end, count in enumerate(counts) if count <= 50)


def test_encode_and_decode(docs, texts):
    tokenizer = load(WORDS)
    for row in fragments.encode_texts(docs, WORDS, outputs=("ids", "decoded", "ids_sha256")).collect():
        expected = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == expected and row["n_tokens"] == len(expected)
        assert row["decoded"] == tokenizer.decode(expected, skip_special_tokens=False)
        assert row["ids_sha256"] == hashlib.sha256(packed(expected)).hexdigest()


def test_record_files_hold_all_ids_in_order(docs, ids):
    index = records.write_records(docs, BYTES, end_id=0)
    start = 0
    for row in records.read_records(index).orderBy("doc_id").collect():
        expected = [*ids[row["doc_id"]], 0]
        assert (row["start"], row["ids"], row["ids_crc32"]) == (start, expected, zlib.crc32(packed(expected)))
        start += len(expected)


def test_new_words_of_many_texts_are_merged_together(monkeypatch):
    # Made-up texts of odd parts: spaces in rows, contractions, cut words, long runs.
    draw, tokenizer = random.Random(5), load(BYTES)
    parts = [" ", " ", " ", "  ", "\n", "\n    ", "\t", "'s", "'ll", "'", "the", "Wörter", "naïve", "12", "3", "***", ".", ",",
             "\xa0", "中", "\x1c", "é", "=" * 70, "ab" * 50, "<|endoftext|>", "\x00"]
    texts = ["".join(draw.choices(parts[:draw.choice([18, 24, 26])], k=draw.randint(0, 30))) for _ in range(3000)]
    encoder = FragmentEncoder(vocabulary_text(BYTES))
    expected = [packed(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]
    assert list(encoder.encode_all(texts)) == expected
    words = ["a " + " ".join("".join(draw.choices("etaoinsh", k=9)) for _ in range(50)) for _ in range(20)]
    expected = [packed(tokenizer.encode(text, add_special_tokens=False).ids) for text in words]
    monkeypatch.setattr(encoder, "_piece", None)  # merges one word at a time
    assert list(encoder.encode_all(words)) == expected


def test_known_checksum():
    assert crc32c([b"123456789", b"", b"a"]).tolist() == [0xE3069283, 0, 0xC1D04330]


def test_packing_places_every_piece_once(docs, ids):
    rows = packing.pack_documents(docs, BYTES, end_id=2, capacity=128, keep_ids=True).collect()
    found: dict[int, list] = {}
    places: dict[int, list] = {}
    for row in rows:
        assert row["length"] == len(row["ids"]) and row["ids_crc32"] == zlib.crc32(packed(row["ids"]))
        found.setdefault(row["doc_id"], []).append((row["piece"], row["start"], row["ids"]))
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for i, pieces in found.items():
        assert [token for _, _, part in sorted(pieces) for token in part] == [*ids[i], 2]
        assert all(len(part) == 128 for piece, _, part in pieces if piece)
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 128
    total = sum(row["length"] for row in rows)
    assert len(places) <= -(-total // 128) * 1.05 + 1


def test_patterns_use_no_more_than_there_is():
    histogram = {size: 40_000 // size for size in range(1, 257)} | {100: 90_000}
    plan, n = packing.plan_sequences(histogram, 256)
    assert set(plan[:, 0]) == set(histogram)
    assert n <= -(-sum(size * count for size, count in histogram.items()) // 256) * 1.2


def test_empty_tables(no_docs):
    assert token_counts.count_tokens(no_docs, BYTES).count() == 0
    assert fragments.encode_texts(no_docs, WORDS).count() == 0
    assert records.read_records(records.write_records(no_docs, BYTES)).count() == 0
    assert packing.pack_documents(no_docs, BYTES).count() == 0
