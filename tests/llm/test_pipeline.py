"""The corpus pipeline's stages on made-up documents."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

import corpus_pipeline


def test_packed_sequences_hold_the_token_ids(text_spark, docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found: dict[int, list] = {}
    for row in corpus_pipeline.pack_sequences(text_spark, docs, "").collect():
        found.setdefault(row["doc_id"], []).append((row["piece"], row["ids"]))
    for i, text in texts.items():
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert [token for _, ids in sorted(found[i]) for token in ids] == [*expected, 2]
