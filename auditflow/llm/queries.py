"""The operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.llm import (
    filter_audit,
    fragments,
    near_duplicates,
    nearest,
    packing,
    quality_rules,
    records,
    repeated_passages,
    token_counts,
    url_filter,
    warc,
)

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 1024
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and where a 1024-token sequence would end."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), BYTE_VOCABULARY,
                                     budget=SEQUENCE_TOKENS)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest vectors of every fiftieth one, among all vectors."""
    return nearest.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return fragments.encode_texts(_table(spark, folder, "documents"), WORD_VOCABULARY,
                                  outputs=("ids_sha256", "decoded_sha256"))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records; place, size and checksum of each
    as read back from the files."""
    index = records.write_records(_table(spark, folder, "documents"), BYTE_VOCABULARY, end_id=0)
    return records.read_records(index, keep_ids=False)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, each payload once; what the archives hold of each."""
    return warc.read_archives(warc.write_archives(_table(spark, folder, "pages")), keep=())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document's pieces in sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), BYTE_VOCABULARY, end_id=2,
                                  capacity=SEQUENCE_TOKENS)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), length=3, percent=85)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without 20-word passages that occur
    earlier."""
    return repeated_passages.kept_words(_table(spark, folder, "documents"), window=20)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document and whether the quality rules keep it."""
    return quality_rules.assess(_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove per language, in every order."""
    return filter_audit.audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules or by what they teach."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)
