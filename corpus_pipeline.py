"""From raw documents to packed training sequences.

Each stage reads the table that the one before it wrote. The first three
return documents; the last returns their pieces with token ids and places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditflow.llm import near_duplicates, packing, quality_rules, repeated_passages
from auditflow.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that of smallest id, and
    a single row of it."""
    groups = near_duplicates.near_duplicates(docs, length=5, percent=80)
    docs = near_duplicates.one_row_each(docs, near_duplicates.repeated_ids(docs))
    return docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that occur earlier."""
    return repeated_passages.remove_repeats(docs, window=50)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids and their places in sequences
    of 1024 tokens."""
    return packing.pack_documents(docs, "byte_bpe_50k.json", end_id=2, capacity=1024, keep_ids=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
