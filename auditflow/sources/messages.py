"""The message envelope: raw queue messages as a table or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared envelope of a queue message. Reading with it (never inferring)
# keeps the scan schema stable and lets Parquet prune unread columns.
ENVELOPE = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("ordering_key", T.StringType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("data", T.BinaryType()),
])


def read_messages(spark: SparkSession, path: str, spread: bool = True) -> DataFrame:
    """Stored messages (a backfill) under the envelope schema.

    Decoding and checking are CPU-heavy per row, so a scan that yields
    fewer partitions than the session has cores (a small table stored as
    one row group) is spread round-robin over the cores. Large inputs
    already split into many partitions and are left alone.
    """
    df = spark.read.schema(ENVELOPE).parquet(path)
    return spread_small(df) if spread else df


def spread_small(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's cores when its scan yields
    fewer partitions than that; otherwise return it unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_message_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages as an unbounded stream of Parquet files arriving in
    ``folder`` (only names matching ``file_glob`` when given).

    Any broker source can replace this one as long as it is projected to
    ``ENVELOPE``.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
