"""Sinks: the typed table, the quarantine and the structured log.

The table is a Parquet folder with one sub-folder per batch
(``batch_id=N``, see ``runs``). A batch is written with overwrite, so
replaying batch N replaces its own rows instead of adding copies; every batch
is written with the full schema current at that time. Since schemas only grow, reading the
whole folder with the newest schema gives nulls for new fields in older
rows, inside lists of records too.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditflow.sources.schemas import TableSchema

LOG_NAME = "enriched_log"

def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch under ``folder/batch_id=N``, replacing an earlier
    attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """All batches of a table, optionally under a (newer) schema; adds the
    ``batch_id`` column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))
    return reader.parquet(folder)


def write_schema(spark: SparkSession, schema: TableSchema, folder: str, batch_id: int) -> None:
    """Store the schema that a batch left its table with."""
    rows = [(f.order, list(f.parts), f.field_type, f.mode) for f in schema.flat()]
    write_batch(spark.createDataFrame(
        rows, "field_order int, parts array<string>, field_type string, mode string"), folder, batch_id)


def read_stored(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame | None:
    """What a folder holds, or ``None`` if nothing has been written there."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(folder)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def stored_schema(spark: SparkSession, folder: str, declared: TableSchema | None,
                  upto: int | None = None) -> TableSchema | None:
    """The newest schema of a table, that of batch ``upto`` at the latest;
    ``declared`` if none is stored yet."""
    stored = read_stored(spark, folder)
    if stored is None:
        return declared
    if upto is not None:
        stored = stored.where(F.col("batch_id") <= upto)
    newest = stored.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return declared
    rows = stored.where(F.col("batch_id") == newest).collect()
    return TableSchema.from_rows([(r.field_order, r.parts, r.field_type, r.mode) for r in rows])


def log_entries(records: DataFrame, payload: str = "payload", log_name: str = LOG_NAME,
                keep: tuple = ()) -> DataFrame:
    """One JSON line per record: the log name, the message id and the whole
    record as a structured payload; beside it the columns ``keep``."""
    return records.select(*keep, F.to_json(F.struct(
        F.lit(log_name).alias("log_name"), F.col("message_id"),
        F.col(payload).alias("payload"))).alias("value"))


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Entries written by ``log_entries``: ``log_name``, ``message_id`` and
    the ``payload`` as VARIANT."""
    lines = spark.read.text(folder)
    entry = F.parse_json("value")
    return lines.select(F.variant_get(entry, "$.log_name", "string").alias("log_name"),
                        F.variant_get(entry, "$.message_id", "bigint").alias("message_id"),
                        F.variant_get(entry, "$.payload", "variant").alias("payload"))
