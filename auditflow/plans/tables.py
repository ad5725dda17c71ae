"""Access to the four input tables in one folder, and the shared first steps
(decode, narrow, de-duplicate) most plans start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.operators.decode import decode_bodies
from auditflow.operators.labels import extract_labels
from auditflow.session import apply_job_conf
from auditflow.sources.failed_inserts import read_failed_inserts
from auditflow.sources.messages import read_messages
from auditflow.sources.projects import read_project_listing
from auditflow.sources.schemas import declared_schema, read_schema_fields

ENTRIES = "audit_logs.entries"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def messages(spark: SparkSession, folder: str, spread: bool = True) -> DataFrame:
    """The message table; ``spread=False`` for plans that never decode
    bodies and so need no extra parallelism on a small scan."""
    apply_job_conf(spark)
    return read_messages(spark, table_path(folder, "pubsub_messages"), spread=spread)


def listing(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_conf(spark)
    return read_project_listing(spark, table_path(folder, "project_listing"))


def schema_fields(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_conf(spark)
    return read_schema_fields(spark, table_path(folder, "schema_fields"))


def failed_inserts(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_conf(spark)
    return read_failed_inserts(spark, table_path(folder, "failed_inserts"))


def entries_schema(spark: SparkSession, folder: str, destination: str = ENTRIES):
    return declared_schema(schema_fields(spark, folder), destination)


def distinct_then_keep(rows: DataFrame, keep) -> DataFrame:
    """One row per ``message_id``, then only the rows meeting ``keep``.

    The filter is applied above the de-duplicating aggregate on purpose: a
    predicate on a decoded column placed below it would be pushed down to
    the scan with the whole decode inlined, parsing every body twice.
    """
    return rows.dropDuplicates(["message_id"]).filter(keep)


def records(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """Distinct decoded objects (status ok) with the lookup key and the
    record's own label map."""
    msgs = extract_labels(decode_bodies(messages(spark, folder)))
    cols = ["message_id", "publish_time", "status", "project_id", "key_status", "record_labels",
            *extra]
    return distinct_then_keep(msgs.select(*cols), F.col("status") == "ok").drop("status")
