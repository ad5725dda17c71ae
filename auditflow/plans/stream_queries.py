"""Queries that run a job (streaming or backfill) into a fresh folder under
the shared folder, to completion, and return its output read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.functions import variants as V
from auditflow.operators.conform import ACCEPTED
from auditflow.operators.decode import decode_bodies, top_level_insert_id
from auditflow.operators.dimension import latest_projects
from auditflow.plans import jobs, tables
from auditflow.session import run_folder
from auditflow.sources.messages import read_message_stream
from auditflow.sources.sinks import read_log
from auditflow.streaming import jobs as streams
from auditflow.streaming import sessions

MESSAGES_FILE = "pubsub_messages.parquet"


def message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The message table of ``folder``, a file or a folder of files, read as a
    stream."""
    tables.messages(spark, folder)  # applies the job settings
    # Only a pattern may stand for either; a plain path must be a folder.
    return read_message_stream(spark, f"{folder.rstrip('/')}/{{{MESSAGES_FILE}}}")


def log_labels(spark: SparkSession, log_folder: str) -> DataFrame:
    """Labels of the written log entries, one row per entry and label."""
    log = read_log(spark, log_folder)
    labels = V.as_map(F.try_variant_get("payload", "$.resource.labels", "variant"))
    return (log.select("message_id", "log_name", F.explode(labels).alias("label_key", "_v"))
            .select("message_id", "log_name", "label_key",
                    V.text_value(F.col("_v")).alias("label_value")))


def enrich_logs_stream(spark: SparkSession, folder: str) -> DataFrame:
    base = run_folder(spark, "enrich_logs_stream")
    dim = streams.snapshot_dimension(tables.listing(spark, folder), f"{base}/dimension")
    q = streams.start_enrich(message_stream(spark, folder), f"{base}/log", f"{base}/quarantine",
                             f"{base}/checkpoint", dimension=dim)
    q.awaitTermination()
    return log_labels(spark, f"{base}/log")


def enrich_with_refresh_stream(spark: SparkSession, folder: str) -> DataFrame:
    base = run_folder(spark, "enrich_with_refresh_stream")

    def refresh() -> DataFrame:
        return latest_projects(tables.listing(spark, folder))

    q = streams.start_enrich(message_stream(spark, folder), f"{base}/log", f"{base}/quarantine",
                             f"{base}/checkpoint", refresh=refresh)
    q.awaitTermination()
    return log_labels(spark, f"{base}/log")


def enrich_logs_backfill(spark: SparkSession, folder: str) -> DataFrame:
    base = run_folder(spark, "enrich_logs_backfill")
    jobs.enrich_backfill(tables.messages(spark, folder), tables.listing(spark, folder),
                         f"{base}/log", f"{base}/quarantine")
    return log_labels(spark, f"{base}/log")


def table_and_quarantine(spark: SparkSession, table: str, quarantine: str) -> DataFrame:
    """Where every message ended: the table (with its origin as reason) or
    the quarantine (with the refusal reason)."""
    rows = spark.read.parquet(table).select(
        F.col(jobs.ID).alias("message_id"), F.lit("table").alias("destination"),
        F.when(F.col(jobs.ORIGIN) == jobs.INGESTED, ACCEPTED).otherwise(F.col(jobs.ORIGIN))
        .alias("reason"))
    held = jobs.read_quarantine(spark, quarantine).select(
        "message_id", F.lit("quarantine").alias("destination"), "reason")
    return rows.unionByName(held)


def ingest_logs_stream(spark: SparkSession, folder: str) -> DataFrame:
    base = run_folder(spark, "ingest_logs_stream")
    schema = tables.entries_schema(spark, folder)
    q = streams.start_ingest(message_stream(spark, folder), schema, f"{base}/table",
                             f"{base}/quarantine", f"{base}/checkpoint")
    q.awaitTermination()
    return table_and_quarantine(spark, f"{base}/table", f"{base}/quarantine")


def ingest_logs_backfill(spark: SparkSession, folder: str) -> DataFrame:
    base = run_folder(spark, "ingest_logs_backfill")
    jobs.ingest_backfill(tables.messages(spark, folder), tables.entries_schema(spark, folder),
                         f"{base}/table", f"{base}/quarantine")
    return table_and_quarantine(spark, f"{base}/table", f"{base}/quarantine")


def recover_rejected_stream(spark: SparkSession, folder: str) -> DataFrame:
    base = run_folder(spark, "recover_rejected_stream")
    q = streams.start_recover(message_stream(spark, folder), tables.entries_schema(spark, folder),
                              f"{base}/table", f"{base}/quarantine", f"{base}/load_report",
                              f"{base}/checkpoint")
    q.awaitTermination()
    return table_and_quarantine(spark, f"{base}/table", f"{base}/quarantine")


def dedupe_entries_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Kept messages per insertId from the stream, with the number of
    distinct messages that carried each insertId."""
    base = run_folder(spark, "dedupe_entries_stream")
    q = streams.start_dedupe_entries(message_stream(spark, folder), f"{base}/kept",
                                     f"{base}/checkpoint")
    q.awaitTermination()
    kept = spark.read.parquet(f"{base}/kept")
    msgs = decode_bodies(tables.messages(spark, folder))
    ids = msgs.select("message_id", "status",
                      top_level_insert_id(F.col("payload")).alias("insert_id"))
    copies = (tables.distinct_then_keep(ids, (F.col("status") == V.OK) & F.col("insert_id").isNotNull())
              .groupBy("insert_id").agg(F.count("*").alias("copies")))
    return kept.join(copies, "insert_id").select(
        "insert_id", "copies", F.col("message_id").alias("kept_message_id"),
        F.col("publish_time").alias("kept_publish_time"))


def severity_by_hour_stream(spark: SparkSession, folder: str) -> DataFrame:
    base = run_folder(spark, "severity_by_hour_stream")
    q = streams.start_severity_by_hour(message_stream(spark, folder), f"{base}/counts",
                                       f"{base}/checkpoint")
    q.awaitTermination()
    return streams.read_severity_counts(spark, f"{base}/counts")


def caller_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of each caller, at most 30 minutes between two calls."""
    base = run_folder(spark, "caller_sessions_stream")
    q = sessions.start_caller_sessions(message_stream(spark, folder), base, f"{base}/checkpoint")
    q.awaitTermination()
    return sessions.read_sessions(spark, base)
