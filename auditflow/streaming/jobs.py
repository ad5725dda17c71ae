"""Structured Streaming versions of the jobs.

The jobs that append to tables and logs hand each micro-batch to the batch job
through ``foreachBatch``. It asks the outputs which messages they already hold,
so redeliveries count once however late they come, whoever loaded them first,
and a micro-batch replayed after a failure or restart adds nothing twice.

Inside ``foreachBatch`` the micro-batch is a batch DataFrame, so adaptive
execution (skew splitting, broadcast conversion) applies there too.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditflow.functions import variants as V
from auditflow.functions.times import fixed_window
from auditflow.operators.decode import decode_bodies, top_level_insert_id
from auditflow.operators.dimension import (DEFAULT_BROADCAST_LIMIT, dimension_bytes,
                                           latest_projects)
from auditflow.operators.labels import lookup_key
from auditflow.plans import jobs
from auditflow.plans.growing import load_in_windows
from auditflow.sources.schemas import TableSchema
from auditflow.sources.sinks import write_batch


def distinct_stream(messages: DataFrame) -> DataFrame:
    """Drop redelivered copies of a message, however late they come. Every
    message id stays in the state store, which keeps it on disk."""
    return messages.dropDuplicates(["message_id"]).select("message_id", "publish_time", "data")


def start_batches(stream: DataFrame, handle: Callable, checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Hand each micro-batch and its number to ``handle``."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def snapshot_dimension(listing: DataFrame, folder: str,
                       broadcast_limit: int | None = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Take the project dimension once: write the latest versions to a new
    sub-folder of ``folder`` and read them back, broadcast when measured
    small enough. Earlier snapshots are left in place."""
    path = f"{folder.rstrip('/')}/taken={uuid.uuid4().hex}"
    latest_projects(listing).write.parquet(path)
    dim = listing.sparkSession.read.parquet(path)
    if broadcast_limit is not None and dimension_bytes(dim) <= broadcast_limit:
        dim = F.broadcast(dim)
    return dim


def start_enrich(messages: DataFrame, log_folder: str, quarantine_folder: str, checkpoint: str,
                 dimension: DataFrame | None = None,
                 refresh: Callable[[], DataFrame] | None = None, **trigger) -> StreamingQuery:
    """Streaming enrichment. The dimension is either a fixed snapshot
    (``dimension``) or re-read for every micro-batch (``refresh``), so that
    label changes apply from the next batch on."""
    if (dimension is None) == (refresh is None):
        raise ValueError("give exactly one of dimension and refresh")

    def handle(batch: DataFrame, _batch_id: int) -> None:
        jobs.enrich_backfill(batch, None, log_folder, quarantine_folder, broadcast_limit=None,
                             dimension=refresh() if refresh is not None else dimension)

    return start_batches(messages, handle, checkpoint, **trigger)


def start_ingest(messages: DataFrame, schema: TableSchema, table_folder: str,
                 quarantine_folder: str, checkpoint: str,
                 **trigger) -> StreamingQuery:
    """Streaming ingestion under a schema taken once at start: accepted rows
    to the typed table, all others to the quarantine; never retried."""

    def handle(batch: DataFrame, _batch_id: int) -> None:
        jobs.ingest_backfill(batch, schema, table_folder, quarantine_folder)

    return start_batches(messages, handle, checkpoint, **trigger)


def start_recover(messages: DataFrame, declared: TableSchema, table_folder: str,
                  quarantine_folder: str, report_folder: str, checkpoint: str,
                  minutes: float = 0.1, **trigger) -> StreamingQuery:
    """Streaming ingestion with recovery: within each micro-batch the
    rejects are grouped in arrival windows (``publish_time`` stands for
    arrival) and, window after window, extend the table schema by new
    fields; rejects that then fit are loaded into the same table. Each
    micro-batch is one run of ``load_in_windows``.
    """
    def handle(batch: DataFrame, _batch_id: int) -> None:
        load_in_windows(batch, declared, table_folder, quarantine_folder, report_folder, minutes)

    return start_batches(messages, handle, checkpoint, **trigger)


def start_dedupe_entries(messages: DataFrame, out_folder: str, checkpoint: str,
                         **trigger) -> StreamingQuery:
    """Keep the first message seen per JSON-string insertId, however far
    apart its copies arrive: the state holds every insertId seen, and the
    checkpoint keeps it across restarts, so no insertId is emitted twice."""
    decoded = decode_bodies(messages)
    # Rows without a string insertId are told apart by message, so that they
    # share no key. They are removed after the de-duplication, which a filter
    # is never pushed below, so the bodies are parsed once.
    keyed = (decoded.select("message_id", "publish_time",
                            F.when(F.col("status") == V.OK,
                                   top_level_insert_id(F.col("payload"))).alias("insert_id"))
             .withColumn("loose_id", F.when(F.col("insert_id").isNull(), F.col("message_id")))
             .dropDuplicates(["insert_id", "loose_id"])
             .filter(F.col("insert_id").isNotNull()).drop("loose_id"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_folder, batch_id)

    return start_batches(keyed, handle, checkpoint, **trigger)


def start_severity_by_hour(messages: DataFrame, out_folder: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Count distinct entries per publish hour, project and severity.

    Each micro-batch writes its own partial counts (``batch_id=N``) and
    ``read_severity_counts`` sums them. No row is ever late - a row
    published hours ago simply adds to its own hour in a later batch - and
    no aggregation state grows with the number of hours seen.
    """
    distinct = distinct_stream(messages)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_bodies(batch)
        start, _end = fixed_window(F.col("publish_time"), 3600)
        rows = decoded.select(
            "status", start.alias("window_start"),
            lookup_key(F.col("payload")).alias("project_id"),
            V.string_value(V.member(F.col("payload"), "severity")).alias("severity"))
        counts = (rows.groupBy("status", "window_start", "project_id", "severity")
                  .agg(F.count("*").alias("entries"))
                  .filter(F.col("status") == V.OK).drop("status"))
        write_batch(counts, out_folder, batch_id)

    return start_batches(distinct, handle, checkpoint, **trigger)


def read_severity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Totals over all micro-batches written by ``start_severity_by_hour``."""
    return (spark.read.parquet(folder).groupBy("window_start", "project_id", "severity")
            .agg(F.sum("entries").alias("entries")))


__all__ = ["distinct_stream", "start_batches", "snapshot_dimension", "start_enrich", "start_ingest",
           "start_recover", "start_dedupe_entries", "start_severity_by_hour", "read_severity_counts"]
