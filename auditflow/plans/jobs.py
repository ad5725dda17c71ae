"""Batch jobs: enrichment and ingestion backfills, recovery of the
quarantine, and replay of rows a table refused earlier.

Every job takes input DataFrames and output folders, and appends to what
earlier runs wrote there (see ``sources.runs``): messages that a run has
loaded before are left out, so overlapping inputs and repeated runs add
nothing twice. Only schema-sized summaries and counts reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditflow.functions import variants as V
from auditflow.functions.labels import STATIC_LABELS
from auditflow.operators.conform import (ACCEPTED, TYPE_MISMATCH, UNKNOWN_FIELD, classify,
                                         classify_by_destination, typed_row)
from auditflow.operators.decode import decode_bodies
from auditflow.operators.dimension import DEFAULT_BROADCAST_LIMIT
from auditflow.operators.labels import (FOUND, enriched_labels, extract_labels, lookup_projects,
                                        replace_labels)
from auditflow.operators.structures import structure
from auditflow.plans.recover import RECOVERED, recover_batch, recover_by_destination, recoverable
from auditflow.session import materialize
from auditflow.sources.schemas import TableSchema
from auditflow.sources.runs import Runs
from auditflow.sources.sinks import (log_entries, read_batches, read_stored, stored_schema, write_batch,
                                     write_schema)

ID = "__message_id"
ORIGIN = "__origin"
INGESTED = "ingested"
RAW = ("message_id", "publish_time", "data")


def distinct_envelopes(messages: DataFrame) -> DataFrame:
    """One row per message id. Copies are identical, so the shuffle keeps
    any; it runs before decoding so that each body is parsed once."""
    return messages.select("message_id", "publish_time", "data").dropDuplicates(["message_id"])


def enrich(messages: DataFrame, listing: DataFrame | None = None,
           dimension: DataFrame | None = None, static: dict | None = None,
           broadcast_limit: int | None = DEFAULT_BROADCAST_LIMIT,
           distinct: bool = True, on_error: str = "quarantine") -> DataFrame:
    """Decode, look up and merge labels: one row per distinct message with
    ``reason`` (``enriched`` or why not) and, for enriched ones, the whole
    record with its new labels in ``payload``. ``distinct=False`` skips the
    de-duplication for input that is already distinct (a de-duplicated
    stream). ``on_error="fail"`` stops the job at the first message that
    does not decode or whose project lookup fails, instead of quarantining
    it."""
    static = STATIC_LABELS if static is None else static
    base = distinct_envelopes(messages) if distinct else messages
    recs = extract_labels(decode_bodies(base, on_error=on_error))
    looked = lookup_projects(recs, listing, broadcast_limit=broadcast_limit, dimension=dimension)
    if on_error == "fail":
        looked = looked.withColumn(
            "lookup_status",
            F.when(F.col("lookup_status") == FOUND, F.col("lookup_status")).otherwise(
                F.raise_error(F.concat(F.lit("project lookup refused: "), F.col("lookup_status")))
                .cast("string")))
    found = F.col("lookup_status") == FOUND
    labels = enriched_labels(F.col("record_labels"), F.col("project_labels"), static)
    return looked.select(
        "message_id", "publish_time", "data", "project_id",
        F.when(F.col("status") != V.OK, F.col("status"))
        .when(found, "enriched").otherwise(F.col("lookup_status")).alias("reason"),
        F.when((F.col("status") == V.OK) & found,
               replace_labels(F.col("payload"), labels)).alias("payload"))


def _counts(out: DataFrame, loaded: Column) -> DataFrame:
    """What a run reports: rows received, loaded and quarantined."""
    return out.agg(F.count("*").alias("received"), F.count_if(loaded).alias("loaded"),
                   F.count_if(~loaded).alias("quarantined"))


def enrich_backfill(messages: DataFrame, listing: DataFrame | None, log_folder: str,
                    quarantine_folder: str, broadcast_limit: int | None = DEFAULT_BROADCAST_LIMIT,
                    dimension: DataFrame | None = None) -> None:
    """Append enriched records to the log folder and failures (message id,
    raw body, reason) to the quarantine, for all messages that no earlier run
    has brought there."""
    runs = Runs(messages.sparkSession, log_folder)
    out = enrich(runs.unseen(messages.select(*RAW)), listing, broadcast_limit=broadcast_limit, dimension=dimension,
                 distinct=False).persist()  # both sinks read it once
    try:
        if runs.last >= 0 and out.isEmpty():
            return
        enriched = F.col("reason") == "enriched"
        write_log_batch(out.filter(enriched), log_folder, runs.number)
        write_batch(out.filter(~enriched).select(*RAW, "reason"), quarantine_folder, runs.number)
        runs.finish("enrich", _counts(out, enriched), out)
    finally:
        out.unpersist()


def write_log_batch(enriched: DataFrame, folder: str, batch_id: int) -> None:
    log_entries(enriched).write.mode("overwrite").text(f"{folder.rstrip('/')}/batch_id={batch_id}")


def ingest(messages: DataFrame, schema: TableSchema, distinct: bool = True,
           on_error: str = "quarantine") -> DataFrame:
    """Classify distinct messages against ``schema``: ``reason`` plus the
    typed ``row`` for accepted ones. ``on_error="fail"`` stops the job at
    the first body that does not decode; refused rows are still reported,
    never retried."""
    base = distinct_envelopes(messages) if distinct else messages
    out = classify(decode_bodies(base, on_error=on_error), schema)
    return out.select("message_id", "publish_time", "data", "reason",
                      F.when(F.col("reason") == ACCEPTED,
                             typed_row(F.col("payload"), schema)).alias("row"))


def table_rows(rows: DataFrame, origin: str) -> DataFrame:
    """Typed rows with the two bookkeeping columns of the table."""
    return rows.select(F.col("message_id").alias(ID), F.lit(origin).alias(ORIGIN), "row.*")


def ingest_backfill(messages: DataFrame, schema: TableSchema, table_folder: str,
                    quarantine_folder: str) -> None:
    """Append accepted rows to the typed table, everything else to the
    quarantine with raw body and reason, for all messages that no earlier run
    has brought there. Refused rows are never retried here."""
    runs = table_runs(messages.sparkSession, table_folder, quarantine_folder)
    out = ingest(runs.unseen(messages.select(*RAW)), schema, distinct=False).persist()
    try:
        if runs.last >= 0 and out.isEmpty():
            return
        accepted = F.col("reason") == ACCEPTED
        write_batch(table_rows(out.filter(accepted), INGESTED), table_folder, runs.number)
        write_batch(out.filter(~accepted).select(*RAW, "reason"), quarantine_folder, runs.number)
        runs.finish("ingest", _counts(out, accepted), out)
    finally:
        out.unpersist()


def table_runs(spark: SparkSession, table_folder: str, quarantine_folder: str) -> Runs:
    """Runs that write to a typed table and what belongs to it."""
    return Runs(spark, table_folder, (table_folder, quarantine_folder, released_folder(quarantine_folder),
                                      schema_folder(table_folder)))


def read_table(spark: SparkSession, folder: str, schema: TableSchema | None = None) -> DataFrame:
    struct = None
    if schema is not None:
        struct = T.StructType([T.StructField(ID, T.LongType()), T.StructField(ORIGIN, T.StringType())]
                              + schema.struct_type().fields)
    return read_batches(spark, folder, struct)


def released_folder(quarantine_folder: str) -> str:
    return f"{quarantine_folder.rstrip('/')}_released"


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows that no recovery has released."""
    rows = spark.read.parquet(folder)
    released = read_stored(spark, released_folder(folder), "message_id long, batch_id long")
    return rows if released is None else rows.join(released.select("message_id"), "message_id", "left_anti")


def schema_folder(table_folder: str) -> str:
    return f"{table_folder.rstrip('/')}_schema"


@dataclass
class QuarantineRecovery:
    schema: TableSchema
    outcomes: DataFrame
    report: DataFrame


def recover_quarantine(spark: SparkSession, table_folder: str, quarantine_folder: str,
                       declared: TableSchema, report_folder: str) -> QuarantineRecovery:
    """Infer over all quarantined rejects at once, extend the table's schema,
    append the rows that now fit, release them from the quarantine and write
    a load report. Starts from the schema stored beside the table, whoever
    extended it, so a field never changes its type; ``declared`` is that of
    a table nothing has extended. A repeated recovery changes nothing."""
    runs = table_runs(spark, table_folder, quarantine_folder)
    held = recoverable(read_quarantine(spark, quarantine_folder)).drop("batch_id")
    current = stored_schema(spark, schema_folder(table_folder), declared)
    rejects = materialize(classify(decode_bodies(held).withColumn("structure", structure("payload")), current)
                          .drop("data"), "quarantine_rejects")
    rec = recover_batch(rejects, current)
    outcomes = materialize(rec.outcomes, "recovery_outcomes")
    loaded = outcomes.filter(F.col("outcome") == RECOVERED)
    if rec.evolution.added:
        write_schema(spark, rec.evolution.schema, schema_folder(table_folder), runs.number)
    write_batch(table_rows(loaded, RECOVERED), table_folder, runs.number)
    write_batch(loaded.select("message_id"), released_folder(quarantine_folder), runs.number)
    report = _counts(outcomes, F.col("outcome") == RECOVERED).withColumn("added_fields", F.lit(len(rec.evolution.added)))
    write_batch(report, report_folder, runs.number)
    runs.finish("recover", report)
    return QuarantineRecovery(rec.evolution.schema, outcomes, spark.read.parquet(report_folder))


def enrich_and_load(messages: DataFrame, listing: DataFrame, declared: TableSchema, log_folder: str,
                    table_folder: str, quarantine_folder: str) -> TableSchema:
    """Enrich ``messages``, write the enriched records to the log and append
    them to the typed table. Records with fields that the table lacks extend
    its schema, which is stored and returned. What cannot be enriched or still
    does not fit goes to the quarantine, with raw body and reason. Messages
    that an earlier run has loaded are left out."""
    spark = messages.sparkSession
    runs = table_runs(spark, table_folder, quarantine_folder)
    current = stored_schema(spark, schema_folder(table_folder), declared)
    status = F.when(F.col("reason") == "enriched", V.OK).otherwise(F.col("reason"))
    out = enrich(runs.unseen(messages.select(*RAW)), listing, distinct=False).withColumn("status", status)
    out = materialize(classify(out.withColumn("structure", structure("payload")), current), "enriched_checked")
    if runs.last >= 0 and out.isEmpty():
        return current
    enriched = F.col("status") == V.OK
    write_log_batch(out.filter(enriched), log_folder, runs.number)
    rec = recover_batch(recoverable(out), current, keep=("publish_time", "data"))
    # Raw bodies go to the quarantine only.
    schema, outcomes = rec.evolution.schema, materialize(rec.outcomes.withColumn(
        "data", F.when(F.col("outcome") != RECOVERED, F.col("data"))), "recovery_outcomes")
    fits = out.filter(F.col("reason") == ACCEPTED).select(
        "message_id", typed_row(F.col("payload"), schema).alias("row"))
    recovered = F.col("outcome") == RECOVERED
    if rec.evolution.added:
        write_schema(spark, schema, schema_folder(table_folder), runs.number)
    write_batch(table_rows(fits, INGESTED).unionByName(table_rows(outcomes.filter(recovered), RECOVERED)),
                table_folder, runs.number)
    held = out.filter(~enriched).select(*RAW, "reason").unionByName(
        outcomes.filter(~recovered).select(*RAW, F.col("final_reason").alias("reason")))
    write_batch(held, quarantine_folder, runs.number)
    unloaded = spark.read.parquet(f"{quarantine_folder.rstrip('/')}/batch_id={runs.number}").count()
    runs.finish("enrich and load", out.agg(F.count("*").alias("received")).selectExpr(
        "received", f"received - {unloaded} as loaded", f"{unloaded}L as quarantined",
        f"{len(rec.evolution.added)} as added_fields"), out)
    return schema


def destination_folder(folder: str, destination: str) -> str:
    return f"{folder.rstrip('/')}/destination={quote(destination, safe='')}"


def replay_refused(refused: DataFrame, declared: dict, folder: str) -> dict:
    """Load rows that their tables refused earlier (``failure_id``,
    ``destination``, ``row_json``) and return each destination's schema.

    Fields that a destination lacks extend its schema, which is stored beside
    its table (``destination_folder``). Rows that fit are appended to it, the
    others go to ``folder/quarantine`` with their text and reason. Refusals that
    an earlier run has replayed are left out."""
    spark, quarantine = refused.sparkSession, f"{folder.rstrip('/')}/quarantine"
    tables = {dest: destination_folder(folder, dest) for dest in declared}
    runs = Runs(spark, quarantine, (*tables.values(), *map(schema_folder, tables.values())))
    current = {dest: stored_schema(spark, schema_folder(tables[dest]), schema) for dest, schema in declared.items()}
    refused = materialize(runs.unseen(refused.withColumnRenamed("failure_id", "message_id")).withColumnRenamed(
        "message_id", "failure_id"), "refused_rows")
    if runs.last >= 0 and refused.isEmpty():
        return current
    checked = materialize(classify_by_destination(
        decode_bodies(refused, body="row_json", text=True), current), "replay_checked")
    row = ["failure_id", "destination", "row_json"]
    rejects = recoverable(checked).filter(F.col("destination").isin(*declared))
    evolutions, outcomes = recover_by_destination(rejects, current, keep=("row_json", "payload"))
    outcomes = materialize(outcomes, "replay_outcomes")
    recovered = F.col("outcome") == RECOVERED
    fits = checked.filter(F.col("reason") == ACCEPTED).select(*row, "payload", F.lit(INGESTED).alias("origin")).unionByName(
        outcomes.filter(recovered).select(*row, "payload", F.lit(RECOVERED).alias("origin")))
    for dest, evolution in evolutions.items():
        if evolution.added:
            write_schema(spark, evolution.schema, schema_folder(tables[dest]), runs.number)
        typed = fits.filter(F.col("destination") == dest).select(
            F.col("failure_id").alias(ID), F.col("origin").alias(ORIGIN),
            typed_row(F.col("payload"), evolution.schema).alias("row"))
        write_batch(typed.select(ID, ORIGIN, "row.*"), tables[dest], runs.number)
    other = checked.filter(~F.col("reason").isin(ACCEPTED, UNKNOWN_FIELD, TYPE_MISMATCH))
    write_batch(other.select(*row, "reason").unionByName(
        outcomes.filter(~recovered).select(*row, F.col("final_reason").alias("reason"))), quarantine, runs.number)
    loaded = fits.count()
    runs.finish("replay", refused.agg(F.count("*").alias("received")).selectExpr(
        "received", f"{loaded}L as loaded", f"received - {loaded} as quarantined"),
        refused.withColumnRenamed("failure_id", "message_id"))
    return {dest: evolution.schema for dest, evolution in evolutions.items()}


__all__ = ["RAW", "enrich", "enrich_and_load", "enrich_backfill", "ingest", "ingest_backfill", "read_table", "read_quarantine",
           "recover_quarantine", "replay_refused", "destination_folder", "released_folder", "schema_folder", "table_runs", "table_rows", "distinct_envelopes", "write_log_batch"]
