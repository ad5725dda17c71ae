"""Loads into tables whose schema grows with what arrives.

All of them keep the table's current schema beside it and only ever add fields
to it. Each call is one run (see ``sources.runs``): it takes the messages that
no earlier run has loaded, and repeating the latest one changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions import variants as V
from auditflow.operators.conform import ACCEPTED, TYPE_MISMATCH, UNKNOWN_FIELD, classify, typed_row
from auditflow.operators.decode import decode_bodies
from auditflow.operators.evolve import evolve, kinds_by_path, refused_paths
from auditflow.operators.infer import infer_paths
from auditflow.operators.windows import DEFAULT_MINUTES, assign_windows
from auditflow.plans import jobs
from auditflow.plans.jobs import INGESTED, RAW, released_folder, schema_folder, table_rows, table_runs
from auditflow.plans.recover import (CONFLICT_REASON, RECOVERED, recover_windows, recoverable, shape_summary,
                                     window_report)
from auditflow.session import materialize
from auditflow.sources.schemas import TableSchema
from auditflow.sources.sinks import read_stored, stored_schema, write_batch, write_schema


def load_in_windows(messages: DataFrame, declared: TableSchema | None, table_folder: str, quarantine_folder: str,
                    report_folder: str, minutes: float = DEFAULT_MINUTES) -> None:
    """Load ``messages``, their arrival windows extending the schema in turn.

    Rows that fit the ``declared`` schema are loaded as they are. The others of
    a window together extend the table's schema, and those that then fit are
    loaded too. The rest is quarantined with raw body and reason. ``None``
    declares nothing: the table need not exist, and all rows shape it. Writes a
    report per window.
    """
    spark = messages.sparkSession
    runs = table_runs(spark, table_folder, quarantine_folder)
    current = stored_schema(spark, schema_folder(table_folder), declared)
    decoded = decode_bodies(runs.unseen(messages.select(*RAW)))
    if declared is None:
        decoded = decoded.withColumn("reason", F.when(F.col("status") == V.OK, UNKNOWN_FIELD).otherwise(F.col("status")))
    else:
        decoded = classify(decoded, declared).drop("findings")
    out = materialize(decoded, "decoded")
    if runs.last >= 0 and out.isEmpty():
        return
    rec = recover_windows(assign_windows(recoverable(out), "publish_time", minutes), current, keep=RAW[1:])
    outcomes = materialize(rec.outcomes, "window_outcomes")
    recovered = F.col("outcome") == RECOVERED
    rows = table_rows(outcomes.filter(recovered), RECOVERED)
    if declared is not None:
        fits = out.filter(F.col("reason") == ACCEPTED).select("message_id", typed_row(F.col("payload"), rec.final).alias("row"))
        rows = rows.unionByName(table_rows(fits, INGESTED))
    failed = out.filter(~F.col("reason").isin(ACCEPTED, UNKNOWN_FIELD, TYPE_MISMATCH)).select(*RAW, "reason")
    if rec.added or current is None:
        write_schema(spark, rec.final, schema_folder(table_folder), runs.number)
    write_batch(rows, table_folder, runs.number)
    write_batch(failed.unionByName(outcomes.filter(~recovered).select(*RAW, F.col("final_reason").alias("reason"))),
                quarantine_folder, runs.number)
    rec.outcomes = outcomes
    write_batch(window_report(rec), report_folder, runs.number)
    unloaded = read_stored(spark, f"{quarantine_folder.rstrip('/')}/batch_id={runs.number}").count()
    runs.finish("load in windows", out.agg(F.count("*").alias("received")).selectExpr(
        "received", f"received - {unloaded} as loaded", f"{unloaded}L as quarantined", f"{len(rec.added)} as added_fields"), out)


def ingest_and_recover(messages: DataFrame, declared: TableSchema, table_folder: str, quarantine_folder: str,
                       day: dt.date | None = None) -> None:
    """Ingest new ``messages``, extend the schema by what they were refused for,
    and load everything quarantined that now fits, of earlier runs too.

    Earlier rows are only read again if the schema has grown, and never those
    that hold a value of the wrong kind, since stored fields keep their type.
    """
    spark = messages.sparkSession
    runs = table_runs(spark, table_folder, quarantine_folder)
    current = stored_schema(spark, schema_folder(table_folder), declared)
    out = materialize(classify(decode_bodies(runs.unseen(messages.select(*RAW))), declared).drop("findings"), "checked")
    if runs.last >= 0 and out.isEmpty():
        return
    rejects = recoverable(out)
    stats = shape_summary(rejects, "message_id")
    known = {field.parts for field in current.flat()}
    step = evolve(current, infer_paths(stats, known), refused_paths(current, kinds_by_path(stats), set(), set()))
    held = rejects.withColumn("earlier", F.lit(False))
    if step.added and runs.last >= 0:
        waiting = jobs.read_quarantine(spark, quarantine_folder).where(F.col("reason") == CONFLICT_REASON)
        held = held.unionByName(decode_bodies(waiting.select(*RAW, "reason")).withColumn("earlier", F.lit(True)))
    again = classify(held.withColumnRenamed("reason", "first_reason"), step.schema)
    fits = (F.col("first_reason") != TYPE_MISMATCH) & (F.col("reason") == ACCEPTED)
    again = materialize(again.select(*RAW, "earlier", "first_reason", F.when(
        fits, typed_row(F.col("payload"), step.schema)).alias("row"), fits.alias("fits")), "retried")
    accepted = F.col("reason") == ACCEPTED
    if step.added:
        write_schema(spark, step.schema, schema_folder(table_folder), runs.number)
    new_rows = out.filter(accepted).select("message_id", typed_row(F.col("payload"), step.schema).alias("row"))
    write_batch(table_rows(new_rows, INGESTED).unionByName(table_rows(again.filter("fits"), RECOVERED)),
                table_folder, runs.number)
    write_batch(again.filter("fits and earlier").select("message_id"), released_folder(quarantine_folder), runs.number)
    reason = F.when(F.col("first_reason") == TYPE_MISMATCH, TYPE_MISMATCH).otherwise(CONFLICT_REASON).alias("reason")
    write_batch(out.filter(~accepted).join(rejects.select("message_id"), "message_id", "left_anti").select(*RAW, "reason")
                .unionByName(again.filter("not fits and not earlier").select(*RAW, reason)), quarantine_folder, runs.number)
    retried = again.agg(F.count_if("fits").alias("fits"), F.count_if(F.expr("not fits and not earlier")).alias("held")).first()
    runs.finish("ingest and recover", out.agg(F.count("*").alias("received"), (F.count_if(accepted) + retried["fits"]).alias(
        "loaded"), (F.count_if(~accepted & ~F.col("reason").isin(UNKNOWN_FIELD, TYPE_MISMATCH)) + retried["held"]).alias(
            "quarantined")).withColumn("added_fields", F.lit(len(step.added))), out, day)


def load_export(messages: DataFrame, schema: TableSchema, table_folder: str, quarantine_folder: str,
                entry_id: str = "insertId", day: dt.date | None = None) -> None:
    """Append the entries of an export that the table lacks.

    An entry may come again in another export, by redelivery, or published
    anew under another message id. The last is told by the top-level field
    ``entry_id``: the table keeps the message stored first, and within an
    export the one published first. The others are listed in
    ``<table>_duplicates`` with the ``stored_message_id`` that stands for them.
    """
    spark = messages.sparkSession
    runs = table_runs(spark, table_folder, quarantine_folder)
    out = jobs.ingest(runs.unseen(messages.select(*RAW)), schema, distinct=False)
    out = materialize(out.withColumn("entry", F.col(f"row.`{entry_id}`")), "checked")
    if runs.last >= 0 and out.isEmpty():
        return
    accepted = F.col("reason") == ACCEPTED
    new = out.filter(accepted & F.col("entry").isNotNull()).select("message_id", "publish_time", "entry")
    holders = new.groupBy("entry").agg(F.min_by("message_id", F.struct("publish_time", "message_id")).alias("first"))
    table = read_stored(spark, table_folder)
    if table is None:
        holders = holders.withColumnRenamed("first", "stored_message_id")
    else:
        # The new entries are the smaller side: the table's column is only read.
        stored = table.select(F.col(entry_id).alias("entry"), F.col(jobs.ID).alias("stored")).join(
            holders.select("entry"), "entry", "left_semi")
        holders = holders.join(stored, "entry", "left").select("entry", F.coalesce("stored", "first").alias("stored_message_id"))
    again = materialize(new.join(holders, "entry").where("message_id <> stored_message_id").select(
        "message_id", "stored_message_id"), "duplicate_entries")
    write_batch(table_rows(out.filter(accepted).join(again.select("message_id"), "message_id", "left_anti"), INGESTED),
                table_folder, runs.number)
    write_batch(again, duplicates_folder(table_folder), runs.number)
    write_batch(out.filter(~accepted).select(*RAW, "reason"), quarantine_folder, runs.number)
    runs.finish("load export", out.agg(F.count("*").alias("received"), (F.count_if(accepted) - again.count()).alias("loaded"),
                                       F.count_if(~accepted).alias("quarantined")), out, day)


def duplicates_folder(table_folder: str) -> str:
    return f"{table_folder.rstrip('/')}_duplicates"
