"""Queries of the recovery side: inference over rejects, evolution of the
table schema, recovery runs and their reports."""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditflow.functions import variants as V
from auditflow.functions.times import utc_day
from auditflow.operators.conform import TYPE_MISMATCH, classify, leaf_fill
from auditflow.operators.decode import decode_bodies
from auditflow.operators.evolve import evolve
from auditflow.operators.infer import CONFLICT, infer_paths
from auditflow.operators.walk import leaf_nodes, shape_nodes
from auditflow.operators.windows import assign_windows
from auditflow.plans import jobs, tables
from auditflow.plans.recover import (CONFLICT_REASON, RECOVERED, recover_windows, refused_summary,
                                     shape_summary, window_report)
from auditflow.sources.schemas import PLACEHOLDER, declared_schemas, join_path
from auditflow.sources.sinks import read_log
from auditflow.session import materialize, run_folder, shared_dir


def reject_rows(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """Distinct rejects (unknown_field or type_mismatch) with payload and
    findings, written once to the shared folder: inference, evolution and
    re-checks all read them. Raw bodies are left out; nothing here needs
    them."""
    shared_dir(spark)
    schema = schema or tables.entries_schema(spark, folder)
    msgs = classify(decode_bodies(tables.messages(spark, folder)), schema)
    reject = F.col("reason").isin("unknown_field", "type_mismatch")
    # Only rejects carry their record through the de-duplicating shuffle;
    # accepted rows travel as id and reason alone.
    rows = msgs.select("message_id", "publish_time", "status", "reason",
                       F.when(reject, F.col("payload")).alias("payload"),
                       F.when(reject, F.col("findings")).alias("findings"))
    kept = tables.distinct_then_keep(rows, reject)
    return materialize(kept, "rejects")


def _inferred(spark: SparkSession, folder: str):
    declared = tables.entries_schema(spark, folder)
    rejects = reject_rows(spark, folder, declared)
    stats = shape_summary(rejects, "message_id")
    inferred = infer_paths(stats, {f.parts for f in declared.flat()})
    return rejects, declared, inferred


INFER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("field_type", T.StringType()),
    T.StructField("mode", T.StringType()), T.StructField("messages", T.LongType())])


def infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    _rejects, _declared, inferred = _inferred(spark, folder)
    rows = [(i.path, i.field_type, i.mode, i.messages) for i in inferred.values()]
    return spark.createDataFrame(rows, INFER_SCHEMA)


def schema_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    _rejects, _declared, inferred = _inferred(spark, folder)
    rows = [(i.path, i.cause, ",".join(sorted(i.kinds)), i.messages)
            for i in inferred.values() if i.field_type == CONFLICT]
    return spark.createDataFrame(rows, "path string, cause string, kinds string, messages bigint")


def _evolution(spark: SparkSession, folder: str):
    rejects, declared, inferred = _inferred(spark, folder)
    refused = {tuple(r.path.split(".")) for r in refused_summary(rejects)}
    return evolve(declared, inferred, refused)


def evolve_schema(spark: SparkSession, folder: str) -> DataFrame:
    evo = _evolution(spark, folder)
    rows = [(s.path, s.status, s.declared_type, s.inferred_type, s.final_type)
            for s in evo.statuses.values()]
    return spark.createDataFrame(
        rows, "path string, status string, declared_type string, inferred_type string, "
              "final_type string")


def evolve_schema_empty(spark: SparkSession, folder: str) -> DataFrame:
    _rejects, _declared, _ = _inferred(spark, folder)
    stats = shape_summary(_rejects, "message_id")
    evo = evolve(None, infer_paths(stats, set()))
    rows = [(s.path, s.status, s.final_type, s.mode) for s in evo.statuses.values()]
    return spark.createDataFrame(rows, "path string, status string, final_type string, mode string")


def evolved_schema_fields(spark: SparkSession, folder: str) -> DataFrame:
    evo = _evolution(spark, folder)
    rows = [(f.order, f.path, f.field_type, f.mode) for f in evo.schema.flat()]
    return spark.createDataFrame(rows, "field_order int, path string, field_type string, mode string")


def failed_insert_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Per destination, the schema refused rows carry (rows that are one
    JSON object)."""
    shared_dir(spark)
    rows = decode_bodies(tables.failed_inserts(spark, folder), body="row_json", text=True)
    # Materialised before filtering, so the filter cannot re-run the decode.
    decoded = materialize(rows.select("failure_id", "destination", "status", "payload"),
                          "failed_insert_rows")
    objs = decoded.filter(F.col("status") == V.OK)
    stats = shape_summary(objs, "failure_id", by=("destination",))
    out = []
    for dest in sorted({r.destination for r in stats}):
        inferred = infer_paths([r for r in stats if r.destination == dest])
        out += [(dest, i.path, i.field_type, i.mode, i.messages) for i in inferred.values()]
    return spark.createDataFrame(
        out, "destination string, path string, field_type string, mode string, rows bigint")


def recover_quarantine_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill into a fresh table, then recover its quarantine in one
    batch; one row per quarantined reject with its outcome."""
    base = run_folder(spark, "recover_quarantine_batch")
    declared = tables.entries_schema(spark, folder)
    jobs.ingest_backfill(tables.messages(spark, folder), declared, f"{base}/table",
                         f"{base}/quarantine")
    rec = jobs.recover_quarantine(spark, f"{base}/table", f"{base}/quarantine", declared,
                                  f"{base}/load_report")
    return rec.outcomes.select("message_id", "outcome", F.col("final_reason").alias("reason"))


def append_evolving(spark: SparkSession, folder: str) -> DataFrame:
    """The table after ingestion and recovery, read back under the evolved
    schema: origin and how many added scalar fields each row fills."""
    base = run_folder(spark, "append_evolving")
    declared = tables.entries_schema(spark, folder)
    jobs.ingest_backfill(tables.messages(spark, folder), declared, f"{base}/table",
                         f"{base}/quarantine")
    rec = jobs.recover_quarantine(spark, f"{base}/table", f"{base}/quarantine", declared,
                                  f"{base}/load_report")
    table = jobs.read_table(spark, f"{base}/table", rec.schema)
    old = {f.parts for f in declared.flat()}
    new_scalars = [f for f in rec.schema.flat() if f.parts not in old and not f.is_record]
    row = F.struct(*[F.col(f"`{f.name}`") for f in rec.schema.fields])
    filled = F.lit(0)
    for f in new_scalars:
        filled = filled + leaf_fill(row, rec.schema, f).cast("int")
    return table.select(F.col(jobs.ID).alias("message_id"), F.col(jobs.ORIGIN).alias("origin"),
                        filled.alias("new_fields_filled"))


def replay_failed_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Per destination: drop repeated refusals, infer and evolve over the
    rest, load what fits; one row per failure_id with its outcome, as read back
    from the tables and the quarantine."""
    shared_dir(spark)
    schemas = declared_schemas(tables.schema_fields(spark, folder))
    rows = tables.failed_inserts(spark, folder).select("failure_id", "destination", "row_json")
    # Repeated refusals are found on a digest of the row text, so the grouping
    # and the join back shuffle narrow columns; each full row moves once.
    ids = rows.select("failure_id", "destination", F.sha2("row_json", 256).alias("_digest"),
                      F.octet_length("row_json").alias("_len"))
    first = ids.groupBy("destination", "_digest", "_len").agg(F.min("failure_id").alias("_first"))
    flags = ids.join(first, ["destination", "_digest", "_len"]).select(
        "failure_id", (F.col("failure_id") != F.col("_first")).alias("_dup"))
    marked = rows.join(flags, "failure_id")
    dup = marked.filter(F.col("_dup")).select(
        "failure_id", "destination", F.lit("duplicate").alias("outcome"),
        F.lit(None).cast("string").alias("reason"))
    base = run_folder(spark, "replay_failed_inserts")
    loaded = jobs.replay_refused(marked.filter(~F.col("_dup")).drop("_dup"), schemas, base)
    out = dup.unionByName(spark.read.parquet(f"{base}/quarantine").select(
        "failure_id", "destination", F.lit("quarantined").alias("outcome"), "reason"))
    for dest, schema in loaded.items():
        rows = jobs.read_table(spark, jobs.destination_folder(base, dest), schema)
        out = out.unionByName(rows.select(
            F.col(jobs.ID).alias("failure_id"), F.lit(dest).alias("destination"),
            F.lit("loaded").alias("outcome"), F.lit(None).cast("string").alias("reason")))
    return out


def _windowed_rejects(spark: SparkSession, folder: str, minutes: float = 0.1):
    declared = tables.entries_schema(spark, folder)
    windowed = materialize(assign_windows(reject_rows(spark, folder, declared), "publish_time", minutes), "windowed_rejects")
    return windowed, recover_windows(windowed, declared)


def _windowed(spark: SparkSession, folder: str):
    return _windowed_rejects(spark, folder)[1]


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    return window_report(_windowed(spark, folder))


def schema_evolution_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """The windows that added fields, how many, and the schema's size after."""
    rec = _windowed(spark, folder)
    rows, size = [], len(rec.final) - len(rec.added)
    for at, fields in groupby(rec.added, itemgetter(0)):
        added = len(list(fields))
        size += added
        rows.append((at, added, size))
    return spark.createDataFrame(rows, "window_start timestamp, added int, fields_after int")


def recovery_field_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """The window that added each field, and the first message there to carry
    it. A stand-in for an empty record is carried by the record's messages."""
    rejects, rec = _windowed_rejects(spark, folder)
    fields = [(join_path(parts), field_type, mode, at, list(parts[:-1] if parts[-1] == PLACEHOLDER else parts))
              for at, parts, field_type, mode in rec.added]
    added = spark.createDataFrame(
        fields, "path string, field_type string, mode string, window_start timestamp, parts array<string>")
    growing = added.select("window_start").distinct()
    nodes = shape_nodes(rejects.join(growing, "window_start", "left_semi"), ["message_id", "publish_time", "window_start"])
    carried = nodes.select("message_id", "publish_time", "window_start", F.explode(F.array_distinct("nodes.parts")).alias("parts"))
    return carried.join(added, ["window_start", "parts"]).groupBy("path", "field_type", "mode", "window_start").agg(
        F.min(F.struct("publish_time", "message_id")).alias("first")).select(
            "path", "field_type", "mode", "window_start", F.col("first.message_id").alias("first_message_id"),
            F.col("first.publish_time").alias("first_publish_time"))


def enriched_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every leaf of every enriched record, with its compact JSON."""
    shared_dir(spark)
    out = jobs.enrich(tables.messages(spark, folder), tables.listing(spark, folder))
    # Stored before it is filtered, since a filter would parse bodies many times.
    found = materialize(out.select("message_id", "reason", "payload"), "enriched_records").filter(
        F.col("reason") == "enriched")
    leaves = leaf_nodes(found, keep=["message_id"])
    return leaves.select("message_id", F.explode("leaves").alias("l")).select(
        "message_id", F.col("l.path").alias("path"), F.col("l.value_json").alias("value_json"))


def enriched_log_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Enrichment backfill into a fresh log folder, read back: one row per
    entry with its log name and label count."""
    base = run_folder(spark, "enriched_log_entries")
    jobs.enrich_backfill(tables.messages(spark, folder), tables.listing(spark, folder),
                         f"{base}/log", f"{base}/quarantine")
    log = read_log(spark, f"{base}/log")
    return log.select("message_id", "log_name", F.size(V.as_map(F.try_variant_get(
        "payload", "$.resource.labels", "variant"))).cast("int").alias("labels"))


def enrich_ingest_recover(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich all messages, log the enriched records and load them into the
    typed table, extended by the fields that rejects need; one row per record
    with its outcome and two of its labels, as read back from the table and
    the quarantine."""
    base = run_folder(spark, "enrich_ingest_recover")
    schema = jobs.enrich_and_load(tables.messages(spark, folder), tables.listing(spark, folder),
                                  tables.entries_schema(spark, folder), f"{base}/log", f"{base}/table",
                                  f"{base}/quarantine")

    def label(name):
        known = schema.find(("resource", "labels", name))
        return (F.col(f"resource.labels.`{name}`") if known else F.lit(None).cast("string")).alias(name)

    loaded = jobs.read_table(spark, f"{base}/table", schema).select(
        F.col(jobs.ID).alias("message_id"), F.lit("loaded").alias("outcome"),
        F.lit(None).cast("string").alias("reason"), label("env"), label("seal_id"))
    held = spark.read.parquet(f"{base}/quarantine").where(F.col("reason").isin(CONFLICT_REASON, TYPE_MISMATCH))
    return loaded.unionByName(held.select(
        "message_id", F.lit("quarantined").alias("outcome"), "reason",
        F.lit(None).cast("string").alias("env"), F.lit(None).cast("string").alias("seal_id")))


def quarantine_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill, recover the quarantine once, then count per publish day and
    reason the messages still held: what is left for someone to look at.
    Recovered rows are released from the quarantine, not deleted from it."""
    base = run_folder(spark, "quarantine_backlog")
    declared = tables.entries_schema(spark, folder)
    jobs.ingest_backfill(tables.messages(spark, folder), declared, f"{base}/table",
                         f"{base}/quarantine")
    jobs.recover_quarantine(spark, f"{base}/table", f"{base}/quarantine", declared,
                            f"{base}/load_report")
    held = jobs.read_quarantine(spark, f"{base}/quarantine")
    return (held.groupBy(utc_day(F.col("publish_time")).alias("day"), "reason")
            .agg(F.count("*").alias("messages")))
