"""Second try for log entries whose project was not found.

Many failed lookups are spelling: other case, or spaces around the id. Others
lack the label but name their project in ``logName``. Where that tells the
project, the entry is enriched after all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.functions import variants as V
from auditflow.functions.labels import or_empty, overlay
from auditflow.operators.decode import decode_bodies
from auditflow.operators.dimension import DEFAULT_BROADCAST_LIMIT, join_dimension, latest_projects
from auditflow.operators.labels import (MISSING_KEY, UNKNOWN_PROJECT, enriched_labels, extract_labels,
                                        replace_labels)
from auditflow.plans import jobs, tables
from auditflow.session import materialize, run_folder
from auditflow.sources.runs import Runs
from auditflow.sources.sinks import write_batch

ENRICHED = "enriched"
QUARANTINED = "quarantined"


def _plain(project_id: Column) -> Column:
    """An id without surrounding white space, in lower case."""
    return F.lower(F.btrim(project_id, F.lit(" \t\r\n")))


def _object_or_absent(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value) | V.is_object(value)


def named_project(payload: Column) -> Column:
    """The project in a ``logName`` such as ``projects/<id>/logs/...``."""
    name = V.string_value(V.member(payload, "logName"))
    pattern = r"\Aprojects/([^/]*)/"
    return F.when(name.rlike(pattern), F.regexp_extract(name, pattern, 1))


def resolve_projects(records: DataFrame, dimension: DataFrame,
                     broadcast_limit: int | None = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Add ``listed_id``, the listed project that ``candidate`` means, and its
    ``project_labels``; both are null if there is none. An identical id comes
    first, then the smallest of those that differ in case or outer white space.
    """
    exact = dimension.select(F.col("project_id").alias("candidate"), F.col("labels").alias("exact_labels"))
    alike = dimension.groupBy(_plain(F.col("project_id")).alias("plain")).agg(
        F.min("project_id").alias("smallest"), F.min_by("labels", "project_id").alias("alike_labels"))
    found = join_dimension(records, exact, "candidate", broadcast_limit=broadcast_limit)
    found = join_dimension(found.withColumn("plain", _plain(F.col("candidate"))), alike, "plain",
                           broadcast_limit=broadcast_limit)
    same = F.col("exact_labels").isNotNull()
    return found.withColumn("listed_id", F.when(same, F.col("candidate")).otherwise(F.col("smallest"))).withColumn(
        "project_labels", F.when(same, F.col("exact_labels")).otherwise(F.col("alike_labels"))).drop(
            "plain", "smallest", "exact_labels", "alike_labels")


def retry_lookups(listing: DataFrame, log_folder: str, quarantine_folder: str,
                  broadcast_limit: int | None = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Enrich what ``jobs.enrich_backfill`` quarantined for its project, where
    the project can be told by now, and append it to the log.

    Returns a row per message tried: ``message_id``, ``reason`` (why it was
    held), ``outcome`` (``enriched`` or ``quarantined``), ``project_id`` and
    ``n_labels`` (of the written entry). Recovered messages are released from
    the quarantine, so a repeated call adds nothing. Records whose ``resource``
    or ``labels`` is not an object stay held.
    """
    spark, released = listing.sparkSession, jobs.released_folder(quarantine_folder)
    runs = Runs(spark, log_folder, (released,))
    held = jobs.read_quarantine(spark, quarantine_folder).where(F.col("reason").isin(MISSING_KEY, UNKNOWN_PROJECT))
    recs = extract_labels(decode_bodies(held.drop("batch_id")))
    usable = (_object_or_absent(V.member(F.col("payload"), "resource"))
              & _object_or_absent(F.try_variant_get("payload", "$.resource.labels", "variant")))
    recs = recs.withColumn("candidate", F.when(usable, F.coalesce("project_id", named_project(F.col("payload"))))).drop("project_id")
    found = resolve_projects(recs, latest_projects(listing), broadcast_limit)
    own = overlay(or_empty(F.col("record_labels")), F.create_map(F.lit("project_id"), F.col("listed_id").cast("variant")))
    known = F.col("listed_id").isNotNull()
    tried = materialize(found.withColumn("labels", F.when(known, enriched_labels(own, F.col("project_labels")))).select(
        "message_id", "reason", F.when(known, ENRICHED).otherwise(QUARANTINED).alias("outcome"),
        F.col("listed_id").alias("project_id"), F.when(known, F.size("labels")).alias("n_labels"),
        F.when(known, replace_labels(F.col("payload"), F.col("labels"))).alias("payload")), "retried_lookups")
    recovered = tried.where(F.col("outcome") == ENRICHED)
    jobs.write_log_batch(recovered, log_folder, runs.number)
    write_batch(recovered.select("message_id"), released, runs.number)
    runs.finish("retry lookups", tried.agg(
        F.count("*").alias("received"), F.count_if(F.col("outcome") == ENRICHED).alias("loaded"),
        F.count_if(F.col("outcome") == QUARANTINED).alias("quarantined")))
    return tried.drop("payload")


def recover_failed_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich all messages, then retry those whose project was not found."""
    base = run_folder(spark, "recover_failed_lookups")
    listing = tables.listing(spark, folder)
    jobs.enrich_backfill(tables.messages(spark, folder), listing, f"{base}/log", f"{base}/quarantine")
    return retry_lookups(listing, f"{base}/log", f"{base}/quarantine")
