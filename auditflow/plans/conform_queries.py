"""Queries of the ingestion side: conformance of messages (and of earlier
refused rows) to the declared table, typed rows and their analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.functions.times import utc_day
from auditflow.operators.conform import (ACCEPTED, TYPE_MISMATCH, classify,
                                         classify_by_destination, leaf_fill, scalar_fields,
                                         typed_row)
from auditflow.operators.decode import decode_bodies
from auditflow.plans import tables
from auditflow.sources.schemas import declared_schemas


def classified(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """Every distinct message with its ``reason`` (and ``findings``).

    The checker runs per row before de-duplication, so the shuffle moves the
    small outcome columns, not bodies.
    """
    schema = tables.entries_schema(spark, folder)
    msgs = classify(decode_bodies(tables.messages(spark, folder)), schema)
    cols = ["message_id", "publish_time", "reason", "findings", *extra]
    return msgs.select(*cols).dropDuplicates(["message_id"])


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    return classified(spark, folder).select("message_id", "reason")


def accepted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages as typed rows of the declared table (``row``)."""
    schema = tables.entries_schema(spark, folder)
    msgs = classify(decode_bodies(tables.messages(spark, folder)), schema)
    accepted = F.col("reason") == ACCEPTED
    rows = msgs.select("message_id", "publish_time", "reason",
                       F.when(accepted, F.col("payload")).alias("payload"))
    kept = tables.distinct_then_keep(rows, accepted)
    return kept.select("message_id", "publish_time", typed_row(F.col("payload"), schema).alias("row"))


# Flat output names of the declared scalars, in the order of the typed table.
FLAT_COLUMNS = [
    ("insert_id", "insertId"),
    ("log_name", "logName"),
    ("principal_email", "protoPayload.authenticationInfo.principalEmail"),
    ("method_name", "protoPayload.methodName"),
    ("resource_name", "protoPayload.resourceName"),
    ("service_name", "protoPayload.serviceName"),
    ("proto_type", "protoPayload.type"),
    ("request_parent", "protoPayload.request.parent"),
    ("request_type", "protoPayload.request.type"),
    ("caller_ip", "protoPayload.requestMetadata.callerIp"),
    ("caller_user_agent", "protoPayload.requestMetadata.callerSuppliedUserAgent"),
    ("request_time", "protoPayload.requestMetadata.requestAttributes.time"),
    ("receive_timestamp", "receiveTimestamp"),
    ("resource_type", "resource.type"),
    ("label_method", "resource.labels.method"),
    ("label_project_id", "resource.labels.project_id"),
    ("label_service", "resource.labels.service"),
    ("severity", "severity"),
    ("entry_timestamp", "timestamp"),
]


def conformed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records flattened to one column per declared scalar."""
    rows = accepted_rows(spark, folder)
    auth = F.col("row.protoPayload.authorizationInfo")
    cols = [F.col(f"row.{path}").alias(name) for name, path in FLAT_COLUMNS]
    return rows.select(
        "message_id", *cols,
        F.when(auth.isNotNull(), F.size(auth)).cast("int").alias("n_authorizations"),
        F.when(auth.isNotNull(), F.size(F.filter(auth, lambda e: F.coalesce(e["granted"], F.lit(False)))))
        .cast("int").alias("n_granted"))


def conformed_authorizations(spark: SparkSession, folder: str) -> DataFrame:
    rows = accepted_rows(spark, folder)
    return rows.select("message_id", F.posexplode("row.protoPayload.authorizationInfo")
                       .alias("element_index", "e")).select(
        "message_id", F.col("element_index").cast("int"), F.col("e.permission").alias("permission"),
        F.col("e.resource").alias("resource"), F.col("e.granted").alias("granted"))


def declared_field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of accepted records filling each declared scalar, in one pass."""
    schema = tables.entries_schema(spark, folder)
    rows = accepted_rows(spark, folder)
    fields = scalar_fields(schema)
    sums = [F.sum(leaf_fill(F.col("row"), schema, f).cast("long")).alias(f"f{i}")
            for i, f in enumerate(fields)]
    totals = rows.agg(F.count("*").alias("n"), *sums)
    pairs = F.array(*[F.struct(F.lit(f.path).alias("path"), F.col(f"f{i}").alias("filled"))
                      for i, f in enumerate(fields)])
    return (totals.select("n", F.explode(pairs).alias("p"))
            .select(F.col("p.path").alias("path"), F.coalesce("p.filled", F.lit(0)).alias("filled"),
                    F.when(F.col("n") > 0, F.coalesce("p.filled", F.lit(0)) / F.col("n"))
                    .alias("share")))


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    out = classified(spark, folder)
    return (out.groupBy(utc_day(F.col("publish_time")).alias("day"), "reason")
            .agg(F.count("*").alias("messages")))


def unknown_field_paths(spark: SparkSession, folder: str) -> DataFrame:
    out = classified(spark, folder).filter(F.col("findings").isNotNull())
    paths = out.select("message_id", "reason", F.explode("findings.unknown").alias("path"))
    return (paths.groupBy("path")
            .agg(F.count("*").alias("messages"),
                 F.count_if(F.col("reason") == TYPE_MISMATCH).alias("mismatched")))


def type_mismatch_paths(spark: SparkSession, folder: str) -> DataFrame:
    out = classified(spark, folder).filter(F.col("findings").isNotNull())
    # JSON has one kind of number; a message counts once per path and kind.
    kinds = F.array_distinct(F.transform("findings.mismatch", lambda m: F.struct(
        m["path"].alias("path"), F.when(m["kind"] == "integer", "number").otherwise(m["kind"]).alias("kind"))))
    pairs = out.select("message_id", F.explode(kinds).alias("m"))
    return (pairs.groupBy(F.col("m.path").alias("path"), F.col("m.kind").alias("found_kind"))
            .agg(F.count("*").alias("messages")))


def new_field_trend(spark: SparkSession, folder: str) -> DataFrame:
    out = classified(spark, folder).filter(F.col("findings").isNotNull())
    paths = out.select(utc_day(F.col("publish_time")).alias("day"),
                       F.explode("findings.unknown").alias("path"))
    return paths.groupBy("path", "day").agg(F.count("*").alias("messages"))


def ingest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per publish day: rows read (copies included), distinct messages,
    accepted and quarantined."""
    raw = (tables.messages(spark, folder, spread=False)
           .groupBy(utc_day(F.col("publish_time")).alias("day"))
           .agg(F.count("*").alias("rows_read")))
    out = (classified(spark, folder)
           .groupBy(utc_day(F.col("publish_time")).alias("day"))
           .agg(F.count("*").alias("messages"),
                F.count_if(F.col("reason") == ACCEPTED).alias("accepted"),
                F.count_if(F.col("reason") != ACCEPTED).alias("quarantined")))
    return raw.join(out, "day").select("day", "rows_read", "messages", "accepted", "quarantined")


def denied_access_by_project(spark: SparkSession, folder: str) -> DataFrame:
    """Denied authorization checks per project, permission and publish day.

    Checks come straight from the typed rows, so the per-message join of the
    two flat views is not needed: each check already sits beside its
    record's project.
    """
    rows = accepted_rows(spark, folder)
    checks = rows.select(F.col("row.resource.labels.project_id").alias("project_id"),
                         utc_day(F.col("publish_time")).alias("day"),
                         F.explode("row.protoPayload.authorizationInfo").alias("e"))
    return (checks.groupBy("project_id", F.col("e.permission").alias("permission"), "day")
            .agg(F.count("*").alias("checks"),
                 F.count_if(F.col("e.granted") == F.lit(False)).alias("denied")))


def conform_failed_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier refusals re-checked against their own destination's schema."""
    schemas = declared_schemas(tables.schema_fields(spark, folder))
    rows = decode_bodies(tables.failed_inserts(spark, folder), body="row_json", text=True)
    out = classify_by_destination(rows, schemas)
    return out.select("failure_id", "destination", "reason")


def failed_insert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Refusals per destination and reported reason (null reason: unknown;
    no errors: no_errors)."""
    rows = tables.failed_inserts(spark, folder)
    reasons = F.when(F.coalesce(F.size("errors"), F.lit(0)) <= 0, F.array(F.lit("no_errors"))
                     ).otherwise(F.array_distinct(F.transform(
                         "errors", lambda e: F.coalesce(e["reason"], F.lit("unknown")))))
    exploded = rows.select("failure_id", "destination", "failed_at",
                           F.explode(reasons).alias("reason"))
    return (exploded.groupBy("destination", "reason")
            .agg(F.count_distinct("failure_id").alias("failures"),
                 F.min("failed_at").alias("first_failed"),
                 F.max("failed_at").alias("last_failed")))



# The same results stated in SQL, for DuckDB with the tables registered as views
# under their names; the tests compare the queries with them.

FAILED_INSERT_SUMMARY_SQL = """
WITH r AS (
  SELECT failure_id, destination, failed_at,
         unnest(CASE WHEN errors IS NULL OR len(errors) = 0 THEN ['no_errors']
                     ELSE list_distinct(list_transform(errors, lambda e: coalesce(e.reason, 'unknown')))
                END) AS reason
  FROM failed_inserts
)
SELECT destination, reason, count(DISTINCT failure_id) AS failures,
       min(failed_at) AS first_failed, max(failed_at) AS last_failed
FROM r
GROUP BY destination, reason
"""
