"""Access reviews over the distinct entries of the message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.functions import variants as V
from auditflow.functions.times import parse_rfc3339
from auditflow.operators import access
from auditflow.operators.conform import ACCEPTED, classify, typed_row
from auditflow.operators.decode import decode_bodies, top_level_insert_id
from auditflow.operators.labels import FOUND, enriched_labels, extract_labels, lookup_projects
from auditflow.plans import tables
from auditflow.session import materialize


def accepted_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages, each log entry once: of messages with the same
    insertId the earliest published, accepted or not."""
    schema = tables.entries_schema(spark, folder)
    rows = classify(extract_labels(decode_bodies(tables.messages(spark, folder))), schema)
    row = F.when(F.col("reason") == ACCEPTED, typed_row(F.col("payload"), schema))
    rows = materialize(rows.withColumn("row", row).select(
        "message_id", "publish_time", "status", "reason", "project_id", "record_labels",
        top_level_insert_id(F.col("payload")).alias("insert_id"),
        parse_rfc3339(V.string_value(V.member(F.col("payload"), "timestamp"))).alias("entry_time"),
        F.col("row.protoPayload.authenticationInfo.principalEmail").alias("principal_email"),
        F.col("row.resource.labels.project_id").alias("label_project_id"),
        F.col("row.protoPayload.authorizationInfo").alias("checks")).dropDuplicates(["message_id"]), "entries")
    first = rows.where("status = 'ok' and insert_id is not null").groupBy("insert_id").agg(
        F.min_by("message_id", F.struct("publish_time", "message_id")).alias("message_id"))
    kept = rows.where("insert_id is null").unionByName(rows.join(first.select("message_id"), "message_id", "left_semi"))
    return kept.where(F.col("reason") == ACCEPTED)


def _checks(entries: DataFrame) -> DataFrame:
    return entries.select("message_id", "publish_time", "principal_email", F.col("label_project_id").alias("project_id"),
                          F.col("entry_time").alias("at"), F.posexplode("checks").alias("element_index", "check")).select(
                              "*", "check.permission", "check.granted")


def denied_then_granted(spark: SparkSession, folder: str) -> DataFrame:
    """When each denied check was next granted to the same caller."""
    return access.next_grants(_checks(accepted_entries(spark, folder)))


def team_access_report(spark: SparkSession, folder: str) -> DataFrame:
    """Calls, callers and denials per team and project, with totals."""
    found = lookup_projects(accepted_entries(spark, folder), tables.listing(spark, folder)).where(
        F.col("lookup_status") == FOUND)
    team = F.try_element_at(enriched_labels(F.col("record_labels"), F.col("project_labels")), F.lit("team"))
    denied = F.coalesce(F.exists("checks", lambda check: check["granted"] == F.lit(False)), F.lit(False))
    return access.access_by_team(found.select(
        V.text_value(team).alias("team"), "project_id", "principal_email", denied.alias("denied"), "publish_time"))


def rare_access(spark: SparkSession, folder: str) -> DataFrame:
    """Callers with a permission that hardly anyone else in the project uses."""
    return access.rare_permissions(_checks(accepted_entries(spark, folder)).where("granted"))
