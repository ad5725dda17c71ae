"""Queries over the raw messages: envelope, decoding, attributes, delivery
copies and the record labels before enrichment.

Each function takes a session and the folder holding the tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.functions import variants as V
from auditflow.functions.times import utc_day
from auditflow.operators.decode import copy_attribute, decode_bodies, top_level_insert_id
from auditflow.operators.labels import extract_labels, label_rows
from auditflow.plans import tables


def message_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered message id with envelope facts; bodies are
    measured, not parsed."""
    msgs = tables.messages(spark, folder, spread=False)
    return (msgs.select("message_id", "publish_time", "ordering_key",
                        F.size("attributes").alias("n_attributes"),
                        F.octet_length("data").cast("int").alias("body_bytes"))
            .withColumn("n_attributes", F.when(F.col("n_attributes") >= 0,
                                               F.col("n_attributes")).cast("int"))
            .dropDuplicates(["message_id"]))


def decode_messages_status(spark: SparkSession, folder: str) -> DataFrame:
    """Decode status, top-level key count and insertId per distinct message."""
    msgs = decode_bodies(tables.messages(spark, folder))
    out = msgs.select(
        "message_id", "status",
        F.size(F.map_keys(V.as_map(F.col("payload")))).alias("top_keys"),
        top_level_insert_id(F.col("payload")).alias("insert_id"))
    out = out.withColumn("top_keys", F.when(F.col("status") == V.OK, F.col("top_keys")).cast("int"))
    return out.dropDuplicates(["message_id"])


def decode_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages per UTC publish day and decode status."""
    msgs = decode_bodies(tables.messages(spark, folder))
    return (msgs.select(utc_day(F.col("publish_time")).alias("day"), "status", "message_id")
            .groupBy("day", "status")
            .agg(F.count_distinct("message_id").alias("messages")))


def keep_attribute(spark: SparkSession, folder: str, attribute: str = "origin",
                   target_field: str | None = None) -> DataFrame:
    """Decode with the attribute copy switched on and report its effect."""
    target = target_field or f"attribute_{attribute}"
    msgs = decode_bodies(tables.messages(spark, folder))
    staged = msgs.select(
        "message_id", "attributes", "status",
        V.member(F.col("payload"), target).isNotNull().alias("had_field"),
        copy_attribute(F.col("payload"), F.col("attributes"), attribute, target).alias("copied"))
    out = staged.select(
        "message_id", "status",
        F.try_element_at("attributes", F.lit(attribute)).alias("attribute_value"),
        "had_field",
        F.size(F.map_keys(V.as_map(F.col("copied")))).cast("int").alias("n_fields"))
    return tables.distinct_then_keep(out, F.col("status") == V.OK).drop("status")


def attribute_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute key: messages carrying it, value variety, longest value."""
    msgs = tables.messages(spark, folder, spread=False).select("message_id", "attributes")
    pairs = (msgs.select("message_id", F.explode("attributes").alias("attribute_key", "value"))
             .dropDuplicates(["message_id", "attribute_key"]))
    return (pairs.groupBy("attribute_key")
            .agg(F.count("*").alias("messages"),
                 F.count_distinct("value").alias("distinct_values"),
                 F.max(F.char_length("value")).cast("int").alias("max_value_chars")))


def extract_labels_key(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup key and record label count per distinct decoded object."""
    recs = extract_labels(decode_bodies(tables.messages(spark, folder)))
    out = (recs.select("message_id", "status", "project_id", "key_status",
                       F.size("record_labels").alias("n_labels"))
           .withColumn("n_labels", F.when(F.col("n_labels") >= 0, F.col("n_labels")).cast("int")))
    return tables.distinct_then_keep(out, F.col("status") == V.OK).drop("status")


def record_labels(spark: SparkSession, folder: str) -> DataFrame:
    """One row per label a decoded record carries before enrichment."""
    recs = tables.records(spark, folder)
    return label_rows(recs, F.col("record_labels"), ["message_id"])


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Message ids delivered more than once (bodies are not read)."""
    msgs = tables.messages(spark, folder, spread=False).select("message_id", "publish_time")
    return (msgs.groupBy("message_id")
            .agg(F.count("*").alias("deliveries"), F.min("publish_time").alias("publish_time"))
            .filter(F.col("deliveries") > 1))


def _insert_id_messages(spark: SparkSession, folder: str) -> DataFrame:
    msgs = decode_bodies(tables.messages(spark, folder))
    out = msgs.select("message_id", "publish_time", "status",
                      top_level_insert_id(F.col("payload")).alias("insert_id"),
                      F.octet_length("data").alias("body_len"),
                      F.sha2("data", 256).alias("body_sha"))
    return tables.distinct_then_keep(out, F.col("status") == V.OK).drop("status")


def duplicate_insert_ids(spark: SparkSession, folder: str) -> DataFrame:
    """insertIds carried by two or more distinct message ids.

    Bodies are compared by SHA-256 digest, so the aggregation never holds
    whole bodies.
    """
    ids = _insert_id_messages(spark, folder).filter(F.col("insert_id").isNotNull())
    return (ids.groupBy("insert_id")
            .agg(F.count("*").alias("messages"),
                 F.min("publish_time").alias("first_publish"),
                 F.max("publish_time").alias("last_publish"),
                 (F.count_distinct("body_sha", "body_len") == 1).alias("same_body"))
            .filter(F.col("messages") > 1))


def dedupe_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the earliest published message per insertId (ties: smallest id).

    A plain aggregate with ``min_by`` keeps the work partial per partition:
    a hot insertId never lands whole in one task.
    """
    ids = _insert_id_messages(spark, folder).select("message_id", "publish_time", "insert_id")
    keyed = ids.filter(F.col("insert_id").isNotNull())
    kept = (keyed.groupBy("insert_id")
            .agg(F.min_by(F.struct("message_id", "publish_time"),
                          F.struct("publish_time", "message_id")).alias("k"))
            .select(F.col("k.message_id").alias("message_id"), "insert_id",
                    F.col("k.publish_time").alias("publish_time")))
    loose = ids.filter(F.col("insert_id").isNull()).select("message_id", "insert_id", "publish_time")
    return kept.unionByName(loose)


__all__ = ["message_envelope", "decode_messages_status", "decode_status_counts", "keep_attribute",
           "attribute_inventory", "extract_labels_key", "record_labels", "duplicate_deliveries",
           "duplicate_insert_ids", "dedupe_entries"]


# The same results stated in SQL, for DuckDB with the tables registered as views
# under their names; the tests compare the queries with them.

MESSAGE_ENVELOPE_SQL = """
SELECT message_id,
       any_value(publish_time) AS publish_time,
       any_value(ordering_key) AS ordering_key,
       CAST(any_value(cardinality(attributes)) AS INTEGER) AS n_attributes,
       CAST(any_value(octet_length(data)) AS INTEGER) AS body_bytes
FROM pubsub_messages
GROUP BY message_id
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT message_id, count(*) AS deliveries, min(publish_time) AS publish_time
FROM pubsub_messages
GROUP BY message_id
HAVING count(*) > 1
"""

ATTRIBUTE_INVENTORY_SQL = """
WITH m AS (
  SELECT message_id, any_value(attributes) AS attributes
  FROM pubsub_messages GROUP BY message_id
), e AS (
  SELECT message_id, unnest(map_keys(attributes)) AS k, unnest(map_values(attributes)) AS v
  FROM m WHERE attributes IS NOT NULL
)
SELECT k AS attribute_key,
       count(DISTINCT message_id) AS messages,
       count(DISTINCT v) AS distinct_values,
       CAST(max(length(v)) AS INTEGER) AS max_value_chars
FROM e
GROUP BY k
"""
