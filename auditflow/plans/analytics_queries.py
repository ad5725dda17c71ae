"""Log analytics over decoded entries: principals, top projects, entry lag.

Estimates use Spark's mergeable sketches (HyperLogLog and the
Greenwald-Khanna quantile summary), which aggregate partially on every
partition, so a hot project never needs its rows in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.functions import variants as V
from auditflow.functions.times import parse_rfc3339, utc_day
from auditflow.operators.decode import decode_bodies
from auditflow.operators.labels import lookup_key
from auditflow.plans import tables


def entries(spark: SparkSession, folder: str, **extra) -> DataFrame:
    """Distinct decoded objects with ``project_id``, ``day`` and the given
    extra columns (computed before the de-duplicating shuffle)."""
    msgs = decode_bodies(tables.messages(spark, folder))
    cols = [F.col("message_id"), F.col("publish_time"), F.col("status"),
            lookup_key(F.col("payload")).alias("project_id"),
            utc_day(F.col("publish_time")).alias("day")]
    cols += [expr(F.col("payload")).alias(name) for name, expr in extra.items()]
    return tables.distinct_then_keep(msgs.select(*cols), F.col("status") == V.OK).drop("status")


def _principal(payload):
    return V.string_value(F.try_variant_get(
        payload, "$.protoPayload.authenticationInfo.principalEmail", "variant"))


def _entry_time(payload):
    return parse_rfc3339(V.string_value(V.member(payload, "timestamp")))


def approx_distinct_principals(spark: SparkSession, folder: str,
                               relative_sd: float = 0.01) -> DataFrame:
    """Callers per project and day, with a relative standard deviation of at
    most ``relative_sd``.

    The sketches grow with the callers they have seen, and a task with many
    groups sorts them instead of keeping a sketch for each in memory.
    """
    rows = entries(spark, folder, principal=_principal)
    registers = min(max(4, math.ceil(2 * math.log2(1.106 / relative_sd))), 21)  # as a power of two
    # Sketches pass over empty strings, so every caller gets a prefix.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), "principal"), registers)
    return rows.groupBy("project_id", "day").agg(F.hll_sketch_estimate(sketch).alias("principals_est"))


def approx_top_projects(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Projects with at least ``share`` of a day's entries.

    Per-(day, project) counts aggregate partially on each partition, so the
    counts are exact at the cost of one small shuffle of partial sums. The
    day totals (one row per day) are joined back; adaptive execution
    broadcasts them once their measured size is known.
    """
    rows = entries(spark, folder)
    counts = rows.groupBy("day", "project_id").agg(F.count("*").alias("entries_est"))
    totals = counts.groupBy("day").agg(F.sum("entries_est").alias("_n"))
    return (counts.join(totals, "day")
            .filter(F.col("entries_est") >= F.lit(share) * F.col("_n"))
            .select("day", "project_id", "entries_est"))


def _lags(spark: SparkSession, folder: str) -> DataFrame:
    rows = entries(spark, folder, entry_time=_entry_time)
    lag = (F.unix_micros("publish_time") - F.unix_micros("entry_time")) / F.lit(1_000_000.0)
    return rows.filter(F.col("entry_time").isNotNull()).withColumn("lag_seconds", lag)


def entry_lag_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    rows = _lags(spark, folder)
    q = F.percentile_approx("lag_seconds", [0.5, 0.95, 0.99], accuracy)
    return (rows.groupBy("project_id")
            .agg(F.count("*").alias("messages"), q.alias("q"))
            .select("project_id", "messages", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")))


def late_entries(spark: SparkSession, folder: str, threshold: float = 3600.0) -> DataFrame:
    rows = _lags(spark, folder).filter(F.col("lag_seconds") > F.lit(threshold))
    return rows.select("message_id", "project_id", "entry_time", "publish_time", "lag_seconds")
