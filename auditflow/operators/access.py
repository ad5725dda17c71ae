"""Reports on who was granted or denied access, over authorization checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GRANT = ("principal_email", "permission", "project_id")


def next_grants(checks: DataFrame, slice_seconds: int = 86_400) -> DataFrame:
    """For every denied check the earliest later grant of the same permission
    to the same caller in the same project, however much later.

    ``checks`` has ``message_id``, ``element_index``, the three columns that
    must agree, ``at`` and ``granted``. Adds ``granted_at`` and
    ``granted_message_id``, both null without such a grant or where a denied
    check lacks one of the values. Among grants of one time the smallest
    message id counts.

    One backward pass over a caller's checks finds all answers. Long histories
    are cut into slices of time, each with the first grant after it as one more
    row, so that no caller's whole history meets in one task.
    """
    complete = F.expr(" and ".join(f"{name} is not null" for name in (*_GRANT, "at")))
    slot = F.floor(F.unix_micros("at") / (slice_seconds * 1_000_000)).alias("slot")
    sorted_checks = checks.where(complete & F.col("granted").isNotNull()).withColumn("slot", slot)
    grant = F.struct(F.unix_micros("at").alias("micros"), F.col("message_id").alias("id"))
    slots = sorted_checks.groupBy(*_GRANT, "slot").agg(
        F.min(F.when(F.col("granted"), grant)).alias("first"), F.bool_or(~F.col("granted")).alias("denied"))
    later = Window.partitionBy(*_GRANT).orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)
    after = slots.withColumn("grant", F.min("first").over(later)).where("denied and grant is not null")
    rows = sorted_checks.select("message_id", "element_index", *_GRANT, "slot", "at", "granted", F.unix_micros("at").alias("micros"),
                                F.when(F.col("granted"), grant).alias("grant"))
    rows = rows.unionByName(after.select(*_GRANT, "slot", F.col("grant.micros").alias("micros"), "grant"), allowMissingColumns=True)
    following = Window.partitionBy(*_GRANT, "slot").orderBy(F.desc("micros")).rangeBetween(Window.unboundedPreceding, -1)
    columns = ["message_id", "element_index", *_GRANT, F.col("at").alias("denied_at")]
    answered = rows.withColumn("next", F.min("grant").over(following)).where("not granted").select(
        *columns, F.timestamp_micros("next.micros").alias("granted_at"), F.col("next.id").alias("granted_message_id"))
    open_ended = checks.where(~complete & ~F.col("granted")).select(
        *columns, F.lit(None).cast("timestamp").alias("granted_at"), F.lit(None).cast("long").alias("granted_message_id"))
    return answered.unionByName(open_ended)


def access_by_team(calls: DataFrame) -> DataFrame:
    """Calls, distinct callers, denied calls and the last call per team and
    project, per team, and for all.

    ``calls`` has a row per call: ``team``, ``project_id``, ``principal_email``,
    ``denied`` and ``publish_time``. Each level reads what the one below it
    left per caller, so the calls are shuffled once and callers of several
    projects still count once in each total.
    """
    measures = ("calls", "denied_calls", "last_call")
    per_caller = calls.groupBy("team", "project_id", "principal_email").agg(
        F.count("*").alias("calls"), F.count_if("denied").alias("denied_calls"), F.max("publish_time").alias("last_call"))

    def add_up(rows: DataFrame, *keys: str, callers: tuple[Column, ...] = ()) -> DataFrame:
        return rows.groupBy(*keys).agg(*callers, F.sum("calls").alias("calls"), F.sum("denied_calls").alias("denied_calls"),
                                       F.max("last_call").alias("last_call"))

    levels, rows = [], per_caller
    for level, keys in (("project", ["team", "project_id"]), ("team", ["team"]), ("all", [])):
        if level != "project":
            rows = add_up(rows, *keys, "principal_email")
        totals = add_up(rows, *keys, callers=(F.count("principal_email").alias("callers"),)).where("calls is not null")
        levels.append(totals.select(F.lit(level).alias("level"), *[
            F.col(name) if name in keys else F.lit(None).cast("string").alias(name) for name in ("team", "project_id")],
            "calls", "callers", *measures[1:]))
    return levels[0].unionByName(levels[1]).unionByName(levels[2])


def rare_permissions(grants: DataFrame, share: float = 0.01) -> DataFrame:
    """Callers granted a permission that at most ``share`` of a project's callers
    hold there. ``grants`` has a row per granted check: ``project_id``,
    ``principal_email``, ``permission``, ``message_id`` and ``publish_time``;
    rows that lack one of the first three are left out."""
    grants = grants.dropna(subset=["project_id", "principal_email", "permission"])
    held = grants.groupBy("project_id", "principal_email", "permission", "message_id").agg(
        F.min("publish_time").alias("publish_time")).groupBy("project_id", "principal_email", "permission").agg(
            F.count("*").alias("calls"), F.min("publish_time").alias("first_publish"), F.max("publish_time").alias("last_publish"))
    holders = held.groupBy("project_id", "permission").agg(F.count("*").alias("holders"))
    callers = held.groupBy("project_id", "principal_email").agg(F.lit(1).alias("one")).groupBy("project_id").agg(
        F.count("*").alias("project_callers"))
    rare = holders.join(callers, "project_id").where(F.col("holders") <= F.lit(share) * F.col("project_callers") + 1e-9)
    return held.join(rare, ["project_id", "permission"]).select(
        "project_id", "principal_email", "permission", "holders", "project_callers", "calls", "first_publish", "last_publish")
