"""Sessions of continuous activity per caller, kept up to date by a stream.

A session ends where a caller makes no call for longer than ``gap`` seconds.
Entries may arrive in any order and any time later, so a session can still
grow, and two can become one. Nothing is held in memory for that: calls and
sessions are stored in numbered batches, and each micro-batch writes anew the
sessions that its calls touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditflow.functions import variants as V
from auditflow.functions.times import parse_rfc3339, utc_day
from auditflow.operators.decode import decode_bodies, top_level_insert_id
from auditflow.operators.labels import lookup_key
from auditflow.session import materialize
from auditflow.sources.sinks import read_stored, write_batch
from auditflow.streaming.jobs import distinct_stream, start_batches

GAP_SECONDS = 1800
_SESSIONS = ("principal_email string, session_start timestamp, session_end timestamp, calls long, projects long, "
             "joined boolean, batch_id long")
_CALLS = "message_id long, principal_email string, at timestamp, insert_id string, project_id string, batch_id long"


def audited_calls(messages: DataFrame) -> DataFrame:
    """Calls with a known caller and time, one row per message."""
    payload = F.col("payload")
    principal = F.try_variant_get(payload, "$.protoPayload.authenticationInfo.principalEmail", "variant")
    return decode_bodies(messages).select(
        "message_id", V.string_value(principal).alias("principal_email"),
        parse_rfc3339(V.string_value(V.member(payload, "timestamp"))).alias("at"),
        top_level_insert_id(payload).alias("insert_id"), lookup_key(payload).alias("project_id"))


def _seconds_after(at: Column, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(at) + F.lit(int(seconds * 1_000_000)))


def _range(rows: DataFrame, start: str, end: str) -> tuple[Column, Column]:
    """Earliest start and latest end as constants, null without rows."""
    bounds = rows.agg(F.min(F.unix_micros(start)), F.max(F.unix_micros(end))).first()
    return tuple(F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds)


def active_spans(calls: DataFrame, gap: int) -> DataFrame:
    """First and last call of each caller within fixed slots as long as the gap.

    Calls of one slot always belong together, so a caller needs no more rows
    than there are slots, and these are aggregated before the shuffle.
    """
    slot = F.floor(F.unix_micros("at") / F.lit(gap * 1_000_000))
    return calls.groupBy("principal_email", slot.alias("slot")).agg(
        F.min("at").alias("session_start"), F.max("at").alias("session_end")).drop("slot")


def join_spans(spans: DataFrame, gap: int) -> DataFrame:
    """Number the spans of each caller by the session they belong to, and add
    its ``first`` and ``last`` call."""
    by_start = Window.partitionBy("principal_email").orderBy("session_start", "session_end")
    before = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("session_start") <= _seconds_after(F.col("before"), gap), 0).otherwise(1)
    numbered = spans.withColumn("before", before).withColumn("number", F.sum(opens).over(
        by_start.rowsBetween(Window.unboundedPreceding, 0))).drop("before")
    whole = Window.partitionBy("principal_email", "number")
    return numbered.withColumn("first", F.min("session_start").over(whole)).withColumn(
        "last", F.max("session_end").over(whole))


def read_sessions(spark: SparkSession, folder: str) -> DataFrame | None:
    """Sessions as they are now; ``None`` before the first micro-batch."""
    stored = read_stored(spark, f"{folder}/sessions", _SESSIONS)
    return None if stored is None else _newest(stored)


def _newest(stored: DataFrame) -> DataFrame:
    """The last version of each session that has not joined an earlier one."""
    newest = stored.groupBy("principal_email", "session_start").agg(
        F.max_by(F.struct("session_end", "calls", "projects", "joined"), "batch_id").alias("row"))
    return newest.where("not row.joined").select("principal_email", "session_start", "row.session_end", "row.calls", "row.projects")


def _days(start: str, end: str) -> Column:
    return F.explode(F.sequence(utc_day(F.col(start)), utc_day(F.col(end)))).alias("day")


def _measured(sessions: DataFrame, calls: DataFrame) -> DataFrame:
    """Calls and projects of each session.

    Calls meet only the sessions of their caller and day, of which there are
    few, since a gap lies between any two. Calls with one insertId are one.
    """
    of_day = sessions.select("*", _days("session_start", "session_end"))
    within = F.col("at").between(F.col("session_start"), F.col("session_end"))
    found = calls.withColumn("day", utc_day(F.col("at"))).join(of_day, ["principal_email", "day"]).where(within)
    call = F.struct("insert_id", F.when(F.col("insert_id").isNull(), F.col("message_id")))
    return found.groupBy("principal_email", "session_start", "session_end").agg(
        F.count_distinct(call).alias("calls"), F.count_distinct("project_id").alias("projects"))


def add_calls(calls: DataFrame, folder: str, batch_id: int, gap: int = GAP_SECONDS) -> None:
    """Store the calls of one batch and write the sessions they change.

    A batch that is run again replaces what it wrote before and reads only what
    earlier ones stored, so nothing counts twice.
    """
    spark, calls_folder = calls.sparkSession, f"{folder}/calls"
    # Filtered when read, since a filter before the write would parse bodies twice.
    write_batch(calls, calls_folder, batch_id)
    stored = spark.read.schema(_CALLS).parquet(calls_folder).where(
        (F.col("batch_id") <= batch_id) & F.col("principal_email").isNotNull() & F.col("at").isNotNull())
    new = stored.where(F.col("batch_id") == batch_id)
    first, last = _range(new, "at", "at")
    spans = active_spans(new, gap).withColumn("old", F.lit(False))
    earlier = read_stored(spark, f"{folder}/sessions", _SESSIONS)
    if earlier is not None:
        # Later versions end later, so no newest version is lost here.
        near = earlier.where((F.col("batch_id") < batch_id) & (F.col("session_end") >= _seconds_after(first, -gap))
                             & (F.col("session_start") <= _seconds_after(last, gap)))
        old = _newest(near).join(spans.select("principal_email").distinct(), "principal_email", "left_semi")
        spans = spans.unionByName(old.select("principal_email", "session_start", "session_end", F.lit(True).alias("old")))
    touched = Window.partitionBy("principal_email", "number")
    spans = materialize(join_spans(spans, gap).withColumn("changed", F.bool_or(~F.col("old")).over(touched)).where(
        "changed"), "session_spans")
    sessions = spans.select("principal_email", F.col("first").alias("session_start"), F.col("last").alias("session_end")).distinct()
    stored = stored.where(F.col("at").between(*_range(sessions, "session_start", "session_end")))
    joined = spans.where("old and session_start > first").select(
        "principal_email", "session_start", F.col("last").alias("session_end"), F.lit(None).cast("long").alias("calls"),
        F.lit(None).cast("long").alias("projects"), F.lit(True).alias("joined"))
    write_batch(_measured(sessions, stored).withColumn("joined", F.lit(False)).unionByName(joined), f"{folder}/sessions", batch_id)


def start_caller_sessions(messages: DataFrame, folder: str, checkpoint: str, gap: int = GAP_SECONDS,
                          **trigger) -> StreamingQuery:
    """Keep the sessions in ``folder`` up to date with a stream of messages.
    Redelivered messages count once; the checkpoint remembers them."""
    return start_batches(distinct_stream(messages), lambda batch, batch_id: add_calls(
        audited_calls(batch), folder, batch_id, gap), checkpoint, **trigger)
