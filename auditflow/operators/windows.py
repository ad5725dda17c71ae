"""Arrival stamps, fixed windows and window batches of rejected rows.

Batching follows processing time: a row's window comes from when it
arrived, not from the log entry's own timestamps. Replays and tests pass a
recorded arrival column instead of the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions.times import fixed_window, window_seconds

DEFAULT_MINUTES = 0.1


def stamp_arrival(df: DataFrame, column: str = "arrival_ts") -> DataFrame:
    """Stamp each row with the time it is processed (the micro-batch or
    query start time)."""
    return df.withColumn(column, F.current_timestamp())


def assign_windows(df: DataFrame, time_col: str = "arrival_ts",
                   minutes: float = DEFAULT_MINUTES) -> DataFrame:
    """Add ``window_start``/``window_end``: the epoch-aligned window of
    ``floor(minutes * 60)`` seconds holding ``time_col``. A row at exactly
    a window's end belongs to the next window."""
    start, end = fixed_window(F.col(time_col), window_seconds(minutes))
    return df.withColumn("window_start", start).withColumn("window_end", end)


def group_into_batches(df: DataFrame, keys: tuple = (), time_col: str = "arrival_ts",
                       minutes: float = DEFAULT_MINUTES) -> DataFrame:
    """Key each row by its batch: the ``keys`` (for example the destination
    table) and its arrival window. Rows sharing ``batch_key`` form one
    batch; they are never gathered into a list, so a batch of any size is
    processed by ordinary partitioned operators keyed on it."""
    windowed = assign_windows(df, time_col, minutes)
    return windowed.withColumn("batch_key", F.struct(*keys, "window_start"))


def batch_sizes(windowed: DataFrame, keys: tuple = ("window_start", "window_end"),
                reason: str = "reason") -> DataFrame:
    """One row per window batch with its size, by reason.

    A batch is identified by its key instead of being gathered into one
    list, so no group has to fit in one task's memory; consumers aggregate
    per key directly.
    """
    return (windowed.groupBy(*keys)
            .agg(F.count("*").alias("rows"),
                 F.count_if(F.col(reason) == "unknown_field").alias("unknown_field_rows"),
                 F.count_if(F.col(reason) == "type_mismatch").alias("type_mismatch_rows")))
