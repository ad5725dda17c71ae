"""Queries over rejected rows grouped in arrival windows.

``publish_time`` stands for arrival time, so the windows are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.operators.conform import TYPE_MISMATCH, UNKNOWN_FIELD
from auditflow.operators.windows import (assign_windows as windows_of, batch_sizes,
                                         group_into_batches, stamp_arrival)
from auditflow.plans.conform_queries import classified


def rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages the table refuses for an unknown field or a wrong
    type: the input of recovery."""
    return (classified(spark, folder)
            .filter(F.col("reason").isin(UNKNOWN_FIELD, TYPE_MISMATCH))
            .select("message_id", "publish_time", "reason"))


def stamp_arrival_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows stamped with the wall-clock time they are processed."""
    return stamp_arrival(rejects(spark, folder)).select("message_id", "reason", "arrival_ts")


def assign_windows(spark: SparkSession, folder: str, minutes: float = 0.1) -> DataFrame:
    out = windows_of(rejects(spark, folder), "publish_time", minutes)
    return out.select("message_id", "reason", "window_start", "window_end")


def window_batches(spark: SparkSession, folder: str, minutes: float = 0.1) -> DataFrame:
    """One batch per arrival window (one destination), sized by reason."""
    batches = group_into_batches(rejects(spark, folder), (), "publish_time", minutes)
    return batch_sizes(batches)


def window_batches_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return window_batches(spark, folder, minutes=60)
