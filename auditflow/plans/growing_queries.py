"""Queries that load the message table run after run into a fresh table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.functions.times import utc_day
from auditflow.operators.conform import ACCEPTED
from auditflow.plans import growing, jobs, tables
from auditflow.session import run_folder
from auditflow.sources.runs import Runs


def _days(messages: DataFrame) -> list[dt.date]:
    """UTC days on which messages were published, in order."""
    return sorted(row[0] for row in messages.select(utc_day(F.col("publish_time"))).distinct().collect())


def _reason(loaded: str) -> F.Column:
    return F.when(F.col(jobs.ORIGIN) == jobs.INGESTED, loaded).otherwise(F.col(jobs.ORIGIN)).alias("reason")


def nightly_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """One ingestion with recovery per day: where each message ended, why, and
    the day of the run that loaded it."""
    base = run_folder(spark, "nightly_recovery")
    messages, declared = tables.messages(spark, folder), tables.entries_schema(spark, folder)
    for day in _days(messages):
        growing.ingest_and_recover(messages.where(utc_day(F.col("publish_time")) == day), declared, f"{base}/table",
                                   f"{base}/quarantine", day)
    days = Runs(spark, f"{base}/table").report().select("batch_id", F.col("day").alias("loaded_on"))
    loaded = spark.read.parquet(f"{base}/table").join(days, "batch_id").select(
        F.col(jobs.ID).alias("message_id"), F.lit("table").alias("destination"), _reason(ACCEPTED), "loaded_on")
    held = jobs.read_quarantine(spark, f"{base}/quarantine").select(
        "message_id", F.lit("quarantine").alias("destination"), "reason", F.lit(None).cast("date").alias("loaded_on"))
    return loaded.unionByName(held)


def load_new_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load all messages into a table that nothing declares; where each ended."""
    base = run_folder(spark, "load_new_table")
    growing.load_in_windows(tables.messages(spark, folder), None, f"{base}/table", f"{base}/quarantine", f"{base}/report")
    loaded = spark.read.parquet(f"{base}/table").select(
        F.col(jobs.ID).alias("message_id"), F.lit("table").alias("destination"), F.lit("loaded").alias("reason"))
    return loaded.unionByName(jobs.read_quarantine(spark, f"{base}/quarantine").select(
        "message_id", F.lit("quarantine").alias("destination"), "reason"))


def load_overlapping_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load one export per day, each holding that day's and the day before's
    messages; where each ended, and the stored message that stands for it."""
    base = run_folder(spark, "load_overlapping_exports")
    messages, schema = tables.messages(spark, folder), tables.entries_schema(spark, folder)
    for day in _days(messages):
        export = messages.where(utc_day(F.col("publish_time")).isin(day, day - dt.timedelta(days=1)))
        growing.load_export(export, schema, f"{base}/table", f"{base}/quarantine", day=day)
    loaded = spark.read.parquet(f"{base}/table").select(
        F.col(jobs.ID).alias("message_id"), F.lit("table").alias("destination"), F.lit(ACCEPTED).alias("reason"),
        F.col(jobs.ID).alias("stored_message_id"))
    held = jobs.read_quarantine(spark, f"{base}/quarantine").select(
        "message_id", F.lit("quarantine").alias("destination"), "reason", F.lit(None).cast("long").alias("stored_message_id"))
    again = spark.read.parquet(growing.duplicates_folder(f"{base}/table")).select(
        "message_id", F.lit("none").alias("destination"), F.lit("duplicate").alias("reason"), "stored_message_id")
    return loaded.unionByName(held).unionByName(again)
