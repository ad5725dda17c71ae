"""Runs of the jobs that append to the same outputs.

Runs are numbered. All that run ``N`` writes goes to ``batch_id=N`` folders,
and its last step is to record itself in ``<output>_runs``. A run that was
interrupted has no record, so the next one takes its number and replaces what
it left. An output has one writer at a time.

``<output>_loaded`` lists the ids of all messages loaded so far by the day they
were published. Each run asks it first, so a message counts once however many
inputs, streams or redeliveries bring it. Copies of a message are published at
the same time, so only the days of the input are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.functions.times import utc_day
from auditflow.sources.sinks import read_stored, write_batch

_LOADED = "message_id long, batch_id long, day date"
_RUNS = "job string, day date, received long, loaded long, quarantined long, added_fields int, batch_id long"


class Runs:
    """The runs that write to ``output`` and to the folders in ``beside``."""

    def __init__(self, spark: SparkSession, output: str, beside: tuple[str, ...] = ()):
        self.spark, self.output = spark, output.rstrip("/")
        done = self.report()
        self.last = -1 if done is None else done.agg(F.max("batch_id")).first()[0]
        for folder in beside:  # what an interrupted run left here would count as ours
            self._empty(folder)

    @property
    def number(self) -> int:
        """Number of the run under way."""
        return self.last + 1

    def report(self) -> DataFrame | None:
        """A row per finished run with its counts; ``None`` before the first."""
        return read_stored(self.spark, f"{self.output}_runs", _RUNS)

    def _empty(self, folder: str) -> None:
        left = read_stored(self.spark, f"{folder.rstrip('/')}/batch_id={self.number}")
        if left is not None:
            write_batch(self.spark.createDataFrame([], left.schema), folder, self.number)

    def unseen(self, messages: DataFrame) -> DataFrame:
        """One row per message that no finished run has loaded.

        One shuffle by message id serves both the copies within the input and
        the comparison with earlier runs.
        """
        rows = messages.dropDuplicates(["message_id"])
        loaded = read_stored(self.spark, f"{self.output}_loaded", _LOADED)
        if loaded is None:
            return rows
        days = [row[0] for row in messages.select(_day(messages)).distinct().collect()]
        loaded = loaded.where((F.col("batch_id") <= self.last) & F.col("day").isin(days))
        return rows.join(loaded.select("message_id"), "message_id", "left_anti")

    def finish(self, job: str, report: DataFrame, loaded: DataFrame | None = None, day=None) -> None:
        """Record the run: the messages it loaded (with their ``message_id``
        and ``publish_time``), then its counts (one row of ``received``,
        ``loaded``, ``quarantined`` and, if any, ``added_fields``)."""
        if loaded is not None:
            ids = loaded.select("message_id", _day(loaded)).repartitionByRange("day", "message_id").sortWithinPartitions(
                "day", "message_id")
            ids.write.mode("overwrite").partitionBy("day").parquet(f"{self.output}_loaded/batch_id={self.number}")
        if "added_fields" not in report.columns:
            report = report.withColumn("added_fields", F.lit(0))
        write_batch(report.select(F.lit(job).alias("job"), F.lit(day).cast("date").alias("day"), "received", "loaded",
                                  "quarantined", "added_fields"), f"{self.output}_runs", self.number)
        self.last = self.number


def _day(messages: DataFrame) -> Column:
    when = utc_day(F.col("publish_time")) if "publish_time" in messages.columns else F.lit(None)
    return F.coalesce(when.cast("date"), F.lit("1970-01-01").cast("date")).alias("day")
