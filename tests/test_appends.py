"""Outputs of several runs stay side by side; repeated runs add nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from auditflow.plans import jobs, tables
from auditflow.sources.messages import read_message_stream
from auditflow.streaming import jobs as streams


def test_inputs_stay_and_repeats_add_nothing(spark, small, scratch):
    schema = tables.entries_schema(spark, small)
    messages = tables.messages(spark, small)
    halves = [messages.where(F.col("message_id") % 2 == rest) for rest in (0, 1)]
    table, quarantine = f"{scratch}/table", f"{scratch}/quarantine"

    def stored() -> set[int]:
        rows = [row["__message_id"] for row in spark.read.parquet(table).select("__message_id").collect()]
        assert len(rows) == len(set(rows))
        return set(rows)

    jobs.ingest_backfill(halves[0], schema, table, quarantine)
    first = stored()
    jobs.ingest_backfill(halves[1], schema, table, quarantine)
    both = stored()
    assert first and first < both
    jobs.ingest_backfill(halves[0], schema, table, quarantine)
    assert stored() == both

    def recover() -> tuple[set[int], int]:
        jobs.recover_quarantine(spark, table, quarantine, schema, f"{scratch}/report")
        return stored(), jobs.read_quarantine(spark, quarantine).count()

    once = recover()
    assert both < once[0]
    assert recover() == once


def test_late_redelivery_gives_one_entry(spark, small, scratch):
    messages = tables.messages(spark, small)
    few = messages.where("message_id % 20 = 0")
    for run in range(2):  # the second run gets the same messages again
        few.write.mode("append").parquet(f"{scratch}/in")
        streams.start_ingest(read_message_stream(spark, f"{scratch}/in"), tables.entries_schema(spark, small),
                             f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/state").awaitTermination()
    counts = [spark.read.parquet(f"{scratch}/{name}").count() for name in ("table", "quarantine")]
    assert sum(counts) == few.select("message_id").distinct().count()
