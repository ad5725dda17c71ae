"""Streaming jobs: each equals its batch version, and a restart over the
same input adds nothing."""

from __future__ import annotations

from pyspark.sql import functions as F
from auditflow.plans import stream_queries as S
from auditflow.plans import tables
from auditflow.streaming import jobs as streams


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_enrich_backfill_equals_stream(spark, small):
    assert _rows(S.enrich_logs_backfill(spark, small)) == _rows(S.enrich_logs_stream(spark, small))


def test_ingest_stream_equals_backfill_and_accounts_for_every_message(spark, odd):
    stream = _rows(S.ingest_logs_stream(spark, odd))
    assert stream == _rows(S.ingest_logs_backfill(spark, odd))
    ids = [r[0] for r in stream]
    distinct = tables.messages(spark, odd).select("message_id").distinct().count()
    assert len(ids) == len(set(ids)) == distinct


def test_restart_adds_no_entries(spark, small, scratch):
    dim = streams.snapshot_dimension(tables.listing(spark, small), f"{scratch}/dimension")
    for _ in range(2):
        q = streams.start_enrich(S.message_stream(spark, small), f"{scratch}/log",
                                 f"{scratch}/quarantine", f"{scratch}/checkpoint", dimension=dim)
        q.awaitTermination()
    entries = S.log_labels(spark, f"{scratch}/log").select("message_id").distinct().count()
    rows = spark.read.text(f"{scratch}/log").count()
    assert entries == rows


def test_recover_stream_puts_every_message_once(spark, small):
    out = S.recover_rejected_stream(spark, small)
    per = out.groupBy("message_id").count()
    assert per.filter(F.col("count") > 1).count() == 0
    assert per.count() == tables.messages(spark, small).select("message_id").distinct().count()


def test_dedupe_stream_matches_batch(spark, small):
    from auditflow.plans import message_queries as M

    stream_ids = {r.insert_id for r in S.dedupe_entries_stream(spark, small).collect()}
    batch_ids = {r.insert_id for r in M.dedupe_entries(spark, small).collect() if r.insert_id}
    assert stream_ids == batch_ids


def test_severity_stream_totals(spark, small):
    total = S.severity_by_hour_stream(spark, small).agg(F.sum("entries")).first()[0]
    from auditflow.plans import message_queries as M

    ok = M.decode_messages_status(spark, small).filter(F.col("status") == "ok").count()
    assert total == ok


def test_backfills_rerun_replace_their_output(spark, small, scratch):
    schema = tables.entries_schema(spark, small)
    for _ in range(2):
        from auditflow.plans import jobs

        jobs.enrich_backfill(tables.messages(spark, small), tables.listing(spark, small),
                             f"{scratch}/log", f"{scratch}/enrich_quarantine")
        jobs.ingest_backfill(tables.messages(spark, small), schema, f"{scratch}/table",
                             f"{scratch}/quarantine")
    distinct = tables.messages(spark, small).select("message_id").distinct().count()
    logged = spark.read.text(f"{scratch}/log").count()
    held = spark.read.parquet(f"{scratch}/enrich_quarantine").count()
    assert logged + held == distinct
    rows = S.table_and_quarantine(spark, f"{scratch}/table", f"{scratch}/quarantine")
    assert rows.count() == rows.select("message_id").distinct().count() == distinct
