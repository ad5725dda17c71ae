"""Streams read a message table stored as a folder of files like one stored as
a single file."""

from __future__ import annotations

import pytest

from auditflow.plans import stream_queries as S
from auditflow.plans import tables

# Each job with the columns that its input fixes.
JOBS = [
    (S.caller_sessions_stream, ["principal_email", "session_start", "session_end", "calls", "projects"]),
    (S.dedupe_entries_stream, ["insert_id", "copies"]),
    (S.enrich_with_refresh_stream, ["message_id", "log_name", "label_key", "label_value"]),
    (S.enrich_logs_stream, ["message_id", "log_name", "label_key", "label_value"]),
    (S.ingest_logs_stream, ["message_id", "destination", "reason"]),
    (S.severity_by_hour_stream, ["window_start", "project_id", "severity", "entries"]),
    (S.recover_rejected_stream, ["message_id", "destination", "reason"]),
]


@pytest.fixture(scope="module")
def parted(spark, small, tmp_path_factory) -> str:
    """The smallest tables, each stored as a folder of up to three files."""
    folder = str(tmp_path_factory.mktemp("parted"))
    for name in ("pubsub_messages", "project_listing", "schema_fields"):
        spark.read.parquet(tables.table_path(small, name)).repartition(3).write.parquet(tables.table_path(folder, name))
    return folder


@pytest.mark.parametrize("job, columns", JOBS, ids=lambda value: getattr(value, "__name__", ""))
def test_a_table_of_many_files_streams_whole(spark, small, parted, job, columns):
    got, expected = (sorted(map(repr, job(spark, folder).select(columns).collect())) for folder in (parted, small))
    assert expected and got == expected
