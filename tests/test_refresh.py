"""The enrichment stream with a per-batch dimension sees a project listed
between two micro-batches; the fixed snapshot does not."""

from __future__ import annotations

import datetime as dt
import json

from auditflow.operators.dimension import latest_projects
from auditflow.plans.stream_queries import log_labels
from auditflow.sources.messages import ENVELOPE, read_message_stream
from auditflow.sources.projects import LISTING, read_project_listing
from auditflow.streaming import jobs as streams


def _message(mid: int, project: str):
    # Made-up audit entry for the test.
    body = {"insertId": f"i{mid}", "resource": {"type": "x", "labels": {"project_id": project}}}
    return (mid, dt.datetime(2026, 3, 2, 0, 0, mid), None, {"origin": "test"},
            bytearray(json.dumps(body).encode()))


def _listing(project: str, version: int):
    return (project, 1, version, dt.datetime(2026, 3, 1), "ACTIVE", None, {"team": f"t{version}"})


def _run(spark, base, refresh: bool):
    src, dim_dir = f"{base}/in", f"{base}/listing"
    spark.createDataFrame([_listing("known", 1)], LISTING).write.mode("append").parquet(dim_dir)
    spark.createDataFrame([_message(1, "late")], ENVELOPE).write.mode("append").parquet(src)
    kwargs = ({"refresh": lambda: latest_projects(read_project_listing(spark, dim_dir))} if refresh
              else {"dimension": streams.snapshot_dimension(read_project_listing(spark, dim_dir),
                                                             f"{base}/snapshot")})
    for step in range(2):
        if step == 1:
            spark.createDataFrame([_listing("late", 1)], LISTING).write.mode("append").parquet(dim_dir)
            spark.createDataFrame([_message(2, "late")], ENVELOPE).write.mode("append").parquet(src)
        q = streams.start_enrich(read_message_stream(spark, src), f"{base}/log", f"{base}/quarantine",
                                 f"{base}/checkpoint", **kwargs)
        q.awaitTermination()
    found = {r.message_id for r in log_labels(spark, f"{base}/log").collect()}
    held = {r.message_id: r.reason for r in spark.read.parquet(f"{base}/quarantine").collect()}
    return found, held


def test_refresh_sees_new_project(spark, scratch):
    found, held = _run(spark, scratch, refresh=True)
    assert found == {2} and held == {1: "unknown_project"}


def test_snapshot_keeps_start_state(spark, scratch):
    found, held = _run(spark, scratch, refresh=False)
    assert found == set() and held == {1: "unknown_project", 2: "unknown_project"}
