"""Dimension history, as-of lookups, windows and log analytics against the
plain-Python model."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import model
from auditflow.plans import analytics_queries as A
from auditflow.plans import window_queries as W


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def test_window_batches(spark, folder):
    reasons = model.reasons(folder)
    decoded = model.decoded(folder)
    want = defaultdict(Counter)
    for mid, reason in reasons.items():
        if reason not in ("unknown_field", "type_mismatch"):
            continue
        ts = _naive(decoded[mid][2]["publish_time"])
        micros = (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        start = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros - micros % 6_000_000)
        want[start][reason] += 1
    got = {r.window_start: (r.rows, r.unknown_field_rows, r.type_mismatch_rows)
           for r in W.window_batches(spark, folder).collect()}
    assert got == {k: (sum(c.values()), c["unknown_field"], c["type_mismatch"]) for k, c in want.items()}


def _lags(folder):
    out = defaultdict(list)
    for mid, (st, rec, row) in model.decoded(folder).items():
        if st != "ok":
            continue
        entry = model.parse_rfc3339(rec.get("timestamp"))
        if entry is None:
            continue
        pub = row["publish_time"]
        lag = (pub - entry) / dt.timedelta(microseconds=1) / 1e6
        out[model.project_id_of(rec)].append((mid, lag))
    return out


def test_late_entries(spark, folder):
    want = {mid for lags in _lags(folder).values() for mid, lag in lags if lag > 3600}
    assert {r.message_id for r in A.late_entries(spark, folder).collect()} == want


def test_lag_quantiles_within_rank_error(spark, folder):
    lags = _lags(folder)
    for r in A.entry_lag_quantiles(spark, folder).collect():
        values = sorted(v for _m, v in lags[r.project_id])
        assert r.messages == len(values)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            exact_rank = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-6]
            assert any(abs(k - exact_rank) <= max(1, 0.01 * len(values)) for k in ranks)


def test_top_projects(spark, folder):
    per_day = defaultdict(Counter)
    for mid, (st, rec, row) in model.decoded(folder).items():
        if st == "ok":
            per_day[model.utc_day(row["publish_time"])][model.project_id_of(rec)] += 1
    got = {(r.day, r.project_id): r.entries_est for r in A.approx_top_projects(spark, folder).collect()}
    for day, counts in per_day.items():
        n = sum(counts.values())
        for pid, c in counts.items():
            if c >= 0.01 * n:
                assert abs(got[(day, pid)] - c) <= 0.001 * n
            if c < 0.009 * n:
                assert (day, pid) not in got


def test_distinct_principals(spark, small):
    exact = defaultdict(set)
    for mid, (st, rec, row) in model.decoded(small).items():
        if st != "ok":
            continue
        key = (model.project_id_of(rec), model.utc_day(row["publish_time"]))
        auth = rec.get("protoPayload", {}).get("authenticationInfo") if isinstance(
            rec.get("protoPayload"), dict) else None
        who = auth.get("principalEmail") if isinstance(auth, dict) else None
        exact.setdefault(key, set())
        if isinstance(who, str):
            exact[key].add(who)
    for r in A.approx_distinct_principals(spark, small).collect():
        n = len(exact[(r.project_id, r.day)])
        assert abs(r.principals_est - n) <= (2 if n < 40 else 0.05 * n)
    assert A.approx_distinct_principals(spark, small).count() == len(exact)


def test_denied_access_counts_all_checks(spark, small):
    from auditflow.plans import conform_queries as C

    total = C.denied_access_by_project(spark, small).agg(F.sum("checks")).first()[0]
    assert total == C.conformed_authorizations(spark, small).count()


def test_distinct_principals_keep_few_sketches_in_memory(spark, small):
    # Object aggregates sort their input once a task meets many groups.
    plan = A.approx_distinct_principals(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan
