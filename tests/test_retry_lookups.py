"""Retried lookups against a plain model, and what they leave stored."""

from __future__ import annotations

import datetime as dt
import json
import re

import model

from auditflow.plans import jobs, retry_lookups, tables
from auditflow.sources.sinks import read_log


def expected_outcomes(folder: str) -> dict:
    """message id -> (reason, outcome, project, number of labels)."""
    listed = model.latest_projects(folder)
    plain = model.grouped(sorted(listed, key=str.encode), lambda name: name.strip(" \t\r\n").lower())
    records, out = model.decoded(folder), {}
    for i, (own, reason, _, labels) in model.lookups(folder).items():
        if reason == "found":
            continue
        resource, name = records[i][1].get("resource"), records[i][1].get("logName")
        usable = resource is None or isinstance(resource, dict) and (
            resource.get("labels") is None or isinstance(resource["labels"], dict))
        if own is None and isinstance(name, str):
            found = re.match(r"projects/([^/]*)/", name)
            own = found and found.group(1)
        alike = plain.get(own.strip(" \t\r\n").lower(), []) if usable and own is not None else []
        if not alike:
            out[i] = (reason, "quarantined", None, None)
            continue
        project = own if own in alike else alike[0]
        keys = {*(labels or {}), "project_id", *listed[project]["labels"], *model.STATIC}
        out[i] = (reason, "enriched", project, len(keys))
    return out


def test_outcomes_follow_the_model_and_repeat_nothing(spark, odd, scratch):
    listing, log, held = tables.listing(spark, odd), f"{scratch}/log", f"{scratch}/quarantine"
    jobs.enrich_backfill(tables.messages(spark, odd), listing, log, held)
    logged, quarantined = read_log(spark, log).count(), jobs.read_quarantine(spark, held).count()
    rows = {row[0]: tuple(row[1:]) for row in retry_lookups.retry_lookups(listing, log, held).select(
        "message_id", "reason", "outcome", "project_id", "n_labels").collect()}
    assert rows == expected_outcomes(odd)
    recovered = {i for i, row in rows.items() if row[1] == "enriched"}
    assert 0 < len(recovered) < len(rows)
    again = {row["message_id"] for row in retry_lookups.retry_lookups(listing, log, held).collect()}
    assert again == rows.keys() - recovered
    ids = [row["message_id"] for row in read_log(spark, log).select("message_id").collect()]
    assert len(ids) == len(set(ids)) == logged + len(recovered) and recovered <= set(ids)
    assert jobs.read_quarantine(spark, held).count() == quarantined - len(recovered)


def test_project_is_told_only_where_it_is_clear(spark, scratch):
    # Made-up entries and projects for this test.
    listing = spark.createDataFrame(
        [(name, 1, 1, dt.datetime(2026, 1, 1), "ACTIVE", None, {"team": name}) for name in ("Pay", "pay", "PAY ", "ship")],
        "project_id string, project_number long, version long, updated_at timestamp, lifecycle_state string, "
        "parent string, labels map<string,string>")
    records = [
        {"resource": {"labels": {"project_id": " pAy\n"}}},  # several are alike: the smallest
        {"logName": "projects/pay/logs/a"},  # no resource at all; one is identical
        {"logName": "projects/ship/logs/a", "resource": None},
        {"logName": "projects/ship/logs/a", "resource": {"type": "x", "labels": None}},
        {"logName": "projects/ship/logs/a", "resource": {"labels": "none"}},
        {"logName": "projects/ship/logs/a", "resource": [1]},
        {"logName": "projects/ship"},
        {"logName": 7},
        {"resource": {"labels": {"project_id": "shop"}}, "logName": "projects/ship/logs/a"},
    ]
    messages = spark.createDataFrame([(i, dt.datetime(2026, 1, 2), json.dumps(one).encode()) for i, one in enumerate(records)],
                                     "message_id long, publish_time timestamp, data binary")
    jobs.enrich_backfill(messages, listing, f"{scratch}/log", f"{scratch}/quarantine")
    rows = retry_lookups.retry_lookups(listing, f"{scratch}/log", f"{scratch}/quarantine").orderBy("message_id").collect()
    assert [row["project_id"] for row in rows] == ["PAY ", "pay", "ship", "ship", None, None, None, None, None]
    entries = {row["message_id"]: json.loads(row["payload"]) for row in read_log(spark, f"{scratch}/log").selectExpr(
        "message_id", "to_json(payload) payload").collect()}
    assert entries[3]["resource"] == {"type": "x", "labels": {"project_id": "ship", "team": "ship", **model.STATIC}}
    assert entries[1]["resource"]["labels"]["team"] == "pay" and len(entries) == 4
