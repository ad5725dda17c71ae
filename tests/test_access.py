"""Access reports against a plain model over the same entries."""

from __future__ import annotations

import datetime as dt

import model
import pytest

from auditflow.operators.access import next_grants
from auditflow.plans import access_queries as A
from auditflow.plans import recover_queries as R


@pytest.fixture(scope="module")
def entries(odd) -> list:
    """(message id, row, record) of accepted messages, each entry once."""
    decoded, reasons, first = model.decoded(odd), model.reasons(odd), {}
    for i, (status, doc, row) in sorted(decoded.items(), key=lambda item: (item[1][2]["publish_time"], item[0])):
        if status == "ok":
            entry = doc.get("insertId")
            first.setdefault(entry if isinstance(entry, str) else (i,), i)
    return [(i, decoded[i][2], decoded[i][1]) for i in first.values() if reasons[i] == "accepted"]


def text(value):
    return value if value is None or isinstance(value, str) else model.label_text(value)


def get(doc: dict, *path):
    for part in path:
        doc = (doc or {}).get(part)
    return doc


def checks(entries: list):
    for i, row, doc in entries:
        who, project = text(get(doc, "protoPayload", "authenticationInfo", "principalEmail")), text(
            get(doc, "resource", "labels", "project_id"))
        for at, check in enumerate(get(doc, "protoPayload", "authorizationInfo") or []):
            granted = (check or {}).get("granted")
            yield (i, at, who, text((check or {}).get("permission")), project, model.parse_rfc3339(doc.get("timestamp")),
                   granted if not isinstance(granted, str) else granted == "true", row["publish_time"])


def next_of(rows: list) -> set:
    out = set()
    for i, at, who, what, where, when, granted, *_ in rows:
        if granted is False:
            later = [] if None in (who, what, where, when) else [
                (row[5], row[0]) for row in rows if row[6] and row[2:5] == (who, what, where) and row[5] and row[5] > when]
            out.add((i, at, who, what, where, when, *min(later, default=(None, None))))
    return out


def utc(value):
    return value.replace(tzinfo=dt.timezone.utc) if isinstance(value, dt.datetime) and value.tzinfo is None else value


def test_next_grants_equal_the_model(spark, odd, entries):
    expected = {tuple(map(utc, row)) for row in next_of(list(checks(entries)))}
    found = [tuple(map(utc, row)) for row in A.denied_then_granted(spark, odd).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_next_grants_of_long_histories(spark):
    # Made-up checks of one caller over ten hours, cut into slices of one hour.
    start = dt.datetime(2026, 3, 2)
    rows = [(i, i % 3, "a", "read", "p", start + dt.timedelta(minutes=i * 7 // 5 * 5), i % 11 == 0) for i in range(90)]
    rows += [(100, 0, None, "read", "p", start, False), (101, 0, "a", "read", "p", None, False), (102, 0, "a", "read", "p", start, None)]
    found = next_grants(spark.createDataFrame(rows, "message_id long, element_index int, principal_email string, permission string, "
                                                    "project_id string, at timestamp, granted boolean"), 3600).collect()
    assert len(found) == len({row[:2] for row in found})
    assert {tuple(row) for row in found} == next_of(rows)


def test_team_report_equals_the_model(spark, odd, entries):
    lookups, groups = model.lookups(odd), {}
    for i, row, doc in entries:
        project_id, status, project, labels = lookups[i]
        if status != "found":
            continue
        team = project["labels"]["team"] if "team" in project["labels"] else model.label_text((labels or {}).get("team"))
        denied = any(check[0] == i and check[6] is False for check in checks([(i, row, doc)]))
        who = text(get(doc, "protoPayload", "authenticationInfo", "principalEmail"))
        for key in (("project", team, project_id), ("team", team, None), ("all", None, None)):
            groups.setdefault(key, []).append((who, denied, row["publish_time"]))
    expected = {(*key, len(rows), len({who for who, *_ in rows} - {None}), sum(denied for _, denied, _ in rows),
                 utc(max(when for *_, when in rows))) for key, rows in groups.items()}
    found = [tuple(map(utc, row)) for row in A.team_access_report(spark, odd).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_rare_access_equals_the_model(spark, odd, entries):
    grants = [row for row in checks(entries) if row[6] and None not in row[2:5]]
    expected = set()
    for project in {row[4] for row in grants}:
        here = [row for row in grants if row[4] == project]
        callers = len({row[2] for row in here})
        for what in {row[3] for row in here}:
            holders = {row[2] for row in here if row[3] == what}
            if 100 * len(holders) <= callers:
                for who in holders:
                    mine = {(row[0], row[7]) for row in here if row[2:4] == (who, what)}
                    times = [when for _, when in mine]
                    expected.add((project, who, what, len(holders), callers, len(mine), utc(min(times)), utc(max(times))))
    found = [tuple(map(utc, row)) for row in A.rare_access(spark, odd).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_lineage_agrees_with_the_sequence(spark, odd):
    rows = R.recovery_field_lineage(spark, odd).collect()
    steps = {row["window_start"]: row["added"] for row in R.schema_evolution_sequence(spark, odd).collect()}
    declared = {row["path"] for row in model.load(odd, "schema_fields") if row["destination"] == "audit_logs.entries"}
    assert len({row["path"] for row in rows}) == len(rows) > 0 and not declared & {row["path"] for row in rows}
    assert {at: sum(row["window_start"] == at for row in rows) for at in steps} == steps
    reasons, decoded = model.reasons(odd), model.decoded(odd)
    for row in rows:
        carriers = [(message["publish_time"], i) for i, (_, doc, message) in decoded.items()
                    if reasons[i] in ("unknown_field", "type_mismatch")
                    and 0 <= (utc(message["publish_time"]) - utc(row["window_start"])).total_seconds() < 6
                    and any(".".join(map(model.quote, parts)) == row["path"].removesuffix(".__unknown__")
                            for parts, *_ in model.shape(doc))]
        assert (utc(row["first_publish_time"]), row["first_message_id"]) == (utc(min(carriers)[0]), min(carriers)[1])
