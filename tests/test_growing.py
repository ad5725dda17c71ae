"""Loads run after run against a plain model that walks the same runs."""

from __future__ import annotations

import datetime as dt
import json

import model
import pytest

from auditflow.plans import growing, growing_queries, jobs, tables
from auditflow.plans import recover_queries as R
from auditflow.sources.messages import ENVELOPE
from auditflow.sources.schemas import TableSchema
from auditflow.sources.sinks import stored_schema


def declared_fields(folder: str) -> dict:
    """parts -> (type, mode) of the declared table."""
    return {tuple(row["path"].split(".")): (row["field_type"], row["mode"]) for row in model.load(folder, "schema_fields")
            if row["destination"] == "audit_logs.entries"}


def grow(fields: dict, docs: list) -> None:
    """Add to ``fields`` what ``docs`` together bring."""
    found = model.infer(docs, set(fields))
    kinds: dict = {}
    for doc in docs:
        for parts, level, kind in model.shape(doc):
            if kind != "null":
                kinds.setdefault((parts, level), set()).add(kind)

    def record(parts: tuple) -> bool:
        if not parts or parts not in fields or fields[parts][0] != "RECORD":
            return not parts
        lists = fields[parts][1] == "REPEATED"
        return kinds.get((parts, 0), set()) <= ({"array"} if lists else {"object"}) and (
            not lists or kinds.get((parts, 1), set()) <= {"object"})

    for parts in sorted(found, key=len):
        field_type, mode, _ = found[parts]
        if parts not in fields and field_type != "CONFLICT" and record(parts[:-1]):
            fields[parts] = field_type, mode


def fits(value, fields: dict, parts: tuple = (), element: bool = False) -> bool:
    """Whether ``fields`` has all keys of ``value`` and takes its values."""
    if value is None:
        return True
    field_type, mode = fields[parts] if parts else ("RECORD", "NULLABLE")
    if mode == "REPEATED" and not element:
        return isinstance(value, list) and all(fits(item, fields, parts, True) for item in value)
    if field_type == "RECORD":
        return isinstance(value, dict) and all(
            (*parts, key) in fields and fits(item, fields, (*parts, key)) for key, item in value.items())
    if isinstance(value, bool):
        return field_type in ("BOOLEAN", "STRING")
    return {"STRING": not isinstance(value, (dict, list)), "BOOLEAN": value in ("true", "false"),
            "INTEGER": isinstance(value, int) and -2**63 <= value < 2**63,
            "FLOAT": isinstance(value, (int, float))}[field_type]


@pytest.mark.parametrize("where", ["small", "odd"])
def test_nightly_runs_equal_the_model(spark, where, request):
    folder = request.getfixturevalue(where)
    reasons, fields, expected, waiting = model.reasons(folder), declared_fields(folder), {}, {}
    by_day = model.grouped(model.decoded(folder).items(), lambda item: model.utc_day(item[1][2]["publish_time"]))
    for day, messages in sorted(by_day.items()):
        today = {i: doc for i, (_, doc, _) in messages if reasons[i] in ("unknown_field", "type_mismatch")}
        expected |= {i: ("table", "accepted", day) if reasons[i] == "accepted" else ("quarantine", reasons[i], None)
                     for i, _ in messages if i not in today}
        grow(fields, list(today.values()))
        waiting |= today
        for i in [i for i, doc in waiting.items() if fits(doc, fields)]:
            expected[i] = ("table", "recovered", day)
            del waiting[i]
    expected |= {i: ("quarantine", "type_mismatch" if reasons[i] == "type_mismatch" else "conflict", None) for i in waiting}
    rows = growing_queries.nightly_recovery(spark, folder).collect()
    assert len(rows) == len(expected)
    assert {row["message_id"]: tuple(row)[1:] for row in rows} == expected


def windows(messages) -> list:
    """Messages by six-second window of publish time, in order."""
    return [group for _, group in sorted(model.grouped(messages, lambda item: int(
        item[1][2]["publish_time"].replace(tzinfo=dt.timezone.utc).timestamp()) // 6).items())]


@pytest.mark.parametrize("where", ["small", "odd"])
def test_new_table_equals_the_model(spark, where, request):
    folder = request.getfixturevalue(where)
    fields, expected = {}, {}
    for group in windows(model.decoded(folder).items()):
        good = {i: doc for i, (status, doc, _) in group if status == "ok"}
        grow(fields, list(good.values()))
        expected |= {i: ("quarantine", status) for i, (status, _, _) in group if status != "ok"}
        expected |= {i: ("table", "loaded") if fits(doc, fields) else ("quarantine", "conflict") for i, doc in good.items()}
    rows = growing_queries.load_new_table(spark, folder).collect()
    assert len(rows) == len(expected)
    assert {row["message_id"]: tuple(row)[1:] for row in rows} == expected


def test_windows_that_add_fields_equal_the_model(spark, odd):
    reasons, fields, steps, report = model.reasons(odd), declared_fields(odd), [], {}
    rejects = [item for item in model.decoded(odd).items() if reasons[item[0]] in ("unknown_field", "type_mismatch")]
    for group in windows(rejects):
        before = len(fields)
        grow(fields, [doc for _, (_, doc, _) in group])
        if len(fields) > before:
            steps.append((len(fields) - before, len(fields)))
        loaded = sum(fits(doc, fields) for _, (_, doc, _) in group)
        at = int(group[0][1][2]["publish_time"].replace(tzinfo=dt.timezone.utc).timestamp()) // 6 * 6
        report[at] = (len(group), loaded, len(group) - loaded, len(fields) - before)
    found = sorted(tuple(row) for row in R.schema_evolution_sequence(spark, odd).collect())
    assert [row[1:] for row in found] == steps
    rows = R.load_report(spark, odd).selectExpr("unix_timestamp(window_start)", "received", "loaded", "quarantined", "added_fields")
    assert {row[0]: tuple(row)[1:] for row in rows.collect()} == report


def test_overlapping_exports_store_each_entry_once(spark, odd):
    reasons, decoded = model.reasons(odd), model.decoded(odd)
    first: dict = {}
    for i, (_, doc, row) in sorted(decoded.items(), key=lambda item: (item[1][2]["publish_time"], item[0])):
        if reasons[i] == "accepted" and doc.get("insertId") is not None:
            first.setdefault(doc["insertId"], i)
    expected = {}
    for i, (_, doc, _) in decoded.items():
        stored = first.get(doc.get("insertId"), i) if reasons[i] == "accepted" else None
        expected[i] = (("quarantine", reasons[i], None) if reasons[i] != "accepted" else
                       ("table", "accepted", i) if stored == i else ("none", "duplicate", stored))
    rows = growing_queries.load_overlapping_exports(spark, odd).collect()
    assert len(rows) == len(expected)
    assert {row["message_id"]: tuple(row)[1:] for row in rows} == expected


def _messages(spark, bodies: dict[int, dict]):
    # Made-up audit entries for the test.
    return spark.createDataFrame([(i, dt.datetime(2026, 3, 2), None, None, bytearray(json.dumps(body).encode()))
                                  for i, body in bodies.items()], ENVELOPE)


def test_writers_share_one_schema_and_one_list_of_messages(spark, scratch):
    declared = TableSchema.from_rows([(1, ["insertId"], "STRING", "NULLABLE")])
    table, quarantine, report = (f"{scratch}/{name}" for name in ("table", "quarantine", "report"))
    # Each id twice: an input of redelivered messages must not hide another.
    copies = lambda bodies: _messages(spark, bodies).union(_messages(spark, bodies))
    jobs.ingest_backfill(copies({10: {}, 11: {}}), declared, table, quarantine)
    jobs.ingest_backfill(copies({20: {}, 21: {}}), declared, table, quarantine)
    jobs.ingest_backfill(copies({20: {}, 21: {}, 22: {}, 10: {}}), declared, table, quarantine)
    # A windowed load adds "extra" as INTEGER; a batch recovery must keep that.
    growing.load_in_windows(_messages(spark, {30: {"extra": 1}, 22: {}}), declared, table, quarantine, report)
    jobs.ingest_backfill(_messages(spark, {40: {"extra": "text"}, 41: {"extra": 5}}), declared, table, quarantine)
    jobs.recover_quarantine(spark, table, quarantine, declared, report + "_batch")
    schema = stored_schema(spark, jobs.schema_folder(table), declared)
    rows = jobs.read_table(spark, table, schema).collect()
    assert sorted((row[jobs.ID], row["extra"]) for row in rows) == [
        (10, None), (11, None), (20, None), (21, None), (22, None), (30, 1), (41, 5)]
    assert [row["message_id"] for row in jobs.read_quarantine(spark, quarantine).collect()] == [40]


def test_interrupted_run_is_replaced(spark, scratch):
    declared = TableSchema.from_rows([(1, ["insertId"], "STRING", "NULLABLE")])
    table, quarantine = f"{scratch}/table", f"{scratch}/quarantine"
    jobs.ingest_backfill(_messages(spark, {1: {}}), declared, table, quarantine)
    # What a run leaves that stops before it is recorded.
    spark.read.parquet(f"{table}/batch_id=0").write.parquet(f"{table}/batch_id=1")
    spark.createDataFrame([(1,)], "message_id long").write.parquet(f"{jobs.released_folder(quarantine)}/batch_id=1")
    jobs.ingest_backfill(_messages(spark, {2: {}, 3: {"more": 1}}), declared, table, quarantine)
    assert sorted(row[0] for row in spark.read.parquet(table).select(jobs.ID).collect()) == [1, 2]
    assert [row[0] for row in jobs.read_quarantine(spark, quarantine).select("message_id").collect()] == [3]
