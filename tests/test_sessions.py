"""Caller sessions against a plain model, whatever order calls arrive in."""

from __future__ import annotations

import datetime as dt

import model
import pytest

from auditflow.plans import tables
from auditflow.plans.stream_queries import caller_sessions_stream
from auditflow.sources.messages import read_message_stream
from auditflow.streaming import sessions

GAP = dt.timedelta(minutes=30)
COLUMNS = ("principal_email", "session_start", "session_end", "calls", "projects")


def expected_sessions(calls: list) -> set:
    """``calls``: (message id, caller, time, insertId, project)."""
    out = set()
    for caller, own in model.grouped(calls, lambda call: call[1]).items():
        groups: list[list] = []
        for call in sorted(own, key=lambda call: call[2]):
            if not groups or call[2] - groups[-1][-1][2] > GAP:
                groups.append([])
            groups[-1].append(call)
        out |= {(caller, group[0][2], group[-1][2], len({call[3] or call[0] for call in group}),
                 len({call[4] for call in group} - {None})) for group in groups}
    return out


def stored_calls(folder: str) -> list:
    out = []
    for i, (status, record, _) in model.decoded(folder).items():
        if status != "ok":
            continue
        payload = record.get("protoPayload")
        caller = payload.get("authenticationInfo") if isinstance(payload, dict) else None
        caller = caller.get("principalEmail") if isinstance(caller, dict) else None
        at, key = model.parse_rfc3339(record.get("timestamp")), record.get("insertId")
        if isinstance(caller, str) and at is not None:
            out.append((i, caller, at.astimezone(dt.timezone.utc).replace(tzinfo=None), key if isinstance(key, str) else None,
                        model.project_id_of(record)))
    return out


def found_sessions(rows) -> set:
    micros = rows.selectExpr(*(f"unix_micros({name}) {name}" if name.startswith("session") else name for name in COLUMNS)).collect()
    moment = lambda value: dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=value)
    found = [(row[0], moment(row[1]), moment(row[2]), row[3], row[4]) for row in micros]
    assert len(found) == len(set(found))
    return set(found)


def test_stream_equals_the_model(spark, odd):
    assert found_sessions(caller_sessions_stream(spark, odd)) == expected_sessions(stored_calls(odd))


def test_order_of_arrival_and_restarts_do_not_matter(spark, odd, scratch):
    messages = tables.messages(spark, odd)
    for part in range(3):  # neighbours in time arrive in different files
        messages.where(f"pmod(hash(message_id), 3) = {part}").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        sessions.start_caller_sessions(read_message_stream(spark, f"{scratch}/in", max_files_per_trigger=1),
                                       f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    assert found_sessions(sessions.read_sessions(spark, f"{scratch}/out")) == expected_sessions(stored_calls(odd))


@pytest.fixture()
def add(spark, scratch):
    def add_calls(batch: int, *calls: tuple) -> set:
        rows = [(i, "ann", dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=at), key, "p") for i, at, key in calls]
        sessions.add_calls(spark.createDataFrame(
            rows, "message_id long, principal_email string, at timestamp, insert_id string, project_id string"), scratch, batch)
        return {(row[1].hour * 60 + row[1].minute + row[1].day * 1440 - 1440, int((row[2] - row[1]).total_seconds() / 60), row[3])
                for row in found_sessions(sessions.read_sessions(spark, scratch))}

    return add_calls


def test_late_calls_extend_and_join_sessions(add):
    assert add(0, (1, 100, "a"), (2, 130, None), (3, 190, "b")) == {(100, 30, 2), (190, 0, 1)}
    assert add(1, (4, 160, "a")) == {(100, 90, 3)}  # joins both; its insertId counts once
    assert add(1, (4, 160, "a")) == {(100, 90, 3)}  # run again after a failure
    assert add(2, (5, 80, "c")) == {(80, 110, 4)}  # begins earlier
    assert add(3) == {(80, 110, 4)}
    assert add(4, (6, 1435, None), (7, 1445, None)) == {(80, 110, 4), (1435, 10, 2)}  # over midnight
    assert add(5, (8, 80, "c")) == {(80, 110, 4), (1435, 10, 2)}
