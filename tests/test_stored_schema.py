"""Recoveries extend the stored schema of a table and never change it."""

from __future__ import annotations

import datetime as dt
import json

from auditflow.plans import jobs, tables
from auditflow.sources.messages import ENVELOPE
from auditflow.sources.schemas import TableSchema
from auditflow.sources.sinks import stored_schema


def test_later_recovery_keeps_the_types_of_earlier_ones(spark, scratch):
    declared = TableSchema.from_rows([(1, ["insertId"], "STRING", "NULLABLE")])
    table, quarantine = f"{scratch}/table", f"{scratch}/quarantine"

    def arrive(bodies: dict[int, dict]) -> None:
        # Made-up audit entries for the test.
        rows = [(i, dt.datetime(2026, 3, 2), None, None, bytearray(json.dumps(body).encode()))
                for i, body in bodies.items()]
        jobs.ingest_backfill(spark.createDataFrame(rows, ENVELOPE), declared, table, quarantine)

    def recover() -> tuple[dict, set, dict]:
        jobs.recover_quarantine(spark, table, quarantine, declared, f"{scratch}/report")
        schema = stored_schema(spark, jobs.schema_folder(table), declared)
        return ({f.path: f.field_type for f in schema.flat()},
                {row["message_id"] for row in jobs.read_quarantine(spark, quarantine).collect()},
                {row[jobs.ID]: row["extra"] for row in jobs.read_table(spark, table, schema).collect()})

    arrive({1: {"insertId": "a"}, 2: {"insertId": "b", "extra": 1}})
    assert recover() == ({"insertId": "STRING", "extra": "INTEGER"}, set(), {1: None, 2: 1})
    arrive({3: {"insertId": "c", "extra": "text"}, 4: {"insertId": "d", "extra": 4},
            5: {"insertId": "e", "extra": 5, "more": True}})
    later = ({"insertId": "STRING", "extra": "INTEGER", "more": "BOOLEAN"}, {3}, {1: None, 2: 1, 4: 4, 5: 5})
    assert recover() == later
    assert recover() == later


def test_enriched_records_reach_log_table_and_quarantine(spark, small, scratch):
    folders = [f"{scratch}/{name}" for name in ("log", "table", "quarantine")]
    messages = tables.messages(spark, small)
    for _ in range(2):  # a repeated run adds nothing
        jobs.enrich_and_load(messages, tables.listing(spark, small), tables.entries_schema(spark, small), *folders)
        logged = spark.read.text(folders[0]).count()
        loaded, held = (spark.read.parquet(folder) for folder in folders[1:])
        assert loaded.select(jobs.ID).distinct().count() == loaded.count() > 0
        assert loaded.count() + held.count() == messages.select("message_id").distinct().count()
        assert loaded.count() < logged < loaded.count() + held.count()
        assert held.where("reason is null or data is null").count() == 0


def test_replayed_rows_reach_their_destinations(spark, scratch):
    declared = {name: TableSchema.from_rows([(1, ["insertId"], "STRING", "NULLABLE")]) for name in ("a.one", "a.two")}
    # Made-up refused rows for the test.
    rows = [(1, "a.one", '{"insertId": "x"}'), (2, "a.one", '{"insertId": "y", "extra": 5}'), (3, "a.two", '{"more": true}'),
            (4, "a.two", '{"insertId": {}}'), (5, "a.two", "{"), (6, "b", "{}")]
    refused = spark.createDataFrame(rows, "failure_id long, destination string, row_json string")
    for _ in range(2):  # a repeated run adds nothing
        jobs.replay_refused(refused, declared, scratch)
        found = {}
        for name, schema in declared.items():
            folder = jobs.destination_folder(scratch, name)
            table = jobs.read_table(spark, folder, stored_schema(spark, jobs.schema_folder(folder), schema))
            found |= {row[jobs.ID]: (name, row.asDict().get("extra"), row.asDict().get("more")) for row in table.collect()}
        assert found == {1: ("a.one", None, None), 2: ("a.one", 5, None), 3: ("a.two", None, True)}
        held = spark.read.parquet(f"{scratch}/quarantine").collect()
        assert {(row["failure_id"], row["row_json"]) for row in held} == {(i, text) for i, _, text in rows[3:]}
        assert len(held) == 3 and all(row["reason"] for row in held)
