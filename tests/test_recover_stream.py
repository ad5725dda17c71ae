"""Streaming recovery over two micro-batches: the second batch is seeded
with the schema the first one left."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from auditflow.plans import jobs
from auditflow.sources.messages import ENVELOPE, read_message_stream
from auditflow.sources.schemas import TableSchema
from auditflow.streaming import jobs as streams


def _msg(mid: int, second: int, body: dict):
    # Made-up audit entries for the test.
    return (mid, dt.datetime(2026, 3, 2, 0, 0, second), None, None,
            bytearray(json.dumps(body).encode()))


def test_two_batches_evolve_in_order(spark, scratch):
    declared = TableSchema.from_rows([(1, ["insertId"], "STRING", "NULLABLE")])
    src = f"{scratch}/in"
    first = [_msg(1, 0, {"insertId": "a"}), _msg(2, 1, {"insertId": "b", "extra": 1}),
             _msg(3, 8, {"insertId": "c", "extra": "x", "other": True})]
    second = [_msg(4, 30, {"insertId": "d", "extra": 7}), _msg(5, 31, {"insertId": 5, "more": [1]}),
              _msg(6, 32, {"insertId": {"bad": 1}})]
    outputs = dict(table_folder=f"{scratch}/table", quarantine_folder=f"{scratch}/quarantine",
                   report_folder=f"{scratch}/report",
                   checkpoint=f"{scratch}/checkpoint")
    for rows in (first, second):
        spark.createDataFrame(rows, ENVELOPE).write.mode("append").parquet(src)
        streams.start_recover(read_message_stream(spark, src), declared, **outputs).awaitTermination()

    table = {r[jobs.ID]: r[jobs.ORIGIN] for r in spark.read.parquet(outputs["table_folder"]).collect()}
    held = {r.message_id: r.reason for r in spark.read.parquet(outputs["quarantine_folder"]).collect()}
    # The window of message 2 (0-6 s) adds "extra" as INTEGER; message 3 (6-12 s)
    # clashes with it and stays held. Batch 2 keeps INTEGER and adds "more".
    assert table == {1: "ingested", 2: "recovered", 4: "recovered", 5: "recovered"}
    assert held == {3: "conflict", 6: "type_mismatch"}
    schema = spark.read.parquet(jobs.schema_folder(outputs["table_folder"]))
    last = schema.filter(F.col("batch_id") == schema.agg(F.max("batch_id")).first()[0])
    fields = {tuple(r.parts): (r.field_type, r.mode) for r in last.collect()}
    assert fields[("extra",)] == ("INTEGER", "NULLABLE")
    assert fields[("more",)] == ("INTEGER", "REPEATED")
    assert ("other",) in fields
