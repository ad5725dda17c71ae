"""The structure string tells what opening each document would."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from auditflow.operators.conform import findings, findings_sql
from auditflow.operators.decode import decode_bodies
from auditflow.operators.infer import infer_paths, node_stats
from auditflow.operators.structures import structure
from auditflow.operators.walk import shape_nodes
from auditflow.plans.recover import shape_summary
from auditflow.session import apply_job_conf
from auditflow.sources.schemas import TableSchema

SCHEMA = TableSchema.from_rows([
    (1, ["name"], "STRING", "NULLABLE"), (2, ["flag"], "BOOLEAN", "NULLABLE"), (3, ["size"], "INTEGER", "NULLABLE"),
    (4, ["items"], "RECORD", "REPEATED"), (5, ["items", "ok"], "BOOLEAN", "NULLABLE"),
    (6, ["items", "attrs"], "RECORD", "NULLABLE"), (7, ["items", "attrs", "__unknown__"], "STRING", "NULLABLE")])

# Made-up records: each rule of the check, and what list elements can hide.
BODIES = [
    '{"name": 5, "flag": "true", "size": 1}', '{"flag": "yes", "size": 1.5}', '{"name": {"a": 1}, "a.b": [1], "a`b<": null}',
    '{"items": [{"ok": true}, {"Ok": true}]}', '{"items": [{"ok": 1, "attrs": {"k": {}}}, null, {"x": []}]}',
    '{"items": {"ok": true}, "size": null}', '{"items": [1]}', '{"items": [[{"ok": true}]]}', '{"list": [1, 2.5, null]}',
    '{"list": [1, "x", {"y": 1}], "name": []}', '{"Name": "x", "items": []}', "{}"]


@pytest.fixture()
def docs(spark):
    apply_job_conf(spark)
    return decode_bodies(spark.createDataFrame(enumerate(BODIES * 2), "message_id long, data string"), text=True)


def test_findings_equal_those_of_the_full_check(docs):
    full = F.expr(findings_sql("payload", SCHEMA))
    for row in docs.select("data", findings(F.col("payload"), SCHEMA).alias("got"), full.alias("want")).collect():
        assert set(row.got.unknown) == set(row.want.unknown), row.data
        assert set(row.got.mismatch) == set(row.want.mismatch), row.data


def test_inference_equals_that_of_walked_documents(docs):
    assert infer_paths(shape_summary(docs, "message_id")) == infer_paths(node_stats(shape_nodes(docs, ["message_id"])).collect())


def test_only_documents_with_hidden_kinds_are_opened(docs):
    opened = docs.where(structure("payload").isNull()).select("data").distinct().collect()
    assert {row.data for row in opened} == {BODIES[8], BODIES[9]}
