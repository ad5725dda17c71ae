"""Walks, schema inference, evolution and recovery, against the plain-Python
model and hand-written records."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

import model
from auditflow.operators.decode import decode_bodies
from auditflow.operators.infer import infer_paths
from auditflow.operators.walk import leaf_nodes, shape_nodes
from auditflow.plans import recover_queries as R
from auditflow.plans.recover import RECOVERED, recover_batch, shape_summary
from auditflow.operators.conform import classify
from auditflow.sources.schemas import TableSchema


def _docs(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "message_id long, data string")
    return decode_bodies(df, text=True)


def _infer(spark, bodies, existing=frozenset()):
    docs = _docs(spark, bodies)
    return infer_paths(shape_summary(docs, "message_id"), existing)


def test_walk_reaches_every_value(spark):
    # Made-up records: keys like type names, lists that mix kinds above deeper
    # values, and one nested 500 deep.
    bodies = ['{"a": 1}', '{"a": {"b": [{"c": 1}]}}', '{"a`<b": {}, "VARIANT": 2}', "{}",
              '{"a": [1, "x", {"b": [[{"c": null}], {"d": {"e": true}}]}]}', '{"a":' * 500 + "1" + "}" * 500]
    rows = shape_nodes(_docs(spark, bodies), ["message_id"]).collect()
    found = {r.message_id: {(tuple(n.parts), n.alevel, n.kind) for n in r.nodes} for r in rows}
    assert found == {i: model.shape(json.loads(body)) for i, body in enumerate(bodies)}


def test_leaf_walk_matches_model(spark):
    # Made-up records covering keys that need quoting, lists and empty containers.
    bodies = ['{"a": {"b": [1, "x", null, {}, []], "c.d": true}, "e": {}, "f`g": "h"}',
              '{"x": [[1, 2], {"y": false}], "z": null}']
    docs = _docs(spark, bodies)
    got = {(r.message_id, r.l.path, r.l.value_json)
           for r in leaf_nodes(docs, ["message_id"]).select("message_id", F.explode("leaves").alias("l"))
           .collect()}
    want = {(i, p, v) for i, b in enumerate(bodies) for p, v in model.leaves(json.loads(b)).items()}
    assert got == want


@pytest.mark.parametrize("bodies,parts,expected", [
    (['{"a": 1}', '{"a": 2.5}'], ("a",), ("FLOAT", "NULLABLE")),
    (['{"a": "1"}'], ("a",), ("STRING", "NULLABLE")),
    (['{"a": null}'], ("a",), ("STRING", "NULLABLE")),
    (['{"a": []}'], ("a",), ("STRING", "REPEATED")),
    (['{"a": {}}'], ("a",), ("RECORD", "NULLABLE")),
    (['{"a": {}}'], ("a", "__unknown__"), ("STRING", "NULLABLE")),
    (['{"a": 1}', '{"a": {"x": 1}}'], ("a",), ("CONFLICT", None)),
    (['{"a": [1, 2]}', '{"a": null}'], ("a",), ("INTEGER", "REPEATED")),
    (['{"a": [{"b": true}]}'], ("a", "b"), ("BOOLEAN", "NULLABLE")),
    (['{"a": [[1]]}'], ("a",), ("CONFLICT", None)),
    (['{"a": 1, "A": 2}', '{"a": 3}'], ("A",), ("CONFLICT", None)),
    (['{"a": 1, "A": 2}', '{"a": 3}'], ("a",), ("INTEGER", "NULLABLE")),
])
def test_inference_rules(spark, bodies, parts, expected):
    inferred = _infer(spark, bodies)
    assert (inferred[parts].field_type, inferred[parts].mode) == expected


def test_declared_spelling_wins_case_clash(spark):
    inferred = _infer(spark, ['{"Severity": "x", "severity": "y"}', '{"Severity": "z"}'],
                      existing={("severity",)})
    assert inferred[("Severity",)].field_type == "CONFLICT"
    assert inferred[("severity",)].field_type == "STRING"


def test_inference_on_rejects_matches_model(spark, odd):
    got = {(r.path, r.field_type, r.mode, r.messages) for r in R.infer_schema(spark, odd).collect()}
    tree = model.declared_tree(odd, "audit_logs.entries")
    declared = set()

    def visit(node, prefix):
        for name, child in node["children"].items():
            declared.add(prefix + (name,))
            visit(child, prefix + (name,))

    visit(tree, ())
    reasons = model.reasons(odd)
    docs = [rec for mid, (st, rec, _r) in model.decoded(odd).items()
            if reasons[mid] in ("unknown_field", "type_mismatch")]
    want = {(".".join(model.quote(p) for p in parts), t, m, n)
            for parts, (t, m, n) in model.infer(docs, declared).items()}
    assert got == want


def test_recovery_outcomes(spark):
    declared = TableSchema.from_rows([(1, ["a"], "INTEGER", "NULLABLE")])
    # Made-up rejects: new fields that fit, a clashing new field, a wrong type.
    bodies = ['{"a": 1, "b": "x"}', '{"a": 2, "c": 1}', '{"a": 3, "c": "y"}', '{"a": "bad"}',
              '{"a": 4, "d": {"e": [1, 2]}}']
    checked = classify(_docs(spark, bodies), declared)
    rec = recover_batch(checked, declared)
    got = {r.message_id: (r.outcome, r.final_reason) for r in rec.outcomes.collect()}
    assert got == {0: (RECOVERED, None), 1: ("still_quarantined", "conflict"),
                   2: ("still_quarantined", "conflict"), 3: ("still_quarantined", "type_mismatch"),
                   4: (RECOVERED, None)}
    rows = {r.message_id: r.row for r in rec.outcomes.filter(F.col("outcome") == RECOVERED).collect()}
    assert rows[0].b == "x" and rows[4].d.e == [1, 2]


def test_append_evolving_reads_old_rows_with_nulls(spark, small):
    out = R.append_evolving(spark, small).collect()
    assert {r.origin for r in out} <= {"ingested", "recovered"}
    assert all(r.new_fields_filled == 0 for r in out if r.origin == "ingested")
    assert len({r.message_id for r in out}) == len(out)


def test_enriched_records_match_model(spark, small):
    got = {(r.message_id, r.path, r.value_json) for r in R.enriched_records(spark, small).collect()}
    want = set()
    decoded = model.decoded(small)
    for mid, (_pid, status, proj, labels) in model.lookups(small).items():
        if status != "found":
            continue
        rec = decoded[mid][1]
        merged = dict(labels)
        merged.update(proj["labels"])
        merged.update(model.STATIC)
        rec["resource"]["labels"] = merged
        want |= {(mid, p, v) for p, v in model.leaves(rec).items()}
    assert got == want


def test_quarantine_backlog_excludes_recovered(spark, small):
    backlog = sum(r.messages for r in R.quarantine_backlog(spark, small).collect())
    reasons = model.reasons(small)
    held = sum(1 for r in reasons.values() if r != "accepted")
    recovered = R.recover_quarantine_batch(spark, small).filter(F.col("outcome") == "recovered").count()
    assert backlog == held - recovered
