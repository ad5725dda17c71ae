"""Conformance to the declared schema against the plain-Python model."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import model
from auditflow.operators.conform import classify, typed_row
from auditflow.operators.decode import decode_bodies
from auditflow.plans import conform_queries as C
from auditflow.sources.schemas import TableSchema


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _model_findings(folder):
    tree = model.declared_tree(folder, "audit_logs.entries")
    out = {}
    for mid, (st, rec, row) in model.decoded(folder).items():
        if st == "ok":
            out[mid] = (*model.check(rec, tree), row)
    return out


def test_rejected_rows(spark, folder):
    got = {r.message_id: r.reason for r in C.rejected_rows(spark, folder).collect()}
    assert got == model.reasons(folder)


def test_unknown_field_paths(spark, folder):
    want_n, want_mm = Counter(), Counter()
    for unknown, mismatch, _row in _model_findings(folder).values():
        for p in unknown:
            want_n[p] += 1
            want_mm[p] += bool(mismatch)
    got = {r.path: (r.messages, r.mismatched) for r in C.unknown_field_paths(spark, folder).collect()}
    assert got == {p: (want_n[p], want_mm[p]) for p in want_n}


def test_type_mismatch_paths(spark, folder):
    want = Counter()
    for _unknown, mismatch, _row in _model_findings(folder).values():
        # A whole number is a number, and a message counts once per kind.
        for pair in {(path, "number" if kind == "integer" else kind) for path, kind in mismatch}:
            want[pair] += 1
    got = {(r.path, r.found_kind): r.messages for r in C.type_mismatch_paths(spark, folder).collect()}
    assert got == dict(want)


def _schema():
    rows = [(1, ["name"], "STRING", "NULLABLE"), (2, ["flag"], "BOOLEAN", "NULLABLE"),
            (3, ["items"], "RECORD", "REPEATED"), (4, ["items", "ok"], "BOOLEAN", "NULLABLE"),
            (5, ["items", "attrs"], "RECORD", "NULLABLE"),
            (6, ["items", "attrs", "__unknown__"], "STRING", "NULLABLE")]
    return TableSchema.from_rows(rows)


@pytest.mark.parametrize("body,reason", [
    ('{}', "accepted"),
    ('{"name": 5, "flag": "true"}', "accepted"),
    ('{"name": true, "flag": false, "items": []}', "accepted"),
    ('{"items": [{"ok": "false", "attrs": {}}, null]}', "accepted"),
    ('{"items": [{"ok": true}, {"ok": true, "x": 1}]}', "unknown_field"),
    ('{"items": [{"attrs": {"k": 1}}]}', "unknown_field"),
    ('{"flag": "yes"}', "type_mismatch"),
    ('{"flag": 1, "extra": 2}', "type_mismatch"),
    ('{"name": {"a": 1}}', "type_mismatch"),
    ('{"items": {"ok": true}}', "type_mismatch"),
    ('{"items": [1]}', "type_mismatch"),
    ('{"Name": "x"}', "unknown_field"),
])
def test_rules_on_hand_written_records(spark, body, reason):
    df = spark.createDataFrame([(1, body)], "message_id long, data string")
    out = classify(decode_bodies(df, text=True), _schema())
    assert out.first().reason == reason


def test_typed_rows_convert_accepted_values(spark):
    df = spark.createDataFrame([(1, '{"name": 12, "flag": "true", "items": [{"ok": "false"}]}')],
                               "message_id long, data string")
    row = (decode_bodies(df, text=True)
           .select(typed_row(F.col("payload"), _schema()).alias("r")).first().r)
    assert row.name == "12" and row.flag is True and row["items"][0].ok is False


def test_reason_counts_sum_to_messages(spark, small):
    total = C.reject_reason_counts(spark, small).agg(F.sum("messages")).first()[0]
    assert total == len(model.distinct_messages(small))


def test_reconciliation_law(spark, odd):
    rows = C.ingest_reconciliation(spark, odd).collect()
    assert all(r.messages == r.accepted + r.quarantined for r in rows)
    assert sum(r.messages for r in rows) == len(model.distinct_messages(odd))
    assert sum(r.rows_read for r in rows) == len(model.load(odd, "pubsub_messages"))


def test_conform_failed_inserts(spark, folder):
    trees = {d: model.declared_tree(folder, d) for d in
             {r["destination"] for r in model.load(folder, "schema_fields")}}
    want = {}
    for r in model.load(folder, "failed_inserts"):
        st, rec = model.decode(r["row_json"])
        if r["destination"] not in trees:
            want[r["failure_id"]] = "no_schema" if st == "ok" else st
        elif st != "ok":
            want[r["failure_id"]] = st
        else:
            unknown, mismatch = model.check(rec, trees[r["destination"]])
            want[r["failure_id"]] = ("type_mismatch" if mismatch else
                                     "unknown_field" if unknown else "accepted")
    got = {r.failure_id: r.reason for r in C.conform_failed_inserts(spark, folder).collect()}
    assert got == want


def test_fast_path_only_accepts_what_the_full_check_accepts(spark, folder):
    from auditflow.operators.conform import findings_sql, surely_conforms
    from auditflow.plans import tables

    schema = tables.entries_schema(spark, folder)
    # Made-up records near the edges, besides the tables' own.
    extra = ['{"severity": "true"}', '{"protoPayload": {"authorizationInfo": [{"granted": "true"}]}}',
             '{"protoPayload": {"authorizationInfo": [null, {"granted": true}]}}',
             '{"protoPayload": {"authorizationInfo": [{"granted": true}, {"granted": "x"}]}}',
             '{"resource": {"labels": {}}}', '{"insertId": 12345678901234567890123}']
    own = spark.createDataFrame([(i, b) for i, b in enumerate(extra)], "message_id long, data string")
    msgs = decode_bodies(tables.messages(spark, folder)).select("message_id", "status", "payload")
    both = msgs.unionByName(decode_bodies(own, text=True).select("message_id", "status", "payload"))
    checked = (both.filter("status = 'ok'")
               .select(F.expr(surely_conforms("payload", schema)).alias("fast"),
                       F.expr(findings_sql("payload", schema)).alias("f")))
    wrong = checked.filter(F.col("fast") & ((F.size("f.unknown") > 0) | (F.size("f.mismatch") > 0)))
    assert wrong.count() == 0
    assert checked.filter("fast").count() > 0


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v) if isinstance(v, int) else repr(v)
    return v


def _at(rec, path):
    for key in path.split("."):
        if not isinstance(rec, dict):
            return None
        rec = rec.get(key)
    return rec


def test_conformed_rows_values(spark, folder):
    reasons = model.reasons(folder)
    want = {}
    for mid, (st, rec, _row) in model.decoded(folder).items():
        if reasons[mid] != "accepted":
            continue
        values = tuple(_as_text(_at(rec, path)) for _name, path in C.FLAT_COLUMNS)
        auth = _at(rec, "protoPayload.authorizationInfo")
        n_auth = len(auth) if isinstance(auth, list) else None
        granted = (sum(1 for e in auth if isinstance(e, dict) and e.get("granted") in (True, "true"))
                   if isinstance(auth, list) else None)
        want[mid] = values + (n_auth, granted)
    got = {r.message_id: tuple(r)[1:] for r in C.conformed_rows(spark, folder).collect()}
    assert got == want
