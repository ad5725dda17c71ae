"""Laws and model checks for the remaining outputs."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

import model
from auditflow.plans import conform_queries as C
from auditflow.plans import recover_queries as R


def test_declared_field_coverage(spark, small):
    reasons = model.reasons(small)
    recs = [rec for mid, (st, rec, _r) in model.decoded(small).items() if reasons[mid] == "accepted"]

    def filled(rec, parts):
        if not parts:
            return rec is not None
        if isinstance(rec, list):
            return any(filled(e, parts) for e in rec)
        if not isinstance(rec, dict):
            return False
        return filled(rec.get(parts[0]), parts[1:])

    rows = {r.path: (r.filled, r.share) for r in C.declared_field_coverage(spark, small).collect()}
    for path, (n, share) in rows.items():
        want = sum(1 for rec in recs if filled(rec, path.split(".")))
        assert n == want, path
        assert abs(share - want / len(recs)) < 1e-12


def test_authorizations(spark, small):
    reasons = model.reasons(small)
    want = set()
    for mid, (st, rec, _r) in model.decoded(small).items():
        if reasons[mid] != "accepted":
            continue
        auth = (rec.get("protoPayload") or {}).get("authorizationInfo") or []
        for i, e in enumerate(auth):
            e = e or {}
            g = e.get("granted")
            want.add((mid, i, e.get("permission"), e.get("resource"),
                      {"true": True, "false": False}.get(g, g) if g is not None else None))
    got = {tuple(r) for r in C.conformed_authorizations(spark, small).collect()}
    assert got == want


def test_window_reports(spark, small):
    report = R.load_report(spark, small).collect()
    assert all(r.received == r.loaded + r.quarantined for r in report)
    seq = sorted(R.schema_evolution_sequence(spark, small).collect())
    after = [r.fields_after for r in seq]
    assert after == sorted(after) and len(set(after)) == len(after)
    assert sum(r.added_fields for r in report) == sum(r.added for r in seq)


def test_evolved_fields_keep_declared_order(spark, small):
    rows = sorted(R.evolved_schema_fields(spark, small).collect())
    declared = sorted((r["field_order"], r["path"], r["field_type"], r["mode"])
                      for r in model.load(small, "schema_fields")
                      if r["destination"] == "audit_logs.entries")
    assert [tuple(r) for r in rows[:len(declared)]] == declared
    added = [r.path for r in rows[len(declared):]]
    assert added == sorted(added, key=lambda p: p.encode("utf-8"))
    assert [r.field_order for r in rows] == list(range(1, len(rows) + 1))


def test_failed_insert_schema(spark, odd):
    docs = defaultdict(list)
    for r in model.load(odd, "failed_inserts"):
        st, rec = model.decode(r["row_json"])
        if st == "ok":
            docs[r["destination"]].append(rec)
    want = {(d, ".".join(model.quote(p) for p in parts), t, m, n)
            for d, recs in docs.items() for parts, (t, m, n) in model.infer(recs).items()}
    got = {tuple(r) for r in R.failed_insert_schema(spark, odd).collect()}
    assert got == want


def test_replay_marks_repeats(spark, odd):
    first = {}
    for r in model.load(odd, "failed_inserts"):
        key = (r["destination"], r["row_json"])
        first[key] = min(first.get(key, r["failure_id"]), r["failure_id"])
    dups = {r["failure_id"] for r in model.load(odd, "failed_inserts")
            if first[(r["destination"], r["row_json"])] != r["failure_id"]}
    out = R.replay_failed_inserts(spark, odd)
    assert {r.failure_id for r in out.filter(F.col("outcome") == "duplicate").collect()} == dups
    assert out.count() == len(model.load(odd, "failed_inserts"))
