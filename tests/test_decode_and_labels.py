"""Decode, lookup and label queries against the plain-Python model, on the
small tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import model
from auditflow.plans import message_queries as M
from auditflow.operators.decode import decode_bodies


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_decode_status_matches_python_json(spark, folder):
    got = {r.message_id: r.status for r in M.decode_messages_status(spark, folder).collect()}
    want = {mid: st for mid, (st, _v, _r) in model.decoded(folder).items()}
    assert got == want


def test_decode_edge_cases(spark):
    # Made-up bodies covering each decode outcome.
    bodies = [
        (1, b'{"a":1}', "ok"), (2, b"\x7b\xff\x7d", "invalid_utf8"), (3, b"", "malformed_json"),
        (4, b"   ", "malformed_json"), (5, b"{'a':1}", "malformed_json"),
        (6, b'{"a":1} junk', "malformed_json"), (7, b'{"a":1}] junk', "malformed_json"),
        (8, b'{"a":1}}x', "malformed_json"), (9, b"NaN", "malformed_json"), (10, b"[1]", "not_an_object"),
        (11, b"3", "not_an_object"), (12, b"null", "not_an_object"), (13, b'"s"', "not_an_object"),
        (14, b"true", "not_an_object"), (15, b' {"a":{"b":[1,2]}} \n', "ok"), (16, b'{"a":1},{"b":2}', "malformed_json"),
        (17, b'{"a":"}]"}', "ok"),
    ]
    df = spark.createDataFrame([(i, bytearray(b)) for i, b, _ in bodies], "message_id long, data binary")
    got = {r.message_id: r.status for r in decode_bodies(df).collect()}
    assert got == {i: s for i, _, s in bodies}


def test_repeated_key_keeps_last_value(spark):
    df = spark.createDataFrame([(1, bytearray(b'{"a":1,"a":2}'))], "message_id long, data binary")
    row = decode_bodies(df).select(F.variant_get("payload", "$.a", "int").alias("a")).first()
    assert row.a == 2


def test_status_counts_sum_to_distinct_messages(spark, folder):
    total = M.decode_status_counts(spark, folder).agg(F.sum("messages")).first()[0]
    assert total == len(model.distinct_messages(folder))


def test_dedupe_entries_keeps_earliest(spark, folder):
    got = {r.message_id for r in M.dedupe_entries(spark, folder).collect()}
    best = {}
    loose = set()
    for mid, (st, rec, row) in model.decoded(folder).items():
        if st != "ok":
            continue
        iid = rec.get("insertId")
        if not isinstance(iid, str):
            loose.add(mid)
            continue
        key = (row["publish_time"], mid)
        if iid not in best or key < best[iid]:
            best[iid] = key
    assert got == loose | {mid for _t, mid in best.values()}


def test_fail_mode_stops_on_bad_body(spark):
    from pyspark.errors import PySparkException

    df = spark.createDataFrame([(1, bytearray(b'{"a":1}')), (2, bytearray(b"[1]"))],
                               "message_id long, data binary")
    assert decode_bodies(df.filter("message_id = 1"), on_error="fail").count() == 1
    with pytest.raises(PySparkException):
        decode_bodies(df, on_error="fail").collect()


def test_enrich_fail_mode_stops_on_unknown_project(spark):
    import datetime as dt
    import json

    from pyspark.errors import PySparkException
    from auditflow.plans import jobs
    from auditflow.sources.messages import ENVELOPE
    from auditflow.sources.projects import LISTING

    # Made-up messages: one for a listed project, one for a project nobody listed.
    def msg(mid, project):
        body = {"resource": {"labels": {"project_id": project}}}
        return (mid, dt.datetime(2026, 3, 2), None, None, bytearray(json.dumps(body).encode()))

    listing = spark.createDataFrame(
        [("p1", 1, 1, dt.datetime(2026, 3, 1), "ACTIVE", None, {"team": "a"})], LISTING)
    good = spark.createDataFrame([msg(1, "p1")], ENVELOPE)
    assert jobs.enrich(good, listing, on_error="fail").count() == 1
    bad = spark.createDataFrame([msg(1, "p1"), msg(2, "nobody")], ENVELOPE)
    with pytest.raises(PySparkException, match="project lookup refused"):
        jobs.enrich(bad, listing, on_error="fail").collect()
