"""Walks reach the end of documents nested deeper than most."""

from __future__ import annotations

from pyspark.sql import functions as F

from auditflow.operators.walk import leaf_nodes, shape_nodes


def test_deep_documents_are_walked_to_the_end(spark):
    deep = '{"a":' * 12 + "1" + "}" * 12
    mixed = '{"m":[1,' + '{"b":' * 12 + "[]" + "}" * 12 + "]}"
    docs = spark.createDataFrame([(1, deep), (2, mixed)], "id int, body string").select("id", F.parse_json("body").alias("payload"))
    leaves = {row["id"]: {tuple(leaf) for leaf in row["leaves"]} for row in leaf_nodes(docs, ["id"]).collect()}
    assert leaves == {1: {(".".join("a" * 12), "1")}, 2: {("m[0]", "1"), ("m[1]." + ".".join("b" * 12), "[]")}}
    deepest = {row["id"]: max(len(node["parts"]) for node in row["nodes"]) for row in shape_nodes(docs, ["id"]).collect()}
    assert deepest == {1: 12, 2: 13}
