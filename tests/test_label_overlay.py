"""Label overlays compute each side once, however they are nested."""

from __future__ import annotations

from pyspark.sql import functions as F

from auditflow.functions.labels import overlay


def test_the_upper_map_is_computed_once(spark):
    rows = spark.range(1)
    base, top = (F.create_map(F.concat(F.lit(name), F.col("id").cast("string")), F.lit(name)) for name in ("low", "high"))
    out = rows.select(overlay(base, overlay(base, top)).alias("labels"))
    assert out.first()["labels"] == {"low0": "low", "high0": "high"}
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("concat(high") == 1
