"""Rows a destination table refused earlier, with the errors it reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from auditflow.sources.messages import spread_small

FAILED_INSERTS = T.StructType([
    T.StructField("failure_id", T.LongType()),
    T.StructField("destination", T.StringType()),
    T.StructField("failed_at", T.TimestampType()),
    T.StructField("row_json", T.StringType()),
    T.StructField("errors", T.ArrayType(T.StructType([
        T.StructField("reason", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("message", T.StringType()),
    ]))),
])


def read_failed_inserts(spark: SparkSession, path: str) -> DataFrame:
    """Earlier refusals, spread over the cores when the scan is small (see
    ``messages.spread_small``)."""
    return spread_small(spark.read.schema(FAILED_INSERTS).parquet(path))
