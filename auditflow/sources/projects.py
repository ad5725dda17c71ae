"""The project export: the label dimension of the enrichment job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTING = T.StructType([
    T.StructField("project_id", T.StringType()),
    T.StructField("project_number", T.LongType()),
    T.StructField("version", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("lifecycle_state", T.StringType()),
    T.StructField("parent", T.StringType()),
    T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
])


def read_project_listing(spark: SparkSession, path: str) -> DataFrame:
    """Every exported version of every project."""
    return spark.read.schema(LISTING).parquet(path)
