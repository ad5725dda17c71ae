"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id reaches: columns ``id``, ``component``.

    ``links`` has the columns ``a`` and ``b``. In each round every id moves to
    the neighbour whose hash is smallest, and links between ids that meet
    disappear. Along a chain about every other id is left, so that long chains
    take few rounds. Ids without links are not in the result.
    """
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    ranked = lambda name: F.struct(F.xxhash64(name).alias("rank"), F.col(name).alias("id"))
    labels = None
    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    while not links.isEmpty():
        moves = materialize(links.select(both.alias("link")).select("link.*").groupBy("a").agg(
            F.min(ranked("b")).alias("near")).select(F.col("a").alias("id"), F.least("near", ranked("a"))["id"].alias("to")), "moves")
        if labels is None:
            labels = moves.withColumnRenamed("to", "component")
        else:
            labels = labels.join(moves.withColumnRenamed("id", "component"), "component", "left").select(
                "id", F.coalesce("to", "component").alias("component"))
        a, b = (moves.select(F.col("id").alias(side), F.col("to").alias(f"to_{side}")) for side in "ab")
        links = materialize(links.join(a, "a").join(b, "b").where("to_a <> to_b").select(
            F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    labels = materialize(labels, "components")
    smallest = labels.groupBy("component").agg(F.min("id").alias("least"))
    return materialize(labels.join(smallest, "component").select("id", F.col("least").alias("component")), "components")
