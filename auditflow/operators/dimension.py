"""The project dimension: latest version per project, version history, and
the size check that decides how it is joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditflow.functions.labels import empty_map

# A dimension larger than this is joined by shuffle instead of broadcast.
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024


def latest_projects(listing: DataFrame) -> DataFrame:
    """One row per ``project_id`` (exact, untrimmed): its highest version.

    Null labels become an empty map, so that after a lookup only a miss has
    null labels. Repeated rows are copies, so ``max_by`` needs no tie rule.
    The aggregate is partial per partition, so the shuffle carries at most
    one row per project and partition.
    """
    cols = ["project_number", "version", "updated_at", "lifecycle_state", "parent", "labels"]
    latest = (listing.groupBy("project_id")
              .agg(F.max_by(F.struct(*cols), F.col("version")).alias("row"))
              .select("project_id", "row.*"))
    return latest.withColumn("labels", F.coalesce("labels", empty_map("string")))


def project_versions(listing: DataFrame) -> DataFrame:
    """One row per project with its versions sorted by ``(updated_at, version)``.

    Carries only what an as-of lookup needs. A project's version history is
    short, so the per-project array stays small whatever the message volume.
    """
    versions = listing.select("project_id", "updated_at", "version").dropDuplicates(
        ["project_id", "version"])
    return (versions.groupBy("project_id")
            .agg(F.array_sort(F.collect_list(F.struct("updated_at", "version"))).alias("versions")))


def label_changes(listing: DataFrame) -> DataFrame:
    """Keys added, removed or changed between consecutive versions.

    Compares each version with the next lower version present. A key
    holding null differs from an absent key, and null differs from any
    string.
    """
    rows = (listing.select("project_id", "version", "updated_at",
                           F.coalesce("labels", empty_map("string")).alias("labels"))
            .dropDuplicates(["project_id", "version"]))
    w = Window.partitionBy("project_id").orderBy("version")
    paired = (rows.withColumn("prev", F.lag("labels").over(w))
              .filter(F.col("prev").isNotNull()))
    keys = F.array_union(F.map_keys("labels"), F.map_keys("prev"))
    exploded = paired.select("project_id", "version", "updated_at", "labels", "prev",
                             F.explode(keys).alias("label_key"))
    had = F.array_contains(F.map_keys("prev"), F.col("label_key"))
    has = F.array_contains(F.map_keys("labels"), F.col("label_key"))
    old = F.element_at("prev", F.col("label_key"))
    new = F.element_at("labels", F.col("label_key"))
    change = (F.when(had & ~has, "removed").when(~had & has, "added")
              .when(~old.eqNullSafe(new), "changed"))
    return (exploded.select("project_id", "version", "updated_at", "label_key",
                            change.alias("change"),
                            F.when(had, old).alias("old_value"),
                            F.when(has, new).alias("new_value"))
            .filter(F.col("change").isNotNull()))


def dimension_bytes(dim: DataFrame) -> int:
    """Bytes the dimension takes as JSON text: an upper bound on what a
    broadcast ships, measured with one aggregate over the (small) dimension."""
    size = dim.select(F.sum(F.octet_length(F.to_json(F.struct(*dim.columns)))).alias("b")).first()
    return int(size.b or 0)


def join_dimension(facts: DataFrame, dim: DataFrame, on: str, how: str = "left",
                   broadcast_limit: int | None = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Join ``facts`` to ``dim`` on ``on``.

    The dimension is broadcast only when its measured size is under
    ``broadcast_limit``; beyond it the join shuffles both sides and adaptive
    execution splits skewed partitions (one project can own a large share
    of all messages). ``broadcast_limit=None`` skips the measurement and
    leaves the choice to the planner.
    """
    if broadcast_limit is not None and dimension_bytes(dim) <= broadcast_limit:
        dim = F.broadcast(dim)
    return facts.join(dim, on=on, how=how)
