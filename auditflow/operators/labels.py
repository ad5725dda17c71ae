"""Label extraction, project lookup and the label merge of the enrichment job.

Precedence is record, then project, then the static labels: each later side
overwrites the earlier one key by key, exactly and case-sensitively, and a
null on the winning side still wins. The lookup key is read before the
merge, so a project label named ``project_id`` changes the output but not
the lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.functions import variants as V
from auditflow.functions.labels import (STATIC_LABELS, as_variant_values, literal_labels,
                                        or_empty, overlay)
from auditflow.operators.dimension import (DEFAULT_BROADCAST_LIMIT, join_dimension,
                                           latest_projects, project_versions)

FOUND = "found"
MISSING_KEY = "missing_key"
UNKNOWN_PROJECT = "unknown_project"
NOT_YET_LISTED = "not_yet_listed"


def record_labels_map(payload: Column) -> Column:
    """``resource.labels`` as ``map<string,variant>``; null unless an object."""
    return V.as_map(F.try_variant_get(payload, "$.resource.labels", "variant"))


def lookup_key(payload: Column) -> Column:
    """``resource.labels.project_id`` when ``resource`` and its ``labels``
    are objects and the value is a JSON string, kept exactly."""
    return V.string_value(F.try_variant_get(payload, "$.resource.labels.project_id", "variant"))


def extract_labels(decoded: DataFrame) -> DataFrame:
    """Add ``project_id``, ``key_status`` and ``record_labels`` (the map)."""
    return (decoded.withColumn("record_labels", record_labels_map(F.col("payload")))
            .withColumn("project_id", lookup_key(F.col("payload")))
            .withColumn("key_status", F.when(F.col("project_id").isNull(), MISSING_KEY)
                        .otherwise("ok")))


def lookup_projects(records: DataFrame, listing: DataFrame,
                    broadcast_limit: int | None = DEFAULT_BROADCAST_LIMIT,
                    dimension: DataFrame | None = None) -> DataFrame:
    """Look each record's ``project_id`` up in the latest project dimension.

    Adds ``lookup_status`` (found, missing_key, unknown_project),
    ``project_version`` and ``project_labels`` (null unless found). Pass a
    prepared ``dimension`` (see ``latest_projects``) to reuse a snapshot.
    """
    dim = dimension if dimension is not None else latest_projects(listing)
    dim = dim.select("project_id", F.col("version").alias("project_version"),
                     F.col("labels").alias("project_labels"), F.lit(True).alias("_listed"))
    joined = join_dimension(records, dim, on="project_id", how="left",
                            broadcast_limit=broadcast_limit)
    status = (F.when(F.col("project_id").isNull(), MISSING_KEY)
              .when(F.col("_listed").isNull(), UNKNOWN_PROJECT)
              .otherwise(FOUND))
    return joined.withColumn("lookup_status", status).drop("_listed")


def lookup_projects_asof(records: DataFrame, listing: DataFrame, at: str = "publish_time",
                         broadcast_limit: int | None = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Look each record up in the project version in effect at column ``at``.

    The version is the one with the greatest ``updated_at`` not after
    ``at`` (equal times: the higher version). Every project keeps its short
    version history in one array, so each record meets one dimension row
    and picks its version with an array filter: no per-version fan-out and
    no second shuffle. Adds ``lookup_status`` (found, missing_key,
    unknown_project, not_yet_listed) and ``project_version``.
    """
    hist = project_versions(listing).withColumn("_listed", F.lit(True))
    joined = join_dimension(records, hist, on="project_id", how="left",
                            broadcast_limit=broadcast_limit)
    usable = F.filter("versions", lambda v: v["updated_at"] <= F.col(at))
    chosen = F.element_at(usable, -1)
    status = (F.when(F.col("project_id").isNull(), MISSING_KEY)
              .when(F.col("_listed").isNull(), UNKNOWN_PROJECT)
              .when(F.size(usable) == 0, NOT_YET_LISTED)
              .otherwise(FOUND))
    return (joined.withColumn("lookup_status", status)
            .withColumn("project_version",
                        F.when(F.col("lookup_status") == FOUND, chosen["version"]))
            .drop("versions", "_listed"))


def merged_labels(record_labels: Column, project_labels: Column) -> Column:
    """Record labels overwritten by the project's (``map<string,variant>``)."""
    return overlay(or_empty(record_labels), as_variant_values(project_labels))


def enriched_labels(record_labels: Column, project_labels: Column,
                    static: dict | None = None) -> Column:
    """Final label set: record, then project, then the static labels."""
    static = STATIC_LABELS if static is None else static
    return overlay(merged_labels(record_labels, project_labels), literal_labels(static))


def label_rows(df: DataFrame, labels: Column, keep: list) -> DataFrame:
    """One row per label: ``keep`` columns plus ``label_key`` and
    ``label_value`` (strings as-is, null as null, other values as JSON)."""
    exploded = df.select(*keep, F.explode(labels).alias("label_key", "_v"))
    return exploded.select(*keep, "label_key", V.text_value(F.col("_v")).alias("label_value"))


def replace_labels(payload: Column, labels: Column) -> Column:
    """The whole record with ``resource.labels`` replaced by ``labels``
    (``map<string,variant>``); every other member is kept by value.

    Each level is opened as a member map, one key overlaid, and closed
    again with ``to_variant_object``; nothing is re-parsed from text.
    """
    top = V.as_map(payload)
    resource = V.as_map(F.try_element_at(top, F.lit("resource")))
    new_resource = F.to_variant_object(
        overlay(or_empty(resource), F.create_map(F.lit("labels"), F.to_variant_object(labels))))
    return F.to_variant_object(overlay(top, F.create_map(F.lit("resource"), new_resource)))
