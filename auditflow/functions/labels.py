"""Label-set expressions: shallow, case-sensitive overlays of maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels every enriched entry receives last, overriding record and project:
# seal_id=seal999 and env=enrich.
STATIC_LABELS = {"seal_id": "seal999", "env": "enrich"}


def empty_map(value_type: str = "variant") -> Column:
    return F.create_map().cast(f"map<string,{value_type}>")


def or_empty(m: Column, value_type: str = "variant") -> Column:
    return F.coalesce(m, empty_map(value_type))


def overlay(base: Column, top: Column) -> Column:
    """``base`` updated by ``top``, like ``dict.update``: every key of
    ``top`` replaces or adds, a null value on top included. Both maps must
    be non-null and share a value type."""
    # Bound to a variable first: inside the filter, the expressions that make
    # up ``top`` would be computed again for every key of ``base``.
    both = F.array(F.struct(base.alias("base"), top.alias("top")))
    return F.transform(both, lambda m: F.map_concat(
        F.map_filter(m["base"], lambda k, _v: ~F.array_contains(F.map_keys(m["top"]), k)), m["top"]))[0]


def as_variant_values(m: Column) -> Column:
    """``map<string,string>`` to ``map<string,variant>`` (null values stay
    null, and become JSON null when written)."""
    return F.transform_values(m, lambda _k, v: v.cast("variant"))


def literal_labels(labels: dict, value_type: str = "variant") -> Column:
    """A map literal of ``labels`` in their given order."""
    args = []
    for key, value in labels.items():
        args += [F.lit(key), F.lit(value).cast(value_type)]
    return F.create_map(*args)
