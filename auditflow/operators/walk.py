"""Walks over whole JSON documents held as VARIANT values.

A walk keeps one row per document. Each step takes the current frontier of
unvisited values, records them, and replaces the frontier with their members
(objects) or elements (arrays). The steps of a document are folded by array
higher-order functions, so each document takes as many as its own nesting
needs, and a deeply nested one costs the others nothing.

Two node shapes are produced:

* ``shape`` nodes ``(parts, alevel, kind)``: the key path without list
  positions, how many list levels below that path the value sits, and its
  JSON kind. They feed schema inference.
* ``leaf`` nodes ``(path, value_json)``: the dotted path with ``[i]`` list
  positions and the compact JSON of each leaf (scalars, null, ``{}``,
  ``[]``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.operators.conform import scalar_kind_sql

SHAPE_NODE = "struct<parts:array<string>,alevel:int,kind:string>"
LEAF_NODE = "struct<path:string,value_json:string>"


def steps_sql(payload: str = "payload") -> str:
    """SQL for a number of steps that surely ends the walk of one document.

    Its structure string opens a bracket for every level of nesting. More
    brackets than levels do no harm, since a finished walk stands still. Where
    lists mix kinds the string hides what is inside them; the document's own
    opening brackets are then counted."""
    return (f"CASE WHEN `{payload}` IS NULL THEN 0 ELSE transform(array(schema_of_variant(`{payload}`)), t -> "
            f"CASE WHEN contains(t, 'VARIANT') THEN regexp_count(to_json(`{payload}`), '[\\\\[{{]') "
            "ELSE length(t) - length(replace(t, '<', '')) END)[0] END + 1")


def _quote(k: str, special: str) -> str:
    cond = " OR ".join(f"contains({k}, '{c}')" for c in special)
    return f"CASE WHEN {cond} THEN concat('`', replace({k}, '`', '``'), '`') ELSE {k} END"


def _walked(payload: str, start: str, node: str, done: str, opened: str, found: str) -> str:
    """SQL folding the steps of one document: ``start`` is the first frontier,
    of type ``node``; a step gives each of its nodes ``n`` the members ``c``
    (``opened``) and adds ``found`` to what is ``done``."""
    state = f"struct<f:array<{node}>,d:array<{done}>>"
    step = (f"transform(array(transform(s.f, n -> {opened})), "
            f"k -> named_struct('f', flatten(transform(k, e -> e.c)), 'd', concat(s.d, {found})))[0]")

    def fold(steps: str, begin: str) -> str:
        return (f"aggregate(sequence(1, {steps}), {begin}, "
                f"(s, i) -> CASE WHEN size(s.f) = 0 THEN s ELSE cast({step} as {state}) END)")

    # Few documents are nested deeper than this, and only theirs is measured.
    first = fold("8", f"cast(named_struct('f', array({start}), 'd', array()) as {state})")
    return (f"transform(array({first}), t -> CASE WHEN size(t.f) = 0 THEN t.d "
            f"ELSE {fold(steps_sql(payload), 't')}.d END)[0]")


# Null unless the node holds an object or an array.
_MEMBERS = "map_entries(try_variant_get(n.v, '$', 'map<string,variant>'))"
_ELEMENTS = "try_variant_get(n.v, '$', 'array<variant>')"


def shape_nodes(df: DataFrame, keep: list, payload: str = "payload") -> DataFrame:
    """Add ``nodes``: the distinct ``(parts, alevel, kind)`` of each
    document (the root itself left out), sorted, keeping the columns ``keep``."""
    node = "struct<parts:array<string>,alevel:int,v:variant>"
    members = (f"transform({_MEMBERS}, kv -> named_struct("
               "'parts', concat(n.parts, array(kv.key)), 'alevel', 0, 'v', kv.value))")
    elements = f"transform({_ELEMENTS}, x -> named_struct('parts', n.parts, 'alevel', n.alevel + 1, 'v', x))"
    kind = scalar_kind_sql("n.v")
    opened = (f"transform(array({members}), m -> CASE "
              "WHEN m IS NOT NULL THEN named_struct('parts', n.parts, 'alevel', n.alevel, 'kind', 'object', 'c', m) "
              f"ELSE transform(array({elements}), a -> named_struct('parts', n.parts, 'alevel', n.alevel, "
              f"'kind', CASE WHEN a IS NOT NULL THEN 'array' ELSE {kind} END, "
              f"'c', coalesce(a, cast(array() as array<{node}>))))[0] END)[0]")
    nodes = _walked(
        payload, f"named_struct('parts', cast(array() as array<string>), 'alevel', 0, 'v', `{payload}`)",
        node, SHAPE_NODE, opened, "transform(k, e -> named_struct('parts', e.parts, 'alevel', e.alevel, 'kind', e.kind))")
    # Equal nodes lie side by side once sorted.
    distinct = (f"transform(array(sort_array(filter({nodes}, n -> size(n.parts) > 0))), "
                "s -> filter(s, (n, i) -> i = 0 OR n <> s[i - 1]))[0]")
    return df.selectExpr(*[f"`{c}`" for c in keep], f"{distinct} AS nodes")


def leaf_nodes(df: DataFrame, keep: list, payload: str = "payload", special: str = ".[`") -> DataFrame:
    """Add ``leaves``: ``(path, value_json)`` for every leaf of each
    document, list positions written as ``[i]``."""
    node = "struct<path:string,v:variant>"
    child_path = (f"CASE WHEN n.path = '' THEN {_quote('kv.key', special)} "
                  f"ELSE concat(n.path, '.', {_quote('kv.key', special)}) END")
    opened = ("named_struct('path', n.path, 'v', n.v, 'c', coalesce("
              f"transform({_MEMBERS}, kv -> named_struct('path', {child_path}, 'v', kv.value)), "
              f"transform({_ELEMENTS}, (x, i) -> named_struct('path', concat(n.path, '[', i, ']'), 'v', x)), "
              f"cast(array() as array<{node}>)))")
    leaves = _walked(
        payload, f"named_struct('path', '', 'v', `{payload}`)", node, LEAF_NODE, opened,
        "transform(filter(k, e -> size(e.c) = 0 AND e.path <> ''), e -> named_struct('path', e.path, 'value_json', to_json(e.v)))")
    return df.selectExpr(*[f"`{c}`" for c in keep], f"{leaves} AS leaves")
