"""Schema inference over the shapes of many JSON documents.

The heavy part runs on Spark: documents are grouped by structure or walked (see
``structures`` and ``walk.shape_nodes``), and their distinct ``(path, list level, kind)`` triples
are counted per group in one partial aggregation. What reaches the driver is
one row per distinct path and kind: a schema-sized summary, whatever the
number of documents. The typing rules then run on that summary:

* booleans give BOOLEAN; 64-bit integers INTEGER; other numbers, or numbers
  with integers, FLOAT; strings (even ``"1"`` or dates) STRING; only nulls
  STRING;
* objects give RECORD, each key a child path; only ``{}`` gives a RECORD
  whose one child is the ``__unknown__`` stand-in;
* arrays give REPEATED of the merged element type; only ``[]`` REPEATED
  STRING; lists of lists are a conflict;
* nulls beside one kind take that kind; any other mix is CONFLICT;
* among sibling keys equal but for case, all but one spelling are CONFLICT:
  the existing (declared) spelling wins, else the most frequent, then the
  byte-smallest.

Results do not depend on row order or partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.sources.schemas import PLACEHOLDER, join_path

CONFLICT = "CONFLICT"
CASE_CLASH = "case_clash"
KIND_MIX = "kind_mix"


def node_stats(docs: DataFrame, by: tuple = ()) -> DataFrame:
    """Per group, path, list level and kind: documents having it
    (``docs``), and per path the documents having the path at all
    (``path_docs``, spread over the path's rows, to be summed).

    ``docs`` has one row per distinct document with a ``nodes`` column (from
    ``walk.shape_nodes``), or one per set of documents with the same nodes
    and their number in ``n_docs``. Each path is flagged once per document by
    sorting its nodes, so no distinct count is needed.
    """
    number = F.col("n_docs") if "n_docs" in docs.columns else F.lit(1)
    flagged = F.expr(
        "transform(array(array_sort(nodes)), s -> transform(s, (n, i) -> named_struct("
        "'parts', n.parts, 'alevel', n.alevel, 'kind', n.kind, "
        "'first', CASE WHEN i = 0 THEN 1 WHEN element_at(s, i).parts <> n.parts THEN 1 "
        "ELSE 0 END)))[0]")
    exploded = docs.select(*by, number.alias("n_docs"), F.explode(flagged).alias("n"))
    return (exploded.groupBy(*by, F.col("n.parts").alias("parts"), F.col("n.alevel").alias("alevel"),
                             F.col("n.kind").alias("kind"))
            .agg(F.sum("n_docs").alias("docs"), F.sum(F.col("n.first") * F.col("n_docs")).alias("path_docs")))


@dataclass
class Inferred:
    """Inference result for one path."""

    parts: tuple
    field_type: str
    mode: str | None
    messages: int
    kinds: set = field(default_factory=set)
    cause: str | None = None

    @property
    def path(self) -> str:
        return join_path(self.parts)


def _base_type(kinds: set) -> str | None:
    if kinds == {"boolean"}:
        return "BOOLEAN"
    if kinds == {"integer"}:
        return "INTEGER"
    if kinds and kinds <= {"integer", "number"}:
        return "FLOAT"
    if kinds == {"string"}:
        return "STRING"
    if kinds == {"object"}:
        return "RECORD"
    return None


def _type_of(levels: dict) -> tuple:
    """(field_type, mode) from the non-null kinds seen at each list level."""
    direct = levels.get(0, set())
    if "array" in direct:
        if direct != {"array"}:
            return CONFLICT, None
        elements = levels.get(1, set())
        if "array" in elements:
            return CONFLICT, None
        if not elements:
            return "STRING", "REPEATED"
        t = _base_type(elements)
        return (t, "REPEATED") if t else (CONFLICT, None)
    if not direct:
        return "STRING", "NULLABLE"
    t = _base_type(direct)
    return (t, "NULLABLE") if t else (CONFLICT, None)


def infer_paths(stats: list, existing: set = frozenset()) -> dict:
    """Infer each path's type from collected ``node_stats`` rows (objects
    with ``parts``, ``alevel``, ``kind``, ``docs``, ``path_docs``).

    ``existing`` holds the paths (tuples) already in the destination: their
    spelling wins a case clash.
    """
    levels: dict = {}
    messages: dict = {}
    for r in stats:
        parts = tuple(r.parts)
        messages[parts] = messages.get(parts, 0) + int(r.path_docs or 0)
        if r.kind != "null":
            levels.setdefault(parts, {}).setdefault(int(r.alevel), set()).add(r.kind)
        else:
            levels.setdefault(parts, {})
    out: dict = {}
    for parts, lv in levels.items():
        t, mode = _type_of(lv)
        kinds = set().union(*lv.values()) if lv else set()
        out[parts] = Inferred(parts, t, mode, messages[parts], kinds,
                              KIND_MIX if t == CONFLICT else None)
    _mark_case_clashes(out, set(existing))
    for parts, inf in list(out.items()):
        if inf.field_type == "RECORD" and not any(
                len(p) == len(parts) + 1 and p[:-1] == parts for p in out):
            child = parts + (PLACEHOLDER,)
            out[child] = Inferred(child, "STRING", "NULLABLE", inf.messages, set())
    return out


def _mark_case_clashes(out: dict, existing: set) -> None:
    groups: dict = {}
    for parts in set(out) | existing:
        if not parts:
            continue
        groups.setdefault((parts[:-1], parts[-1].lower()), set()).add(parts)
    for spellings in groups.values():
        if len(spellings) < 2:
            continue
        declared = sorted(p for p in spellings if p in existing)
        if declared:
            winner = declared[0]
        else:
            winner = min(spellings, key=lambda p: (-out[p].messages, p[-1].encode("utf-8")))
        for p in spellings:
            if p != winner and p in out:
                out[p].field_type, out[p].mode, out[p].cause = CONFLICT, None, CASE_CLASH


def compatible(field_type: str, mode: str, kinds_by_level: dict) -> bool:
    """Whether values of these kinds fit a stored field (inferred types are
    checked by kind; a stored field never changes type)."""
    def fits(t, kinds):
        allowed = {"STRING": {"string", "integer", "number", "boolean"},
                   "BOOLEAN": {"boolean"}, "INTEGER": {"integer"},
                   "FLOAT": {"integer", "number"}, "RECORD": {"object"}}[t]
        return kinds <= allowed
    direct = kinds_by_level.get(0, set())
    if mode == "REPEATED":
        return direct <= {"array"} and fits(field_type, kinds_by_level.get(1, set()))
    return fits(field_type, direct)
