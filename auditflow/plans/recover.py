"""Recovery of rejected rows by additive schema evolution.

Rows refused only for carrying undeclared fields can be loaded once those
fields are added to the table. The steps, all over Spark DataFrames:

1. count the ``(path, list level, kind)`` triples of all rejects per group (a
   window or a destination) - one partial aggregation;
2. on the driver, type each path and evolve the group's schema (a
   schema-sized summary; see ``operators.infer`` and ``operators.evolve``);
3. re-check every reject against its evolved schema with the generated
   conformance expression: a row refused for unknown fields is recovered
   when it now conforms, anything else stays quarantined with a reason
   (``type_mismatch`` or ``conflict``);
4. cast recovered rows to the evolved row type.

No group of rows is ever gathered in one task or on the driver.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.functions import variants as V
from auditflow.operators.conform import (ACCEPTED, TYPE_MISMATCH, UNKNOWN_FIELD, classify,
                                         classify_by_destination, typed_row)
from auditflow.operators.evolve import Evolution, evolve
from auditflow.operators.infer import infer_paths, node_stats
from auditflow.operators.fold import fold_windows
from auditflow.operators.structures import structure, structure_nodes
from auditflow.operators.walk import shape_nodes
from auditflow.session import materialize
from auditflow.sources.schemas import TableSchema, join_path

RECOVERED = "recovered"
STILL_QUARANTINED = "still_quarantined"
CONFLICT_REASON = "conflict"


def recoverable(df: DataFrame, reason: str = "reason") -> DataFrame:
    """Rows refused for their fields, ``conflict`` being the reason of those
    that an earlier recovery could not load."""
    return df.filter(F.col(reason).isin(UNKNOWN_FIELD, TYPE_MISMATCH, CONFLICT_REASON))


def shape_summary(rejects: DataFrame, id_col: str, by: tuple = ()) -> list:
    """Collected per-group path statistics of the rejects (schema-sized).

    Documents are counted by structure first, so that each structure is taken
    apart once. Those whose structure hides something are walked. A column
    ``structure`` is used if there is one."""
    text = F.col("structure") if "structure" in rejects.columns else structure("payload")
    told = rejects.select(*by, text.alias("structure")).where("structure IS NOT NULL")
    told = told.groupBy(*by, "structure").agg(F.count("*").alias("n_docs"))
    walked = shape_nodes(rejects.where(text.isNull()), keep=[id_col, *by])
    return node_stats(told.select(*by, "n_docs", structure_nodes(F.col("structure")).alias("nodes")).unionByName(
        walked.select(*by, F.lit(1).cast("long").alias("n_docs"), "nodes")), by).collect()


def refused_summary(rejects: DataFrame, by: tuple = ()) -> list:
    """Declared paths each group's rejects fill with a refused kind."""
    paths = rejects.select(*by, F.explode("findings.mismatch.path").alias("path"))
    return paths.distinct().collect()


def _parts(path: str) -> tuple:
    return tuple(path.split("."))  # declared paths hold plain names


def _outcome(orig: Column, now: Column) -> tuple:
    ok = (orig != TYPE_MISMATCH) & (now == ACCEPTED)
    outcome = F.when(ok, RECOVERED).otherwise(STILL_QUARANTINED)
    reason = (F.when(ok, F.lit(None).cast("string"))
              .when(orig == TYPE_MISMATCH, TYPE_MISMATCH).otherwise(CONFLICT_REASON))
    return outcome, reason


@dataclass
class Recovery:
    """Result of recovering one set of rejects against one schema."""

    inferred: dict
    evolution: Evolution
    refused: set
    outcomes: DataFrame


def recover_batch(rejects: DataFrame, declared: TableSchema | None, id_col: str = "message_id",
                  keep: tuple = ()) -> Recovery:
    """One inference over all ``rejects`` (rows with ``status``, ``payload``,
    ``reason`` and ``findings``), one evolution of ``declared`` (``None``
    for a table that does not exist yet).

    ``outcomes`` holds ``id_col``, ``keep``, ``outcome``, ``final_reason``
    and, for recovered rows, ``row`` typed by the evolved schema.
    """
    stats = shape_summary(rejects, id_col)
    existing = {f.parts for f in declared.flat()} if declared else set()
    inferred = infer_paths(stats, existing)
    refused = {_parts(r.path) for r in refused_summary(rejects)} if declared else set()
    evo = evolve(declared, inferred, refused)
    again = classify(rejects.drop("findings").withColumnRenamed("reason", "_orig"), evo.schema)
    outcome, reason = _outcome(F.col("_orig"), F.col("reason"))
    outcomes = again.select(
        id_col, *keep, F.col("_orig").alias("reason"), outcome.alias("outcome"),
        reason.alias("final_reason"),
        F.when(outcome == RECOVERED, typed_row(F.col("payload"), evo.schema)).alias("row"))
    return Recovery(inferred, evo, refused, outcomes)


def recover_by_destination(rejects: DataFrame, declared: dict, id_col: str = "failure_id",
                           destination: str = "destination", keep: tuple = ()) -> tuple:
    """Recovery run separately per destination, in one pass over the rows.

    Returns ``(evolutions by destination, outcomes)``; with ``payload`` in
    ``keep``, recovered rows can be cast to their destination's row type.
    """
    stats = shape_summary(rejects, id_col, by=(destination,))
    refused = refused_summary(rejects, by=(destination,))
    evolutions = {}
    for dest, schema in declared.items():
        rows = [r for r in stats if r[destination] == dest]
        inferred = infer_paths(rows, {f.parts for f in schema.flat()})
        bad = {_parts(r.path) for r in refused if r[destination] == dest}
        evolutions[dest] = evolve(schema, inferred, bad)
    again = classify_by_destination(
        rejects.drop("findings").withColumnRenamed("reason", "_orig"),
        {d: e.schema for d, e in evolutions.items()}, destination)
    outcome, reason = _outcome(F.col("_orig"), F.col("reason"))
    outcomes = again.select(id_col, destination, *keep, F.col("_orig").alias("reason"),
                            outcome.alias("outcome"), reason.alias("final_reason"))
    return evolutions, outcomes


@dataclass
class WindowedRecovery:
    """Window-by-window recovery: the fields ``added`` as ``(window, parts,
    field_type, mode)`` in the order they were, the ``final`` schema and the
    per-row outcomes under the schema each row's window left."""

    added: list
    final: TableSchema
    outcomes: DataFrame


def recover_windows(rejects: DataFrame, current: TableSchema | None, id_col: str = "message_id",
                    window: str = "window_start", keep: tuple = ()) -> WindowedRecovery:
    """Evolve ``current`` window after window (ascending ``window``), each
    window's rejects inferred together and seeded with the schema the
    previous window left.

    A reject is loaded when it conforms to the schema its own window left.
    Schemas only grow, so that is: it conforms to the final schema and
    every path it uses was added no later than its window. The second test
    is one array expression per row against a map of addition times, so
    the whole batch is decided in a single pass. Only the added fields reach
    the driver, not the windows. ``rejects`` must be a stored table.
    """
    # Stored, since both the inference and the test of each row need the walk.
    docs = materialize(shape_nodes(rejects, keep=[id_col, *keep, window, "payload", "reason"]), "walked_rejects")
    added = sorted(fold_windows(node_stats(docs.select(window, "nodes"), (window,)), current, window).collect(),
                   key=lambda r: (r[0], join_path(r.parts).encode("utf-8")))
    fields = [(f.order, f.parts, f.field_type, f.mode) for f in (current.flat() if current else [])]
    last = max((order for order, *_ in fields), default=0)
    final = TableSchema.from_rows(fields + [(last + i, tuple(r.parts), r.field_type, r.mode)
                                            for i, r in enumerate(added, 1)])
    latest = F.lit(None).cast("timestamp")
    if added:
        keys = [part for r in added for part in (F.lit("\x1f".join(r.parts)), F.lit(r[0]).cast("timestamp"))]
        times = F.create_map(*keys)
        latest = F.aggregate(
            "nodes", latest,
            lambda acc, n: F.greatest(acc, F.try_element_at(times, F.array_join(n["parts"], "\x1f"))))
    staged = docs.withColumn("_latest", latest).withColumn("status", F.lit(V.OK)).drop("nodes")
    again = classify(staged.withColumnRenamed("reason", "_orig"), final)
    in_time = F.col("_latest").isNull() | (F.col("_latest") <= F.col(window))
    outcome, reason = _outcome(F.col("_orig"), F.when(in_time, F.col("reason")).otherwise("late"))
    outcomes = again.select(
        id_col, *keep, window, F.col("_orig").alias("reason"), outcome.alias("outcome"),
        reason.alias("final_reason"),
        F.when(outcome == RECOVERED, typed_row(F.col("payload"), final)).alias("row"))
    return WindowedRecovery([(r[0], tuple(r.parts), r.field_type, r.mode) for r in added], final, outcomes)


def window_report(rec: WindowedRecovery, window: str = "window_start") -> DataFrame:
    """Per window: rejects ``received``, ``loaded`` and still ``quarantined``,
    and the number of fields it added."""
    counts = Counter(at for at, *_ in rec.added)
    added = rec.outcomes.sparkSession.createDataFrame(list(counts.items()), f"{window} timestamp, added_fields int")
    return rec.outcomes.groupBy(window).agg(
        F.count("*").alias("received"), F.count_if(F.col("outcome") == RECOVERED).alias("loaded"),
        F.count_if(F.col("outcome") != RECOVERED).alias("quarantined")).join(added, window, "left").fillna(0, ["added_fields"])


__all__ = ["RECOVERED", "STILL_QUARANTINED", "CONFLICT_REASON", "Recovery", "recover_batch",
           "recover_by_destination", "WindowedRecovery", "recover_windows", "recoverable", "window_report"]
