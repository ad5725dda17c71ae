"""Schema evolution over many windows, as an ordered fold on the executors.

Each window extends the schema that the one before it left. What happens to a
top-level field and to all below it depends on no other top-level field, so
these are folded apart from each other, each over its windows in time order.
A task keeps one subtree of the schema, whatever the number of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.operators.evolve import evolve, kinds_by_path, refused_paths
from auditflow.operators.infer import infer_paths
from auditflow.sources.schemas import TableSchema

_STATS = ("parts", "alevel", "kind", "docs", "path_docs")
_REMEMBERED = 100_000


def _fold(batches: Iterator[pa.RecordBatch], fields: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Fields that each window adds; input is sorted by field and window."""
    out_type = pa.schema([("window", pa.timestamp("us", "UTC")), ("parts", pa.list_(pa.string())),
                          ("field_type", pa.string()), ("mode", pa.string())])
    current, schema, settled = None, TableSchema([]), set()
    for batch in batches:
        tops, shapes, clashes = (batch.column(name).to_pylist() for name in ("top", "shape", "clash"))
        out = []
        for at, (top, shape, clash) in enumerate(zip(tops, shapes, clashes)):
            if top != current:
                current, settled = top, set()
                schema = TableSchema.from_rows([field for field in fields if field[1][0].lower() == top.lower()])
            # Windows of the same structure as one that added nothing add
            # nothing either, until the schema changes. Only a clash of
            # spellings is decided by numbers.
            if shape in settled:
                continue
            stats = [SimpleNamespace(**row) for row in batch.column("stats")[at].as_py()]
            refused = refused_paths(schema, kinds_by_path(stats), set(), set())
            step = evolve(schema, infer_paths(stats, {f.parts for f in schema.flat()}), refused)
            if step.added:
                schema, settled = step.schema, set()
                window = batch.column("window")[at].as_py()
                out += [(window, list(field.parts), field.final_type, field.mode) for field in step.added]
            elif not clash:
                if len(settled) >= _REMEMBERED:
                    settled.clear()
                settled.add(shape)
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], field.type) for i, field in enumerate(out_type)],
                                         schema=out_type)


def fold_windows(stats: DataFrame, current: TableSchema | None, window: str) -> DataFrame:
    """Fields added to ``current`` (``None`` for no table yet) by the windows of
    ``stats``, the per-window ``node_stats``: ``window``, ``parts``,
    ``field_type`` and ``mode``."""
    top = F.lower(F.col("parts")[0])
    rows = stats.groupBy(top.alias("top"), F.col(window).alias("window")).agg(
        F.sort_array(F.collect_list(F.struct(*_STATS))).alias("stats"))
    rows = rows.withColumns({
        "shape": F.xxhash64(F.transform("stats", lambda row: F.struct(row["parts"], row["alevel"], row["kind"]))),
        "clash": F.expr("size(array_distinct(transform(stats, r -> lower(array_join(r.parts, '\\u001f'))))) "
                        "< size(array_distinct(stats.parts))")})
    fields = [(f.order, f.parts, f.field_type, f.mode) for f in (current.flat() if current else [])]
    return rows.repartition("top").sortWithinPartitions("top", "window").mapInArrow(
        partial(_fold, fields=fields), "window timestamp, parts array<string>, field_type string, mode string")
