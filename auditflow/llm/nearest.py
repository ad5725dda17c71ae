"""Exact nearest neighbours of many query vectors by blocks.

Queries and candidates are dealt into blocks, and each pair of blocks is one
product of 8-bit matrices. The rounding error of each vector is known, so a
product tells a range that holds the true cosine. Only pairs that can still
be among the nearest are computed again from the original vectors, in double
precision. The blocks' short lists are merged with a heap per query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.session import materialize

_SLICE = 1 << 17  # pairs computed again at once


def _matrices(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors by dimension, without null, zero or non-finite ones."""
    ids, vectors = (table.column(i).combine_chunks() for i in range(2))
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    usable = ~np.asarray(ids.is_null())
    out = {}
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero((sizes == size) & usable)
        flat = vectors.take(pa.array(rows)).flatten().cast(pa.float64())
        matrix = flat.to_numpy(zero_copy_only=False).reshape(-1, size)
        with np.errstate(all="ignore"):
            good = np.isfinite(matrix).all(1) & (np.abs(matrix).max(1, initial=0) > 0)
        if good.any():
            out[size] = ids.take(pa.array(rows[good])).to_numpy(), matrix[good]
    return out


def _first_copies(ids: np.ndarray, vectors: np.ndarray, keep: int) -> np.ndarray:
    """Rows by id, without those that ``keep`` rows of smaller id equal: all
    of them are as near to any query, and ties go to smaller ids. No two rows
    may have both the same id and the same vector."""
    raw = np.ascontiguousarray(vectors + 0.0).view(np.dtype((np.void, vectors.shape[1] * 8))).ravel()
    _, group = np.unique(raw, return_inverse=True)
    order = np.lexsort((ids, group))
    ranks = np.arange(len(order)) - np.searchsorted(group[order], group[order])
    kept = order[ranks < keep]
    return kept[np.argsort(ids[kept], kind="stable")]


def _quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, their scales, and the length of what
    rounding took away."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    units = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    scales = np.abs(units).max(1, keepdims=True) / 127
    codes = np.rint(units / scales).astype(np.int8)
    return codes, scales.ravel(), np.linalg.norm(units - codes * scales, axis=1)


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = (x / np.abs(x).max(1, keepdims=True) for x in (a, b))
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


def _block_nearest(queries: tuple, candidates: tuple, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Query id, candidate id and cosine of each query's ``k`` nearest here.
    Each candidate id counts once, with the nearest of its vectors."""
    query_ids, query_vectors = queries
    ids, vectors = candidates
    kept = _first_copies(ids, vectors, k + 1)
    ids, vectors = ids[kept], vectors[kept]
    codes, scales, errors = _quantise(vectors)
    firsts = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
    # Products of codes are exact in this type.
    exact = np.float32 if vectors.shape[1] <= 1000 else np.float64
    codes = codes.astype(exact).T
    for begin in range(0, len(query_ids), 256):
        own = query_vectors[begin:begin + 256]
        own_ids = query_ids[begin:begin + 256]
        own_codes, own_scales, own_errors = _quantise(own)
        near = (own_codes.astype(exact) @ codes) * own_scales[:, None] * scales
        slack = own_errors[:, None] * (1 + errors) + errors + 1e-9
        near[own_ids[:, None] == ids] = -np.inf
        if len(firsts) > k:
            least = near - slack
            if len(firsts) < len(ids):
                least = np.maximum.reduceat(least, firsts, axis=1)
            floor = np.partition(least, -k, axis=1)[:, -k]
        else:
            floor = np.full(len(own), -2.0)
        at, of = np.nonzero(near + slack >= np.maximum(floor, -2.0)[:, None])
        scores = np.concatenate([np.empty(0)] + [
            _cosines(own[at[i:i + _SLICE]], vectors[of[i:i + _SLICE]]) for i in range(0, len(at), _SLICE)])
        if len(firsts) < len(ids):
            order = np.lexsort((-scores, ids[of], at))
            new = (np.diff(at[order], prepend=-1) != 0) | (np.diff(ids[of[order]], prepend=0) != 0)
            at, of, scores = at[order[new]], of[order[new]], scores[order[new]]
        order = np.lexsort((ids[of], -scores, at))
        ranks = np.arange(len(order)) - np.searchsorted(at[order], at[order])
        order = order[ranks < k]
        yield own_ids[at[order]], ids[of[order]], scores[order]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding", block: int = 8192) -> DataFrame:
    """The ``k`` nearest rows of every row that ``is_query`` selects.

    Nearness is the cosine; a row is no neighbour of rows with its own id.
    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``;
    ties go to the smaller id. Vectors that are null, zero, or hold null or
    non-finite components take no part, nor do rows without an id; vectors
    of different dimension are never compared. Rows that share an id are one
    item: it is listed once, by the nearest of its vectors. Other columns are
    ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                          is_query.alias("is_query")).where("id is not null and vector is not null")
    # Equal rows meet before the blocks are dealt, so they fill none.
    rows = materialize(rows.groupBy("id", "vector").agg(F.max("is_query").alias("is_query")), "vectors")
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    of_queries, of_rows = -(-n_queries // block) or 1, max(32, -(-n_rows // block))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Every query block meets every candidate block once.
    queries = rows.where("is_query").select("id", "vector", dealt(of_queries).alias("q"),
                                            all_of(of_rows).alias("c"))
    candidates = rows.select("id", "vector", dealt(of_rows).alias("c"), all_of(of_queries).alias("q"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        queries, others = _matrices(left), _matrices(right)
        parts = [part for size in queries.keys() & others.keys()
                 for part in _block_nearest(queries[size], others[size], k)]
        ids = [np.concatenate([np.empty(0, np.int64), *(part[i] for part in parts)]) for i in range(2)]
        scores = np.concatenate([np.empty(0), *(part[2] for part in parts)])
        return pa.table({"query_id": ids[0], id_col: ids[1], "score": scores})

    found = queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c")).applyInArrow(
        compare, f"query_id long, `{id_col}` long, score double")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, last, heap = None, None, []

        def ranked() -> list[tuple]:
            return [(query, rank, -other, score) for rank, (score, other)
                    in enumerate(sorted(heap, reverse=True), 1)]

        for batch in batches:
            done = []
            for one, other, score in zip(*(column.to_pylist() for column in batch.columns)):
                if one != query:
                    done += ranked()
                    query, last, heap = one, None, []
                if other == last:  # a farther vector of the same neighbour
                    continue
                last = other
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -other))
            yield rows_of(done)
        yield rows_of(ranked())

    def rows_of(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind
             in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64()))],
            names=["query_id", "rank", id_col, "score"])

    return found.repartition("query_id").sortWithinPartitions("query_id", id_col, F.desc("score")).mapInArrow(
        merge, f"query_id long, rank int, `{id_col}` long, score double")
