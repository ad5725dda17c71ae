"""Shared prefixes of conversations, as the nodes of a trie.

Conversations that begin with the same turns share the nodes of those turns,
so the trie tells how often each opening occurs and how many words need not be
processed again when prefixes are cached.

A turn becomes a code of 16 bytes and a conversation the string of its codes.
Distinct conversations are dealt in the order of these strings, so that each
shard holds whole subtrees but for the nodes above its edges. A shard packs
its conversations into double-array tries (``BASE`` and ``CHECK`` over dense
turn ids). Nodes on the path of a trie's first or last conversation may also
lie in the neighbouring tries; their parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditflow.session import materialize

_CODE = 16  # bytes of a turn: 4 for its number of words, 12 of its digest
_FREE = -1
_CHUNK_IDS = 4096
_NODE = ("node binary, parent binary, path binary, depth long, words long, conv_id long, parent_conv_id long, "
         "n_convs long, n_children long, n_leaves long, saved_tokens long")


def _turn_code(role: Column, text: Column) -> Column:
    role, text = F.coalesce(role.cast("string"), F.lit("")), F.coalesce(text, F.lit(""))
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))), 8, "0")
    return F.concat(words, F.substring(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)), 1, 24))


class DoubleArray:
    """A trie over sorted, distinct sequences of dense ids.

    The child of state ``s`` by id ``i`` is ``base[s] + i``, if ``check`` of
    that place is ``s``. Places are filled from the front. ``order`` lists the
    states, parents first.
    """

    def __init__(self, ids: np.ndarray, starts: np.ndarray):
        self.base, self.check = array("q", [0]), array("q", [0])
        self.order, self.depth, self.label, self.ends = [0], {0: 0}, {}, {}
        self.free = 1
        todo = [(0, 0, len(starts) - 1)]
        while todo:
            state, low, high = todo.pop()
            depth = self.depth[state]
            if starts[low] + depth == starts[low + 1]:  # the shortest comes first
                self.ends[state] = low
                low += 1
            if low == high:
                continue
            column = ids[starts[low:high] + depth]
            cuts = [0, *(np.flatnonzero(np.diff(column)) + 1).tolist(), high - low]
            labels = column[cuts[:-1]].tolist()
            base = self._place(labels)
            self.base[state] = base
            for label, begin, end in zip(labels, cuts, cuts[1:]):
                child = base + label
                self.check[child] = state
                self.order.append(child)
                self.depth[child], self.label[child] = depth + 1, label
                todo.append((child, low + begin, low + end))

    def _place(self, labels: list[int]) -> int:
        """A base that puts all children on free places."""
        check = self.check
        while self.free < len(check) and check[self.free] != _FREE:
            self.free += 1
        lowest, highest = min(labels), max(labels)
        for place in range(self.free, self.free + 16):
            base = place - lowest
            if all(base + label >= len(check) or check[base + label] == _FREE for label in labels):
                break
        else:
            base = max(len(check), self.free) - lowest
        missing = base + highest + 1 - len(check)
        if missing > 0:
            check.extend([_FREE] * missing)
            self.base.extend([0] * missing)
        return base

    def path(self, ids: list[int]) -> list[int]:
        """States from the root along ``ids``."""
        states = [0]
        for number in ids:
            state = self.base[states[-1]] + number
            if self.check[state] != states[-1]:
                raise KeyError(number)
            states.append(state)
        return states


def _trie_nodes(rows: list[tuple[bytes, int, int]]) -> Iterator[tuple]:
    """Nodes of the trie over ``rows`` of codes, conversations and smallest id.

    The totals of a node on the first or last path leave out its children on
    these paths; it comes once for each of the two.
    """
    lengths = [len(codes) // _CODE for codes, _, _ in rows]
    starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    flat = np.frombuffer(b"".join(codes for codes, _, _ in rows), ">u8").reshape(-1, 2)
    codes, ids = np.unique(flat, axis=0, return_inverse=True)
    ids = ids.reshape(-1)
    trie = DoubleArray(ids, starts)
    first, last = (trie.path(ids[starts[at]:starts[at + 1]].tolist()) for at in (0, len(rows) - 1))
    edge = {*first, *last}
    code_bytes = codes.tobytes()
    keys, words = {0: hashlib.md5()}, {0: 0}
    for state in trie.order[1:]:
        at = trie.label[state] * _CODE
        keys[state] = keys[trie.check[state]].copy()
        keys[state].update(code_bytes[at:at + _CODE])
        words[state] = int.from_bytes(code_bytes[at:at + 4])
    size = len(trie.check)
    convs, smallest = [0] * size, [None] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for state in reversed(trie.order):
        if state in trie.ends:
            _, count, conv = rows[trie.ends[state]]
            convs[state] += count
            smallest[state] = conv if smallest[state] is None else min(conv, smallest[state])
        inner = state not in edge
        if inner:
            leaves[state] += not children[state]
            saved[state] += (convs[state] - 1) * words[state]
        if state:
            parent = trie.check[state]
            convs[parent] += convs[state]
            smallest[parent] = smallest[state] if smallest[parent] is None else min(smallest[state], smallest[parent])
            if inner:
                children[parent] += 1
                leaves[parent] += leaves[state]
                saved[parent] += saved[state]
    digests = {state: key.digest() for state, key in keys.items()}
    name = hashlib.md5(rows[0][0]).digest()
    for state in trie.order:
        parent = trie.check[state] if state else None
        place = (digests[state], None if parent is None else digests[parent])
        totals = (None if parent is None or parent in edge else smallest[parent], convs[state], children[state],
                  leaves[state], saved[state])
        paths = [name + side for side, path in ((b"first", first), (b"last", last))
                 if state in edge and trie.depth[state] < len(path) and path[trie.depth[state]] == state]
        for path in paths[:1] or [None]:
            yield *place, path, trie.depth[state], words[state], smallest[state], *totals
        for path in paths[1:]:
            yield *place, path, trie.depth[state], words[state], None, None, 0, 0, 0, 0


def _pack(batches: Iterator[pa.RecordBatch], trie_turns: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, {"binary": pa.binary(), "long": pa.int64()}[kind]) for name, kind in
                        (column.split() for column in _NODE.split(", "))])

    def packed(rows: list) -> Iterator[pa.RecordBatch]:
        columns = [pa.array(values, field.type) for values, field in zip(zip(*_trie_nodes(rows)), schema)]
        yield from pa.Table.from_arrays(columns, schema=schema).to_batches(20_000)

    rows, turns = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            rows.append(row)
            turns += len(row[0]) // _CODE
            if turns >= trie_turns:
                yield from packed(rows)
                rows, turns = [], 0
    if rows:
        yield from packed(rows)


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined runs of the ascending ids of each node."""
    for batch in batches:
        rows = zip(*(column.to_pylist() for column in batch.columns))
        out: dict[str, list] = {"node": [], "low": [], "ids": []}
        for node, group in groupby(rows, itemgetter(0)):
            ids = [conv for _, conv in group]
            for at in range(0, len(ids), _CHUNK_IDS):
                out["node"].append(node)
                out["low"].append(ids[at])
                out["ids"].append(",".join(map(str, ids[at:at + _CHUNK_IDS])))
        yield pa.RecordBatch.from_pydict(out, pa.schema([("node", pa.binary()), ("low", pa.int64()), ("ids", pa.string())]))


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    current, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node == current:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((current, digest.hexdigest()))
            current, digest = node, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], schema[i].type) for i in (0, 1)], schema=schema)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], schema=schema)


def _ends(convs: DataFrame) -> DataFrame:
    """Digest of the ids that end in each node. Ids are joined in parallel, so
    that a node of very many hashes few, long rows."""
    runs = convs.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        _join_ids, "node binary, low long, ids string")
    return runs.repartition("node").sortWithinPartitions("node", "low").select("node", "ids").mapInArrow(
        _hash_ids, "node binary, ends_sha256 string")


def _merge_edges(parts: DataFrame) -> DataFrame:
    """Whole totals of the nodes that several tries may share.

    Each node gives its own share to the nodes above it along one of the paths
    it lies on.
    """
    merged = parts.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("path").alias("path"), F.min("depth").alias("depth"),
        F.min("words").alias("words"), *[F.min(name).alias(name) for name in ("conv_id",)],
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    below = merged.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    merged = materialize(merged.join(below, "node", "left").withColumn(
        "n_children", F.expr("n_children + coalesce(more, 0)")).withColumns({
            "n_leaves": F.expr("n_leaves + if(n_children = 0, 1, 0)"),
            "saved_tokens": F.expr("saved_tokens + (n_convs - 1) * words")}).drop("more"), "upper_nodes")
    own = merged.select("node", "path", "n_leaves", "saved_tokens")
    upwards = Window.partitionBy("path").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    totals = parts.select("node", "path", "depth").join(own, ["node", "path"], "left").select("node", *[
        F.sum(F.coalesce(name, F.lit(0))).over(upwards).alias(name) for name in ("n_leaves", "saved_tokens")])
    totals = totals.groupBy("node").agg(*[F.sum(name).alias(name) for name in ("n_leaves", "saved_tokens")])
    return materialize(merged.drop("n_leaves", "saved_tokens").join(totals, "node"), "shared_nodes")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, trie_turns: int = 100_000) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns``
    (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, null first; rows of equal ``turn`` have an
    order that depends on their content alone. A null role or text is empty,
    rows without ``conv_id`` and other columns are ignored, repeated rows are
    turns of their own. ``conversations`` may name more ids (``conv_id``),
    which count as conversations without turns. Without any conversation there
    are no rows; else the first node is the empty opening.

    ``conv_id`` is the smallest conversation that begins with the node's
    ``depth`` turns and ``n_convs`` their number. ``parent_conv_id`` is the
    ``conv_id`` of the node one turn shorter. ``n_children`` counts the nodes
    one turn longer, ``n_leaves`` the nodes from this one down that have none.
    ``saved_tokens`` adds up, from this node down, the words of each node's
    last turn for all of its conversations but one. ``ends_sha256`` is the hash
    of the ascending, comma-joined ids of the conversations that end here.

    One task holds the codes of a conversation, 16 bytes a turn, and one trie at
    a time, which ends with the conversation that fills ``trie_turns``.
    """
    coded = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", _turn_code(F.col("role"), F.col("text")).alias("code"))
    convs = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "code"))).alias("turns")).select(
        "conv_id", F.unhex(F.array_join(F.col("turns.code"), "")).alias("codes"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        convs = convs.join(ids, "conv_id", "full").withColumn("codes", F.coalesce("codes", F.lit(b"")))
    convs = materialize(convs.withColumn("node", F.unhex(F.md5("codes"))), "coded_conversations")
    distinct = convs.groupBy("codes").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    packed = materialize(distinct.repartitionByRange("codes").sortWithinPartitions("codes").mapInArrow(
        partial(_pack, trie_turns=trie_turns), _NODE), "trie_nodes")
    shared = _merge_edges(packed.where("path is not null"))
    inner = packed.where("path is null")
    columns = ["node", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    # Only nodes right below shared ones have yet to learn their parent's id.
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    lower = inner.where("parent_conv_id is null").unionByName(shared, allowMissingColumns=True)
    nodes = inner.where("parent_conv_id is not null").select(*columns, "parent_conv_id").unionByName(
        lower.drop("parent_conv_id").join(above, "parent", "left").select(*columns, "parent_conv_id"))
    return nodes.join(_ends(convs.select("node", "conv_id")), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
