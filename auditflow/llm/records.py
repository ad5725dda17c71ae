"""Token ids as length-delimited binary records with an offset index.

A record file holds, per document, the payload's length (unsigned 64-bit),
that length's masked CRC-32C, the payload and its masked CRC-32C, all
little-endian: the framing of TFRecord files. The payload is the document's
ids, unsigned, 16-bit if the vocabulary allows and else 32-bit. The index is
a Parquet table with the place of each record, for reads in any order.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditflow.llm.checksums import crc32c, masked
from auditflow.llm.storage import open_folder
from auditflow.llm.vocabulary import fragment_encoder, share_vocabulary
from auditflow.session import run_folder

_HEAD, _TAIL = 12, 4


def _frame(payloads: list[bytes]) -> bytes:
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    marks = masked(crc32c(lengths)).tolist(), masked(crc32c(payloads)).tolist()
    return b"".join(part for length, head, payload, tail in zip(lengths, marks[0], payloads, marks[1])
                    for part in (length, struct.pack("<I", head), payload, struct.pack("<I", tail)))


def write_records(docs: DataFrame, vocabulary: str, folder: str | None = None, end_id: int = 0,
                  path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, add ``end_id`` and write record files in id order.

    Files go to a new folder under the session's shared folder, or to
    ``path``. Returns the index, stored beside them: per record the id,
    ``file``, ``position``, ``n_bytes`` of payload, ``n_tokens`` and
    ``start`` (tokens of all records before it). A task that is run again
    writes a file of its own; the index names only files of tasks that
    succeeded. A null text is a record with only ``end_id``; null ids come
    first; rows with the same id all get a record.
    """
    spark = docs.sparkSession
    path = path or run_folder(spark, "records")
    shared = share_vocabulary(spark, vocabulary, folder)
    model = json.loads(shared.value)
    n_ids = max([*model["model"]["vocab"].values(), *(t["id"] for t in model.get("added_tokens", ())), end_id])
    kind = np.uint16 if n_ids < 1 << 16 else np.uint32
    id_type = docs.schema[id_col].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = fragment_encoder(shared.value)
        end = struct.pack("<I", end_id)
        file, stream, position, before = f"{uuid.uuid4().hex}.tfrecord", None, 0, 0
        for batch in batches:
            if stream is None:
                store, root = open_folder(path)
                store.create_dir(root, recursive=True)
                stream = store.open_output_stream(f"{root}/{file}", compression=None)
            texts = [text or "" for text in batch.column(1).to_pylist()]
            payloads = [np.frombuffer(ids + end, np.uint32).astype(kind).tobytes() for ids in encoder.encode_all(texts)]
            stream.write(_frame(payloads))
            sizes = np.array([len(payload) for payload in payloads], np.int64)
            tokens, framed = sizes // kind().itemsize, sizes + _HEAD + _TAIL
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column(0), "file": pa.array([file] * len(sizes)),
                "position": pa.array(position + framed.cumsum() - framed), "n_bytes": pa.array(sizes),
                "n_tokens": pa.array(tokens), "start": pa.array(before + tokens.cumsum() - tokens)})
            position, before = position + int(framed.sum()), before + int(tokens.sum())
        if stream is not None:
            stream.close()

    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    ordered.mapInArrow(write, f"`{id_col}` {id_type}, file string, position long, n_bytes long, "
                              "n_tokens long, start long").write.parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")
    # One row per file: as many as the write had tasks.
    files = index.groupBy("file").agg(F.min(id_col).alias("first"), F.sum("n_tokens").alias("n"))
    files = files.select("file", (F.sum("n").over(Window.orderBy("first", "file")) - F.col("n")).alias("base"))
    return index.join(F.broadcast(files), "file").select(
        id_col, F.concat(F.lit(f"{path}/"), "file").alias("file"), "position", "n_bytes", "n_tokens",
        (F.col("base") + F.col("start")).alias("start"),
        F.lit(kind().itemsize).alias("id_bytes"))


def _payloads(stream, positions: list[int], sizes: list[int]) -> list[bytes]:
    """Checked payloads of records of one file; neighbours in one read."""
    first, last = min(positions), max(map(int.__add__, positions, sizes)) + _HEAD + _TAIL
    if last - first <= 2 * (sum(sizes) + 16 * len(sizes)):
        stream.seek(first)
        whole = stream.read(last - first)
        frames = [whole[at - first:at - first + size + 16] for at, size in zip(positions, sizes)]
    else:
        frames = []
        for at, size in zip(positions, sizes):
            stream.seek(at)
            frames.append(stream.read(size + 16))
    payloads = [frame[_HEAD:-_TAIL] for frame in frames]
    if _frame(payloads) != b"".join(frames):
        raise ValueError("a record does not match its length or checksum")
    return payloads


def read_records(index: DataFrame, id_col: str = "doc_id", keep_ids: bool = True) -> DataFrame:
    """Read the records that ``index`` names, in its order, checking each.

    Returns the id, ``start``, ``n_tokens``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers) and, with ``keep_ids``, ``ids``.
    """
    id_type = index.schema[id_col].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, stream = None, None
        for batch in batches:
            files = batch.column(2).to_pylist()
            positions, sizes = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            kind = np.uint16 if len(files) and batch.column(5)[0].as_py() == 2 else np.uint32
            ids: list[np.ndarray] = []
            while len(ids) < len(files):
                begin = end = len(ids)
                while end < len(files) and files[end] == files[begin]:
                    end += 1
                if files[begin] != name:
                    name = files[begin]
                    store, at = open_folder(name)
                    stream = store.open_input_file(at)
                ids += [np.frombuffer(payload, kind).astype("<u4")
                        for payload in _payloads(stream, positions[begin:end], sizes[begin:end])]
            columns = {id_col: batch.column(0), "start": batch.column(1),
                       "n_tokens": pa.array([len(one) for one in ids], pa.int64()),
                       "ids_crc32": pa.array([zlib.crc32(one.tobytes()) for one in ids], pa.int64())}
            if keep_ids:
                columns["ids"] = pa.array([one.astype(np.int32) for one in ids], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return index.select(id_col, "start", "file", "position", "n_bytes", "id_bytes").mapInArrow(
        read, f"`{id_col}` {id_type}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * keep_ids)
