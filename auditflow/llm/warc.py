"""Web archives of captured pages, and one index over all of them.

Each task writes an archive file and its captures in the order of URL key
and time: a sorted run. The runs' slices of each key range are merged with a
loser tree, which gives the capture history of every URL in global order.
Archives are read through that index.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.llm.storage import open_folder
from auditflow.session import run_folder

INDEX = ("url_key string, captured_at string, page_id long, file string, position long, length long")
_DEFAULT_PORT = re.compile(r":(80|443)?$")


def url_key(url: str | None) -> str:
    """Sort key of a URL: host parts from the right, then path and query.
    Scheme, ``www.``, default ports, fragments and the host's case don't count."""
    try:
        parts = urlsplit(url or "")
        host = _DEFAULT_PORT.sub("", parts.netloc.rpartition("@")[2].lower()).removeprefix("www.")
    except ValueError:
        return url or ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (parts.query and "?" + parts.query)


class LoserTree:
    """Merge sorted runs; each step replays one path of the tournament.

    ``runs`` are iterators of comparable rows. Inner nodes hold the loser of
    their match, the winner is at the top.
    """

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * max(1, len(runs))
        for run in range(len(runs)):
            self._replay(run)

    def _before(self, a: int, b: int) -> bool:
        """Exhausted runs come last; equal rows in the order of their runs."""
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None and (self.heads[a] is not None or a < b)
        return (self.heads[a], a) < (self.heads[b], b)

    def _replay(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node:
            held = self.losers[node]
            if held < 0:  # the first to arrive waits for its opponent
                self.losers[node] = winner
                return
            if self._before(held, winner):
                self.losers[node], winner = winner, held
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (row := self.heads[top := self.losers[0]]) is not None:
            yield row
            self.heads[top] = next(self.runs[top], None)
            self._replay(top)


def _record(page_id, url: str | None, when: str, payload: bytes, digest: str, response_id, level: int) -> bytes:
    """One gzip member: the capture, or a revisit that repeats no payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
              "WARC-Date": when, "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or ""),
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if response_id is not None:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{response_id}>", "WARC-Profile":
                   "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        payload = b""
    fields["Content-Length"] = str(len(http) + len(payload))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + http + payload + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, path: str | None = None, captured_at: str | None = None,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 0, level: int = 1) -> DataFrame:
    """Write one record per page to WARC files and return their merged index.

    Of equal payloads of at least ``least_bytes``, the page with the largest
    id is stored as response and the others as revisits of it; smaller ones
    are all stored. ``captured_at`` names a column with capture times; without
    it all pages carry the time of this call. Null html is an empty payload,
    a null url an empty one; rows without an id are always responses; rows
    with equal ids and payloads are too. Other columns are ignored.
    """
    spark = pages.sparkSession
    path = path or run_folder(spark, "archives")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    when = F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'") if captured_at else F.lit(now)
    html = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(when, F.lit(now)).alias("when"), html.alias("payload"),
                        F.sha1(html).alias("digest"))
    stored = rows.groupBy("digest").agg(F.max("page_id").alias("response_id"))
    stored = stored.withColumnRenamed("digest", "stored_digest")
    linked = rows.join(stored, F.col("digest") == F.col("stored_digest")).select(
        "page_id", "url", "when", "payload", "digest",
        F.when((F.octet_length("payload") >= least_bytes) & (F.col("page_id") < F.col("response_id")),
               F.col("response_id")).alias("response_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, stream, position, run = f"{uuid.uuid4().hex}.warc.gz", None, 0, []
        for batch in batches:
            if stream is None:
                store, root = open_folder(path)
                store.create_dir(root, recursive=True)
                stream = store.open_output_stream(f"{root}/{file}", compression=None)
            for page_id, url, when, payload, digest, response_id in zip(
                    *(column.to_pylist() for column in batch.columns)):
                digest = base64.b32encode(bytes.fromhex(digest)).decode()
                record = _record(page_id, url, when, payload, digest, response_id, level)
                stream.write(record)
                run.append((url_key(url), when, page_id, file, position, len(record)))
                position += len(record)
        if stream is not None:
            stream.close()
        run.sort(key=_order)
        yield _index_batch(run)

    linked.mapInArrow(write, INDEX).write.parquet(f"{path}/runs")
    return merge_runs(spark.read.parquet(f"{path}/runs")).withColumn(
        "file", F.concat(F.lit(f"{path}/"), "file"))


def _order(row: tuple) -> tuple:
    key, when, page_id, file, position, _ = row
    return key, when, page_id is not None, page_id or 0, file, position


def _index_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
    columns = list(zip(*rows)) or [()] * len(kinds)
    names = [field.split()[0] for field in INDEX.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge sorted runs (one per ``file``) into one order over all captures.

    Ranges of the whole key are dealt out, so that the history of a URL with
    very many captures spans several tasks.
    """
    keys = ["url_key", "captured_at", "page_id", "file", "position"]
    dealt = runs.repartitionByRange(*keys).sortWithinPartitions("file", *keys)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                slices.setdefault(row[3], []).append((_order(row), row))
        out = []
        for _, row in LoserTree([iter(rows) for rows in slices.values()]):
            out.append(row)
            if len(out) == 10_000:
                yield _index_batch(out)
                out = []
        yield _index_batch(out)

    return dealt.mapInArrow(merge, INDEX)


def _header(text: bytes) -> dict[str, str]:
    return {name.lower(): value.strip() for name, _, value
            in (line.partition(":") for line in text.decode().split("\r\n")[1:])}


def _page_number(uri: str | None) -> int | None:
    return int(digits) if (digits := (uri or "").removeprefix("<urn:page:").rstrip(">")) else None


def parse_record(packed: bytes) -> dict:
    """Page, payload size and digest, type and target of one stored record."""
    head, _, block = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    fields = _header(head)
    http, _, body = block[:int(fields["content-length"])].partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and base64.b32encode(hashlib.sha1(body).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
    return {"page_id": _page_number(fields["warc-record-id"]),
            "payload_bytes": int(_header(http)["content-length"]), "payload_digest": digest,
            "record_type": fields["warc-type"], "refers_to": _page_number(fields.get("warc-refers-to")),
            "url": fields["warc-target-uri"], "payload": body}


def read_archives(index: DataFrame, keep: tuple[str, ...] = ("url", "payload")) -> DataFrame:
    """Read the captures that ``index`` names: ``page_id``, ``payload_bytes``,
    ``payload_digest`` (base32 SHA-1), ``record_type``, ``refers_to`` and the
    columns in ``keep``; a revisit's ``payload`` is empty."""
    kinds = {"page_id": "long", "payload_bytes": "long", "payload_digest": "string", "record_type": "string",
             "refers_to": "long", "url": "string", "payload": "binary"}
    names = [name for name in kinds if name not in ("url", "payload") or name in keep]
    arrow = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = sorted(enumerate(zip(*(column.to_pylist() for column in batch.columns))), key=lambda x: x[1])
            found: list = [None] * len(places)
            name, stream = None, None
            for row, (file, position, length) in places:
                if file != name:
                    store, at = open_folder(file)
                    name, stream = file, store.open_input_file(at)
                stream.seek(position)
                record = parse_record(stream.read(length))
                found[row] = [record[column] for column in names]
            columns = list(zip(*found)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, arrow[kinds[n]]) for c, n in zip(columns, names)], names=names)

    return index.select("file", "position", "length").mapInArrow(
        read, ", ".join(f"{name} {kinds[name]}" for name in names))
