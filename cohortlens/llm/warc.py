"""Web archives written and read as a table of payload chunks."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_END = "\r\n"

#: size and digest tell what of the payload was seen up to and including a chunk.
CHUNKS = "record_id bigint, uri string, chunk int, last boolean, size bigint, digest string, data binary"
RECORDS = "record_type string, refers_to bigint"


def base32_sha1(state) -> str:
    return base64.b32encode(state.digest()).decode()


def _batches(rows: Iterator[dict], schema: pa.Schema, weight: str) -> Iterator[pa.RecordBatch]:
    """Arrow batches of a bounded number of payload bytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[weight] or b"") + 200
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


_CHUNK_FIELDS = [
    ("record_id", pa.int64()), ("uri", pa.string()), ("chunk", pa.int32()), ("last", pa.bool_()),
    ("size", pa.int64()), ("digest", pa.string()), ("data", pa.binary()),
]


def chunk_records(
    pages: DataFrame, id_column: str = "page_id", uri_column: str = "url", payload_column: str = "html", with_data: bool = True
) -> DataFrame:
    """Payloads as rows of record id and chunk number, each of at most ``CHUNK_BYTES``.

    Null payloads are empty, and an empty one has one chunk. Each row carries the size
    and the base32 SHA-1 of the payload up to its end, so that the last one has those
    of the whole, which ``payload_digest`` and ``payload_size`` repeat on every chunk.
    ``source_row`` tells rows with the same id apart.
    """
    schema = pa.schema([*_CHUNK_FIELDS, ("payload_size", pa.int64()), ("payload_digest", pa.string()), ("source_row", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for record, uri, payload in zip(*batch.columns, strict=True):
                number += 1
                whole = memoryview(payload.as_buffer() or b"")
                full, state = base32_sha1(hashlib.sha1(whole)), hashlib.sha1()
                for chunk, at in enumerate(range(0, max(1, len(whole)), CHUNK_BYTES)):
                    data = whole[at : at + CHUNK_BYTES]
                    state.update(data)
                    end = at + len(data)
                    yield {
                        "record_id": record.as_py(), "uri": uri.as_py(), "chunk": chunk, "last": end == len(whole), "size": end,
                        "digest": base32_sha1(state), "data": bytes(data) if with_data else None,
                        "payload_size": len(whole), "payload_digest": full, "source_row": number,
                    }

    source = pages.select(F.col(id_column).cast("bigint"), F.col(uri_column).cast("string"), F.col(payload_column).cast("binary"))
    return source.mapInArrow(
        lambda batches: _batches(rows(batches), schema, "data"),
        f"{CHUNKS}, payload_size bigint, payload_digest string, source_row bigint",
    )


def _originals(chunks: DataFrame, least_bytes: int) -> DataFrame:
    """For each record whose payload an earlier one has: the smallest id with that payload."""
    records = chunks.where("last and payload_size >= %d" % least_bytes).select("record_id", "payload_digest", "payload_size").distinct()
    first = records.groupBy("payload_digest", "payload_size").agg(F.min("record_id").alias("refers_to"))
    return records.join(first, ["payload_digest", "payload_size"]).where("record_id <> refers_to").drop("payload_size")


def _framed(row: dict, date: str) -> Iterator[str | bytes]:
    """The text rows of one chunk; the writer ends each with a line break.

    A response's block is an HTTP message in chunked transfer coding, which ends each
    chunk with the very line break that the writer adds.
    """
    if row["chunk"] == 0:
        revisit, size = row["refers_to"] is not None, row["payload_size"]
        head = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n" + ("" if revisit else "Transfer-Encoding: chunked\r\n")
        whole, rest = divmod(size, CHUNK_BYTES)
        framing = sum(n * (len(f"{k:x}") + 4 + k) for n, k in ((whole, CHUNK_BYTES), (int(rest > 0), rest))) + 5
        fields = {
            "WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": f"<urn:record:{row['record_id']}>",
            "WARC-Date": date,
            "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in row["uri"] or "") or None,
            "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
            "X-Payload-Length": size,
            "WARC-Refers-To": f"<urn:record:{row['refers_to']}>" if revisit else None,
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(head) + 2 + (0 if revisit else framing),
        }
        yield "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
        yield head
    if row["refers_to"] is None and row["data"]:
        yield f"{len(row['data']):x}\r\n".encode() + row["data"]
    if row["last"]:
        if row["refers_to"] is None:
            yield "0\r\n"
        yield "\r\n"


def write_archive(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    uri_column: str = "url",
    payload_column: str = "html",
    least_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one WARC record per row into gzipped archives in the new folder ``path``.

    Of records with equal payloads of at least ``least_bytes``, the one with the
    smallest id is a response; the others revisit it and hold no payload. Archives are
    written by Spark, so the folder may be in any store it knows. A record without an
    id is a response, a null url is left out, an empty table gives an empty folder.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    names = {"id_column": id_column, "uri_column": uri_column, "payload_column": payload_column}
    earlier = _originals(chunk_records(pages, **names, with_data=False), least_bytes)
    rows = chunk_records(pages, **names).join(earlier, ["record_id", "payload_digest"], "left")
    schema = pa.schema([("value", pa.binary())])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for i in range(batch.num_rows) for line in _framed(batch.slice(i, 1).to_pylist()[0], stamp))
        yield from _batches(({"value": x.encode() if isinstance(x, str) else x} for x in lines), schema, "value")

    ordered = rows.sortWithinPartitions("record_id", "source_row", "chunk")
    text = ordered.mapInArrow(render, "value binary").select(F.col("value").cast("string"))
    text.write.option("compression", "gzip").option("lineSep", _END).text(path)


class _Reader:
    """Turns the lines of archives into chunk rows, holding one chunk at a time."""

    def __init__(self, with_data: bool):
        self.with_data = with_data

    def _fields(self, lines: Iterator[bytes]) -> dict[str, str]:
        found = {}
        while line := next(lines):
            name, _, value = line.decode().partition(": ")
            found[name.lower()] = value
        return found

    def rows(self, lines: Iterator[bytes]) -> Iterator[dict]:
        for line in lines:
            if line == b"WARC/1.1":
                yield from self._record(self._fields(lines), lines)

    def _record(self, head: dict[str, str], lines: Iterator[bytes]) -> Iterator[dict]:
        number = lambda name: int(head[name].strip("<>").rpartition(":")[2]) if "None" not in head.get(name, "None") else None
        row = {
            "record_id": number("warc-record-id"), "uri": head.get("warc-target-uri"), "chunk": 0, "last": True, "size": 0,
            "digest": "", "data": None, "record_type": head["warc-type"], "refers_to": number("warc-refers-to"),
        }
        coded = "transfer-encoding" in self._fields(lines)
        if not coded:
            yield row | {"size": int(head["x-payload-length"]), "digest": head["warc-payload-digest"].removeprefix("sha1:")}
            return
        state, before = hashlib.sha1(), None
        while size := int(next(lines), 16):
            data = next(lines)
            parts, held = [data], len(data)
            while held < size:  # the payload itself has line breaks
                data = next(lines)
                parts += [b"\r\n", data]
                held += 2 + len(data)
            if before:
                yield before
            data = b"".join(parts)
            state.update(data)
            total, chunk = (before["size"], before["chunk"] + 1) if before else (0, 0)
            before = row | {"chunk": chunk, "last": False, "size": total + size, "digest": base32_sha1(state), "data": data if self.with_data else None}
        yield (before or row | {"digest": base32_sha1(state), "data": b"" if self.with_data else None}) | {"last": True}


def read_archive(spark: SparkSession, path: str, with_data: bool = True) -> DataFrame:
    """The chunk table of the archives that :func:`write_archive` left in ``path``.

    One row per chunk, in :data:`CHUNKS` and :data:`RECORDS`; sizes and digests of
    responses are worked out from the payload as it streams by, those of revisits are
    the recorded ones of the whole payload. An archive is read by one task, a chunk at
    a time.
    """
    schema = pa.schema([*_CHUNK_FIELDS, ("record_type", pa.string()), ("refers_to", pa.int64())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (value.as_py() for batch in batches for value in batch.column(0))
        yield from _batches(_Reader(with_data).rows(lines), schema, "data")

    text = spark.read.option("lineSep", _END).schema("value string").text(path)
    return text.select(F.col("value").cast("binary")).mapInArrow(parse, f"{CHUNKS}, {RECORDS}")
