"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed on its own so that a range read finds it. The index
sorts captures by their URL with the host reversed, in compressed blocks of lines; each index file ends
with a sparse directory of its blocks, and a short list names the files' first keys. A lookup searches
the list, then a directory, and reads one block.

Files go to a folder that all executors share, through Arrow's file systems. A lost task leaves files
that no table mentions, so a repeated attempt does no harm.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from scorelens.llm import text_arrays as ta
from scorelens.session import materialize

# Payloads shorter than this are stored again each time they occur.
MIN_SHARED_BYTES = 1000
# Captures in one block of the index.
BLOCK_LINES = 1024
# Captures in one file of the index, about.
SHARD_ROWS = 1 << 16

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as Spark names it."""
    if uri.startswith("file:/"):
        uri = "file://" + "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def url_key(url: str | None) -> str:
    """The URL in lower case with its host reversed, ``com,example)/path?query``; unusual URLs stay as they are."""
    url = (url or "").strip()
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    if not host:
        return url.lower()
    query = f"?{parts.query}" if parts.query else ""
    return (",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + query).lower()


def _record(page: dict, payload: bytes) -> bytes:
    revisit = page["refers_to"] is not None
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Target-URI": " ".join((page["url"] or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    body = _HTTP if revisit else _HTTP + payload
    fields["Content-Length"] = len(body)
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name].removeprefix("<urn:page:").rstrip(">")) if name in fields else None
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    response = fields["WARC-Type"] == "response"
    if response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of page {number('WARC-Record-ID')} does not match its digest")
    return {
        "page_id": number("WARC-Record-ID"),
        "payload_bytes": int(fields["WARC-Payload-Length"]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload": payload if response else None,
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) and return where each lies.

    Null html is an empty payload. Of equal payloads of at least ``MIN_SHARED_BYTES`` bytes, that of the
    largest page_id is stored and the others refer to it. Each task writes one file of its own.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    pages = pages.select("page_id", F.col("url").cast("string"), html)
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary"))).withColumn("size", F.octet_length("html"))
    shared = (
        pages.where(F.col("size") >= MIN_SHARED_BYTES)
        .groupBy("digest", "size")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    shared = materialize(shared.drop("copies"), "archive-shared-payloads")
    refers = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    marked = pages.join(shared, ["digest", "size"], "left").select(
        "page_id", "url", "digest", refers.cast("long").alias("refers_to"), "html"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        store.create_dir(path)
        name, offset, stream = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in ta.portions(batches, 4):
            stream = stream or store.open_output_stream(f"{path}/{name}", compression=None)
            rows = []
            for page in batch.to_pylist():
                record = zlib.compress(_record(page, page["html"].encode()), 4, 31)
                stream.write(record)
                rows.append(
                    {"page_id": page["page_id"], "key": url_key(page["url"]), "file": name, "offset": offset, "length": len(record)}
                )
                offset += len(record)
            yield pa.RecordBatch.from_pylist(rows, schema=_CAPTURE)
        if stream:
            stream.close()

    return materialize(marked.mapInArrow(write, _CAPTURE_SCHEMA), "archive-captures")


_CAPTURE = pa.schema(
    [("page_id", pa.int64()), ("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]
)
_CAPTURE_SCHEMA = "page_id long, key string, file string, offset long, length long"


def _sorted_by_key(rows: DataFrame, shards: int) -> DataFrame:
    return rows.repartitionByRange(shards, "key", "page_id").sortWithinPartitions("key", "page_id")


def write_index(captures: DataFrame, folder: str) -> list[tuple]:
    """Write the index of all captures; return (first key, first page, file, directory's place) per file.

    The list has one entry for each ``SHARD_ROWS`` captures or so, which is what a lookup keeps in memory.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        store.create_dir(path)
        name, offset, directory, lines, stream = f"{uuid.uuid4().hex}.cdx.gz", 0, [], [], None

        def flush() -> None:
            nonlocal offset, lines
            block = zlib.compress("\n".join(map(json.dumps, lines)).encode(), 6, 31)
            stream.write(block)
            directory.append([*lines[0][:2], offset, len(block)])
            offset, lines = offset + len(block), []

        for batch in batches:
            stream = stream or store.open_output_stream(f"{path}/{name}", compression=None)
            columns = [batch.column(c).to_pylist() for c in ("key", "page_id", "file", "offset", "length")]
            for line in zip(*columns):
                lines.append(line)
                if len(lines) == BLOCK_LINES:
                    flush()
        if stream:
            if lines:
                flush()
            tail = zlib.compress(json.dumps(directory).encode(), 6, 31)
            stream.write(tail)
            stream.close()
            row = {"key": directory[0][0], "page_id": directory[0][1], "file": name, "offset": offset, "length": len(tail)}
            yield pa.RecordBatch.from_pylist([row], schema=_CAPTURE)

    shards = captures.count() // SHARD_ROWS + 1
    written = materialize(_sorted_by_key(captures, shards).mapInArrow(write, _CAPTURE_SCHEMA), "archive-index-files")
    return sorted((r["key"], r["page_id"], r["file"], r["offset"], r["length"]) for r in written.collect())


def look_up(requests: DataFrame, index: list[tuple], folder: str) -> DataFrame:
    """Find the capture of every requested (key, page_id); what the index lacks gives no row.

    Requests are sorted like the index, so each of its blocks is read about once.
    """
    shared = requests.sparkSession.sparkContext.broadcast(index)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        shards = shared.value
        at, source, directory, block, lines = None, None, [], None, {}
        for batch in batches:
            found = []
            for key, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shard = bisect.bisect_right(shards, (key, page), key=lambda s: s[:2]) - 1
                if shard < 0:
                    continue
                if shard != at:
                    at, block, source = shard, None, store.open_input_file(f"{path}/{shards[shard][2]}")
                    directory = json.loads(zlib.decompress(source.read_at(shards[shard][4], shards[shard][3]), 31))
                entry = bisect.bisect_right(directory, [key, page], key=lambda d: d[:2]) - 1
                if entry != block:
                    block = entry
                    text = zlib.decompress(source.read_at(directory[entry][3], directory[entry][2]), 31)
                    lines = {(line[0], line[1]): line for line in map(json.loads, text.decode().split("\n"))}
                if (line := lines.get((key, page))) is not None:
                    found.append(dict(zip(("key", "page_id", "file", "offset", "length"), line)))
            yield pa.RecordBatch.from_pylist(found, schema=_CAPTURE)

    ordered = _sorted_by_key(requests.select("key", "page_id"), max(1, len(index)))
    return ordered.mapInArrow(find, _CAPTURE_SCHEMA)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the captures' records back by range and check stored payloads against their digests.

    Gives page_id, payload_bytes, payload_digest, record_type, refers_to and the payload itself, which is
    null for a record that refers to another.
    """
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string()}
    kinds |= {"record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, source = None, None
        for batch in batches:
            ends = np.cumsum(batch.column(4).to_numpy())
            for part in np.split(np.arange(len(ends)), np.flatnonzero(np.diff(ends // ta.BLOCK_BYTES)) + 1):
                records = []
                for row in batch.slice(part[0], len(part)).to_pylist() if len(part) else []:
                    if row["file"] != name:
                        name, source = row["file"], store.open_input_file(f"{path}/{row['file']}")
                    records.append(_parse(zlib.decompress(source.read_at(row["length"], row["offset"]), 31)))
                yield pa.RecordBatch.from_pylist(records, schema=pa.schema(list(kinds.items())))

    ordered = captures.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(
        read,
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary",
    )
