"""WARC archives with random access.

Some crawlers compress a whole archive as one gzip stream, so no record can be read
without all before it. The normaliser inflates such a stream once, writes every record
as a gzip member of its own, and lists where each begins in an index file beside it.

Archives are written by tasks into a folder that all machines share. A task names its
files after its attempt, and only files of tasks that ended well are listed, so an
attempt that was lost or repeated leaves no trace in the result.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tables import saved
from tablewright.session import run_dir
from tablewright.sources.tables import read_table

PIECE = 1 << 20
_PAGE = "<urn:page:"
FILES = "archive string, index string, records long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _page_urn(page_id: int | None) -> str:
    return f"<{uuid.uuid4().urn}>" if page_id is None else f"{_PAGE}{page_id}>"


def _page_id(urn: str | None) -> int | None:
    return int(urn[len(_PAGE) : -1]) if urn and urn.startswith(_PAGE) else None


def _record(row: dict, date: str) -> Iterator[bytes]:
    """A response with its payload, or a revisit with the same headers and none."""
    payload = (row["html"] or "").encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = row["refers_to"] is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_page_urn(row['page_id'])}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if row["url"]:
        lines.append("WARC-Target-URI: " + re.sub(r"[^\x21-\x7e]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode("utf-8", "surrogatepass")), row["url"]))
    if revisit:
        lines += [f"WARC-Refers-To: {_page_urn(row['refers_to'])}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    yield ("\r\n".join([*lines, f"Content-Length: {len(http) + len(payload)}"]) + "\r\n\r\n").encode() + http
    yield payload
    yield b"\r\n\r\n"


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """`pages` with `refers_to`: for a page whose html, in UTF-8, equals that of a page with
    a smaller `page_id`, the smallest such id, else null. Payloads under `least_bytes` refer
    to none. A null html counts as empty. Pages without an id refer to none, and none to them."""
    html = F.coalesce("html", F.lit(""))
    keyed = pages.withColumn("_digest", F.sha2(html, 256))
    first = keyed.groupBy("_digest").agg(F.min("page_id").alias("_first"))
    repeated = (F.col("_first") < F.col("page_id")) & (F.octet_length(html) >= least_bytes)
    return keyed.join(first, "_digest").withColumn("refers_to", F.when(repeated, F.col("_first"))).drop("_digest", "_first")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write `pages` (`page_id`, `url`, `html`, `refers_to`) as one archive per task, each a
    single gzip stream. Returns the `archive` paths with their number of `records`."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        path, out, n = f"{folder}/crawl-{TaskContext.get().taskAttemptId()}.warc.gz", None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    store, at = _open(path)
                    raw = store.open_output_stream(at, compression=None)
                    out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=6, mtime=0)
                for piece in _record(row, date):
                    out.write(piece)
                n += 1
        if out is not None:
            out.close()
            raw.close()
            yield pa.RecordBatch.from_pydict({"archive": [path], "index": pa.array([None], pa.string()), "records": [n]})

    return saved(pages.select("page_id", "url", "html", "refers_to").mapInArrow(run, FILES), "warc-files")


def read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """The next record's headers by lower-case name, or null at the end of the stream."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith((b"WARC/", b"HTTP/")):
        raise ValueError(f"no record begins with {line[:40]!r}")
    headers = {"": line.decode("latin-1").rstrip()}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


def split_members(source: BinaryIO, target: BinaryIO, index: BinaryIO) -> int:
    """Copy the archive `source`, of any number of gzip members, to `target` with a member
    for each record. `index` gets a line of JSON for each: id, type, offset and length.
    Records pass through in pieces. Returns their number."""
    stream, n = gzip.GzipFile(fileobj=source), 0
    while headers := read_headers(stream):
        start, left = target.tell(), int(headers["content-length"])
        with gzip.GzipFile(fileobj=target, mode="wb", compresslevel=6, mtime=0) as member:
            names = "".join(f"{'-'.join(p.upper() if p in ('warc', 'id', 'uri') else p.capitalize() for p in k.split('-'))}: {v}\r\n" for k, v in headers.items() if k)
            member.write(f"{headers['']}\r\n{names}\r\n".encode())
            while left:
                if not (piece := stream.read(min(left, PIECE))):
                    raise EOFError("the archive ends within a record")
                member.write(piece)
                left -= len(piece)
            member.write(b"\r\n\r\n")
        line = {"id": headers.get("warc-record-id"), "type": headers.get("warc-type"), "offset": start, "length": target.tell() - start}
        index.write(json.dumps(line).encode() + b"\n")
        n += 1
    return n


def _one_per_task(archives: DataFrame) -> DataFrame:
    """`archives` over as many tasks. Without a number of partitions, adaptive execution would
    merge so few bytes of paths into one task, which then had to read every archive."""
    return archives.repartitionByRange(max(1, archives.count()), "archive")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each `archive` with a gzip member per record and an index beside it, both in
    `folder`. Returns `archive`, `index` and the number of `records`."""

    def run(batches):
        for batch in batches:
            for at, path in enumerate(batch["archive"].to_pylist()):
                made = f"{folder}/records-{TaskContext.get().taskAttemptId()}-{at}.warc.gz"
                (store, source), (out, target), (_, index) = _open(path), _open(made), _open(made + ".index")
                with store.open_input_stream(source, compression=None) as a, out.open_output_stream(target, compression=None) as b, out.open_output_stream(index, compression=None) as c:
                    n = split_members(a, b, c)
                yield pa.RecordBatch.from_pydict({"archive": [made], "index": [made + ".index"], "records": [n]})

    return saved(_one_per_task(archives.select("archive")).mapInArrow(run, FILES), "warc-files")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of normalised archives, each read at the place its index gives: `page_id`,
    `payload_bytes`, `payload_digest` (base32 SHA-1), `record_type` and `refers_to`.

    A response whose payload doesn't match its digest is an error."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    names = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(raw: bytes) -> dict:
        stream = gzip.GzipFile(fileobj=pa.BufferReader(raw))
        headers, http = read_headers(stream), read_headers(stream)
        digest, size = headers["warc-payload-digest"].removeprefix("sha1:"), int(http["content-length"])
        if headers["warc-type"] == "response":
            sha = hashlib.sha1()
            left = size
            while piece := stream.read(min(left, PIECE)):
                sha.update(piece)
                left -= len(piece)
            if left or base64.b32encode(sha.digest()).decode() != digest:
                raise ValueError(f"damaged payload in {headers['warc-record-id']}")
        return {"page_id": _page_id(headers["warc-record-id"]), "payload_bytes": size, "payload_digest": digest, "record_type": headers["warc-type"], "refers_to": _page_id(headers.get("warc-refers-to"))}

    def run(batches):
        for batch in batches:
            for archive, index in zip(batch["archive"].to_pylist(), batch["index"].to_pylist(), strict=True):
                (store, path), (_, listed) = _open(archive), _open(index)
                with store.open_input_file(path) as data, store.open_input_stream(listed, compression=None) as lines:
                    found = []
                    for line in map(json.loads, io.BufferedReader(lines)):
                        data.seek(line["offset"])
                        found.append(read(data.read(line["length"])))
                        if len(found) == 1000:
                            yield pa.RecordBatch.from_pylist(found, names)
                            found = []
                    yield pa.RecordBatch.from_pylist(found, names)

    return _one_per_task(archives.select("archive", "index")).mapInArrow(run, schema)


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive `pages`, normalise the archives, and read every record back."""
    folder = run_dir(spark, "warc")
    store, path = _open(folder)
    store.create_dir(path)
    pages = mark_revisits(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return read_archives(normalise_archives(write_archives(pages, folder), folder))
