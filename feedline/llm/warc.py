"""WARC archives of web pages: one gzip member per record, written and read in sequence.

A page whose payload another page holds as well is archived as a revisit, which names that
page's record instead of repeating the payload. Reading decompresses member by member,
frames each record by its Content-Length and checks its digests.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.tables import small, stored
from feedline.session import run_dir

GZIP, READ, BATCH = 31, 1 << 20, 16 << 20
#: Field with the base64 form of a URL that a header line cannot hold as it is.
ORIGINAL_URL = "X-Original-URL"
#: Names by which Spark knows stores that Arrow calls otherwise.
SCHEMES = {"s3a://": "s3://", "s3n://": "s3://"}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def located(uri: str) -> tuple[FileSystem, str]:
    """The store and the path in it that ``uri`` names."""
    for ours, theirs in SCHEMES.items():
        uri = uri.replace(ours, theirs, 1) if uri.startswith(ours) else uri
    return FileSystem.from_uri(uri)


def _headers(first: str, fields: dict[str, str | int | None]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]
    return "\r\n".join(lines).encode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response with its payload, or a revisit with only its HTTP header."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    plain = url is None or url == url.strip() and url.isprintable()
    head = _headers("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date,
        "WARC-Target-URI": None if url is None else url if plain else quote(url, safe=":/?#[]@!$&'()*+,;=~%"),
        ORIGINAL_URL: None if url is None or plain else base64.b64encode(url.encode()).decode(),
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)})
    packed = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return packed.compress(head + block + b"\r\n\r\n") + packed.flush()


def write_archives(pages: DataFrame, date: str, archive_bytes: int = 1 << 30, page_id: str = "page_id",
                   url: str = "url", html: str = "html") -> DataFrame:
    """Archive every page in the shared folder; return the archives as (path, records).

    Of equal payloads, the page with the largest id keeps it and the others revisit it. A null
    payload counts as empty, a null URL is left out and a null id is kept as none; pages that
    share the largest id are all responses. Archives are closed once they reach
    ``archive_bytes``. Every attempt of a task writes files of its own, and only those of
    finished ones are returned.
    """
    folder = run_dir(pages.sparkSession, "archives")
    pages = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    key = F.sha1(F.col("html"))
    same = pages.groupBy(key.alias("key")).agg(F.max("id").alias("last"), F.count("*").alias("n")).where("n > 1")
    same = stored(same.select("key", "last"), "payloads")
    linked = pages.withColumn("key", key).join(small(same), "key", "left")
    linked = linked.select("id", "url", "html", F.when(~F.col("id").eqNullSafe(F.col("last")), F.col("last")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = located(folder)
        path, out, records = "", None, 0
        done: list[tuple[str, int]] = []
        for batch in batches:
            for page, link, text, refers in zip(*(c for c in batch.columns)):
                if out is None:
                    path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(path, compression=None)
                out.write(record(page.as_py(), link.as_py(), text.as_py().encode(), refers.as_py(), date))
                records += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    done, out = [*done, (path, records)], None
        if out is not None:
            out.close()
            done.append((path, records))
        names = [f"{folder}/{p.rpartition('/')[2]}" for p, _ in done]
        yield pa.record_batch({"path": pa.array(names, pa.string()), "records": pa.array([n for _, n in done], pa.int64())})

    return stored(linked.mapInArrow(write, "path string, records long"), "archives")


def members(source: BinaryIO) -> Iterator[bytes]:
    """The decompressed gzip members of a file, one after the other."""
    waiting, member, parts = b"", zlib.decompressobj(GZIP), []
    while data := waiting or source.read(READ):
        parts.append(member.decompress(data))
        waiting = member.unused_data
        if member.eof:
            yield b"".join(parts)
            member, parts = zlib.decompressobj(GZIP), []
    if parts:  # even if nothing could be decompressed yet
        raise ValueError("the archive ends inside a record")


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page(reference: str | None) -> int | None:
    number = (reference or "").rpartition(":")[2].rstrip(">")
    return int(number) if number else None


def parse(member: bytes) -> dict:
    """Fields and payload of one record; raises ValueError if its length or a digest is wrong."""
    head, _, rest = member.partition(b"\r\n\r\n")
    warc = _fields(head)
    size = int(warc["content-length"])
    block = rest[:size]
    if len(block) < size or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record {warc.get('warc-record-id')} is not as long as it says")
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = warc["warc-type"] == "revisit"
    wanted = warc["warc-payload-digest"].removeprefix("sha1:")
    if digest(block) != warc["warc-block-digest"].removeprefix("sha1:") or not revisit and digest(payload) != wanted:
        raise ValueError(f"record {warc.get('warc-record-id')} does not match its digest")
    original = warc.get(ORIGINAL_URL.lower())
    url = warc.get("warc-target-uri") if original is None else base64.b64decode(original).decode()
    return {"page_id": _page(warc["warc-record-id"]), "url": url, "record_type": warc["warc-type"],
            "refers_to": _page(warc.get("warc-refers-to")), "payload_digest": wanted,
            "payload_bytes": int(_fields(http)["content-length"]), "payload": None if revisit else payload}


RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def read_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """Every record of the archives at ``path``, one task per archive.

    ``payload`` is null for revisits; their digest and size are those of the payload they refer to.
    A damaged archive, or one with another number of ``records`` than was written, stops the read.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, records in ((p.as_py(), n.as_py()) for b in batches for p, n in zip(*b.columns)):
            files, name = located(path)
            rows, size, found = [], 0, 0
            with files.open_input_stream(name, compression=None) as source:
                for member in members(source):
                    rows.append(parse(member))
                    size += len(member)
                    found += 1
                    if size >= BATCH:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, size = [], 0
            if found != records:
                raise ValueError(f"{path} holds {found} records instead of {records}")
            yield pa.RecordBatch.from_pylist(rows, RECORD)

    paths = archives.select("path", "records")
    return paths.repartition(max(1, paths.count()), "path").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary")
