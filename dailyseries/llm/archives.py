"""Web archives in seekable Zstandard bundles.

A bundle holds WARC records in independent frames of many records each. After the
last frame come two skippable frames: an index from record identifier to frame and
offset inside the unpacked frame, and the seek table of the Zstandard seekable
format. One record is read by unpacking one frame; plain Zstandard tools read the
whole file as an ordinary ``.warc.zst``.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.llm.common import read, written
from dailyseries.session import new_work_path

FRAME_BYTES = 1 << 20  # unpacked size from which a frame is closed
BUNDLE_BYTES = 256 << 20  # payload bytes from which a task starts a new bundle
INDEX_MAGIC, TABLE_MAGIC, SEEKABLE = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest_of(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(name: str) -> str:
    """A record identifier that reruns repeat."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}"


def record(name: str, url: str | None, date: str, payload: bytes, digest: str, first: str | None) -> bytes:
    """One WARC record. ``first`` names the response that a revisit repeats.

    A revisit keeps the HTTP header with the payload's length but no payload.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if first is None else b"")
    target = "".join((url or "urn:none").split())
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <{record_id(name)}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
    ]
    if first is not None:
        head += [f"WARC-Refers-To: <{record_id(first)}>", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Writes records to a stream as a seekable bundle."""

    def __init__(self, out: io.IOBase) -> None:
        self.out, self.frames, self.index = out, [], {}
        self.parts, self.size = [], 0
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, key: str, data: bytes) -> None:
        self.index[key] = (len(self.frames), self.size)
        self.parts.append(data)
        self.size += len(data)
        if self.size >= FRAME_BYTES:
            self.flush()

    def flush(self) -> None:
        if self.parts:
            packed = self.packer.compress(b"".join(self.parts))
            self.out.write(packed)
            self.frames.append((len(packed), self.size))
            self.parts, self.size = [], 0

    def close(self) -> None:
        self.flush()
        index = zstandard.ZstdCompressor().compress(json.dumps(self.index).encode())
        self.out.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        self.frames.append((8 + len(index), 0))
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        foot = struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", TABLE_MAGIC, len(table) + len(foot)) + table + foot)


class BundleReader:
    """Reads records of a bundle by identifier, or frame by frame."""

    def __init__(self, source) -> None:
        self.source = source
        source.seek(0, 2)
        end = source.tell()
        source.seek(end - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE:
            raise ValueError("not a seekable bundle")
        source.seek(end - 9 - 8 * count)
        sizes = list(struct.iter_unpack("<II", source.read(8 * count)))
        self.frames, at = [], 0
        for packed, unpacked in sizes:
            self.frames.append((at, packed, unpacked))
            at += packed
        start, size, _ = self.frames.pop()
        source.seek(start + 8)
        self.index = json.loads(zstandard.ZstdDecompressor().decompress(source.read(size - 8)))

    def frame(self, number: int) -> bytes:
        start, packed, unpacked = self.frames[number]
        self.source.seek(start)
        return zstandard.ZstdDecompressor().decompress(self.source.read(packed), max_output_size=unpacked)

    def record(self, key: str) -> tuple[dict[str, str], bytes]:
        """Headers and payload of one record, from its frame alone."""
        frame, offset = self.index[key]
        return parse(self.frame(frame), offset)[:2]

    def records(self) -> Iterator[tuple[str, dict[str, str], bytes]]:
        """Every record, with its key, in the order written."""
        last, data = -1, b""
        for key, (frame, offset) in self.index.items():
            if frame != last:
                last, data = frame, self.frame(frame)
            yield key, *parse(data, offset)[:2]


def parse(data: bytes, offset: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, payload and end of the record at an offset.

    ``Payload-Length`` among the headers is the length the HTTP header gives.
    """
    end = data.index(b"\r\n\r\n", offset)
    lines = data[offset:end].decode().split("\r\n")
    head = dict(line.split(": ", 1) for line in lines[1:])
    start, size = end + 4, int(head["Content-Length"])
    http = data.index(b"\r\n\r\n", start) + 4
    fields = dict(line.split(": ", 1) for line in data[start : http - 4].decode().split("\r\n")[1:])
    head["Payload-Length"] = fields["Content-Length"]
    return head, data[http : start + size], start + size + 4


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as bundles; return (path, records) of each.

    Of pages with equal html the one with the smallest page_id is a response and the
    others revisit it. Null html counts as empty; a row without page_id is a revisit
    where its group has one with. Rows that repeat that page_id are responses too.
    ``folder`` must be open to all executors. A task that runs again writes a new
    file, and only the files of finished tasks are listed, so a lost executor does no
    harm.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("same"))
    first = rows.groupBy("same").agg(F.min("page_id").alias("first"))
    rows = rows.join(first, "same").select("page_id", "url", "html", "first")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out = path = writer = None
        payloads = count = 0
        for batch in batches:
            for page, url, html, first in zip(*(batch[c].tolist() for c in ("page_id", "url", "html", "first"))):
                if writer is None:
                    path = f"pages-{uuid.uuid4().hex}.warc.zst"
                    out = store.open_output_stream(f"{base}/{path}", compression=None)
                    writer, payloads, count = BundleWriter(out), 0, 0
                payload = html.encode("utf-8", "replace")
                page, first = (None if pd.isna(x) else int(x) for x in (page, first))
                revisited = None if page == first else f"page:{first}"
                key = f"{count}:{'' if page is None else page}:{'' if revisited is None else first}"
                writer.add(key, record(f"page:{page}", url, date, payload, digest_of(payload), revisited))
                payloads, count = payloads + len(payload), count + 1
                if payloads >= BUNDLE_BYTES:
                    writer.close()
                    out.close()
                    writer = None
                    yield pd.DataFrame({"path": [path], "records": [count]})
        if writer is not None:
            writer.close()
            out.close()
            yield pd.DataFrame({"path": [path], "records": [count]})

    return written(rows.mapInPandas(run, "path string, records long"), "archive-list")


def read_archives(bundles: DataFrame, folder: str) -> DataFrame:
    """What the bundles hold: a row per record, its digest and length as archived.

    A response's payload is read and must match its digest.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"]:
                rows = []
                with store.open_input_file(f"{base}/{path}") as source:
                    for key, head, payload in BundleReader(source).records():
                        _, page, first = key.split(":")
                        digest, kind = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"]
                        if kind == "response" and digest_of(payload) != digest:
                            raise ValueError(f"damaged record {key} in {path}")
                        row = (page, int(head["Payload-Length"]), digest, kind, first, head["WARC-Target-URI"], path)
                        rows.append(tuple(None if x == "" else x for x in row))
                out = pd.DataFrame(rows, columns=SCHEMA_NAMES)
                out[["page_id", "refers_to"]] = out[["page_id", "refers_to"]].astype("Int64")
                yield out

    tasks = max(1, bundles.count())
    return bundles.repartition(tasks, "path").select("path").mapInPandas(run, SCHEMA)


SCHEMA_NAMES = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "path"]
SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, path string"
)


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages and list what the archives hold."""
    folder = new_work_path(spark, "archives")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    return read_archives(write_archives(read(spark, data_dir, "pages"), folder), folder)
