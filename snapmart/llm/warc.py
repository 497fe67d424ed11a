"""WARC archives as a Spark data source, and pages written with repeated payloads as revisits.

In archives written here each record is a gzip member of its own whose header states the
member's length, so a reader takes the record's first bytes, parses its headers, and goes on
to the next record without inflating a payload that filters or columns do not ask for. In
plain archives it seeks past such payloads; other gzip archives have to be inflated to find
the next record, but their unwanted payloads are neither kept nor decoded.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage

from snapmart.llm.graph import stored
from snapmart.session import full_uri, scratch_dir

HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 256 << 20
TOGETHER = 64 << 20  # bytes of small files that one task reads


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, as seen by any machine."""
    if re.match(r"file:/+", path):
        path = re.sub(r"file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path)) if "://" in path else (fs.LocalFileSystem(), path)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(record: bytes) -> bytes:
    """A gzip member with its own compressed and plain length in the header's extra field."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    head = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H2sH", 12, b"sl", 8)
    return head + struct.pack("<II", len(head) + 8 + len(body) + 8, len(record)) + body + struct.pack("<II", zlib.crc32(record), len(record))


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One response, or a revisit that keeps the HTTP headers but not the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if refers_to else payload
    head = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(uri, safe="%/:=&?~#+!$,;'@()*[]") if uri else None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Profile": PROFILE if refers_to else None,
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None) + "\r\n").encode() + block + b"\r\n\r\n"


def parse_headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def header_columns(found: dict[str, str]) -> dict:
    row = {name: found.get(header.lower()) for name, header in HEADERS.items()}
    for name in ("record_id", "refers_to"):
        row[name] = row[name] and row[name].strip("<>")
    row["payload_digest"] = row["payload_digest"] and row["payload_digest"].rpartition(":")[2]
    return row


def read_archive(stream, wanted, with_payload: bool) -> Iterator[dict]:
    """Records of an archive whose headers are wanted, whoever wrote it."""
    start = stream.read(14)
    stream.seek(0)
    if start[:2] != b"\x1f\x8b":
        return read_plain(io.BufferedReader(stream), wanted, with_payload)
    if start[12:] != b"sl":
        return read_plain(gzip.GzipFile(fileobj=stream), wanted, with_payload)
    return read_members(stream, wanted, with_payload)


def _head(stream, first: bytes) -> bytes:
    """A header block up to and with its blank line."""
    lines = [first]
    while lines[-1].strip():
        lines.append(stream.readline())
    return b"".join(lines)


def read_plain(stream, wanted, with_payload: bool) -> Iterator[dict]:
    """Wanted records of plain text. Of HTTP messages the payload is what follows their headers, else it is the whole block."""
    while line := stream.readline():
        if not line.strip():
            continue
        found = parse_headers(_head(stream, line))
        row, rest = header_columns(found), int(found["content-length"])
        if wanted(row):
            http = _head(stream, stream.readline()) if rest and found.get("content-type", "").startswith("application/http") else b""
            rest -= len(http)
            stated = parse_headers(http).get("content-length") if row["record_type"] == "revisit" else None
            row["payload_bytes"] = int(stated) if stated else rest
            row["payload"] = None
            if with_payload and row["record_type"] != "revisit":
                row["payload"], rest = stream.read(rest), 0
                if len(row["payload"]) != row["payload_bytes"]:
                    raise ValueError("an archive ends within a record")
            yield row
        stream.seek(rest, 1)


def read_members(stream, wanted, with_payload: bool) -> Iterator[dict]:
    """Wanted records of an archive written here."""
    while len(start := stream.read(24)) == 24:
        if start[:4] != b"\x1f\x8b\x08\x04" or start[12:14] != b"sl":
            raise ValueError("not an archive with a length in each record's header")
        length, _ = struct.unpack("<II", start[16:24])
        rest = length - 24
        inflate, raw, taken = zlib.decompressobj(-15), b"", 0
        while b"\r\n\r\n" not in raw or b"\r\n\r\n" not in raw.partition(b"\r\n\r\n")[2]:
            piece = stream.read(min(1024, rest - taken))
            if not piece:
                raise ValueError("an archive ends within a record")
            taken += len(piece)
            raw += inflate.decompress(piece)
        head, _, block = raw.partition(b"\r\n\r\n")
        found = parse_headers(head)
        row = header_columns(found)
        if not wanted(row):
            stream.seek(rest - taken, 1)
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        row["payload_bytes"] = int(parse_headers(http)["content-length"])
        row["payload"] = None
        if with_payload and row["record_type"] == "response":
            payload += inflate.decompress(stream.read(rest - taken))
            row["payload"] = payload[: row["payload_bytes"]]
            if len(row["payload"]) != row["payload_bytes"] or digest(row["payload"]) != row["payload_digest"]:
                raise ValueError(f"the payload of {row['record_id']} does not have its stated digest")
        else:
            stream.seek(rest - taken, 1)
        yield row


class Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.path, self.names, self.tests = options["path"], schema.names, []
        self.schema = schema

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over filters on header fields; the rest stays with Spark."""
        for f in filters:
            name = ".".join(getattr(f, "attribute", ()))
            if name in HEADERS and isinstance(f, (EqualTo, In, StringStartsWith, IsNotNull)):
                self.tests.append((name, type(f).__name__, getattr(f, "value", None)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        system, path = file_system(self.path)
        given = system.get_file_info(path)
        listed = [given] if given.type == fs.FileType.File else system.get_file_info(fs.FileSelector(path, recursive=True))
        files = sorted((f.path, f.size) for f in listed if f.path.endswith((".warc", ".warc.gz")))
        out, size = [[]], 0
        for name, n in files:
            if out[-1] and size + n > TOGETHER:
                out.append([])
                size = 0
            out[-1].append(name)
            size += n
        return [Files(x) for x in out]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        checks = {"EqualTo": lambda x, v: x == v, "In": lambda x, v: x in v, "StringStartsWith": lambda x, v: x.startswith(v), "IsNotNull": lambda x, v: True}
        wanted = lambda row: all(row[n] is not None and checks[kind](row[n], v) for n, kind, v in self.tests)
        system, _ = file_system(self.path)
        schema, rows, size = to_arrow_schema(self.schema), [], 0
        for path in partition.paths:
            with system.open_input_file(path) as stream:
                for row in read_archive(stream, wanted, "payload" in self.names):
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if size > 8 << 20 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes rows of record_id, target_uri, payload and refers_to. Files get their final names when all tasks are done."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.date = options.get("date") or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, path = file_system(self.path)
        system.create_dir(path, recursive=True)
        files, out, size = [], None, 0
        try:
            for batch in iterator:
                for name, uri, payload, refers in zip(*(batch[c].to_pylist() for c in ("record_id", "target_uri", "payload", "refers_to"))):
                    if out is None or size > FILE_BYTES:
                        if out:
                            out.close()
                        files.append(f"{path}/{uuid.uuid4().hex}.warc.gz.tmp")
                        out, size = system.open_output_stream(files[-1], compression=None), 0
                    data = member(record(name, uri, payload or b"", refers, self.date))
                    out.write(data)
                    size += len(data)
        finally:
            if out:
                out.close()
        return Written(files)

    def commit(self, messages: list) -> None:
        system, path = file_system(self.path)
        system.create_dir(path, recursive=True)
        for name in [f for m in messages if m for f in m.files]:
            system.move(name, name.removesuffix(".tmp"))

    def abort(self, messages: list) -> None:
        system, _ = file_system(self.path)
        for name in [f for m in messages if m for f in m.files]:
            system.delete_file(name)


class WarcSource(DataSource):
    """``spark.read.format("warc")`` for one archive or a folder of them, subfolders included; a schema without payload spares decoding payloads."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(spark: SparkSession, pages: DataFrame, path: str | None = None, id_col: str = "page_id", uri_col: str = "url", html_col: str = "html", least_bytes: int = 0) -> str:
    """Write one record per page to an archive folder, and return the folder.

    Of pages with the same payload of at least least_bytes, the one with the largest id
    is the response and the others revisit it. A null payload counts as empty and a null
    address is left out. Records are named urn:page:<id>; repeated rows are written as they come.
    path must be a folder that all machines reach, in Spark's default file system unless it
    names another; by default a new one in the scratch folder.
    """
    register(spark)
    path = full_uri(spark, path or scratch_dir(spark, "warc"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("target_uri"), F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload"))
    prints = stored(rows.where(F.length("payload") >= least_bytes).select("id", F.unhex(F.sha1("payload")).alias("print")), "prints")
    repeated = stored(prints.groupBy("print").agg(F.max("id").alias("last"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "repeated")
    revisits = stored(prints.join(repeated, "print").where("id != last").select("id", "last").distinct(), "revisits")
    urn = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    rows.join(revisits, "id", "left").select(urn("id").alias("record_id"), "target_uri", "payload", urn("last").alias("refers_to")).write.format("warc").mode("append").save(path)
    return path
