"""Web archives (WARC files) as a Spark data source, and pages stored in them.

A read plans the files of a folder into partitions of similar size. Conditions on headers, such as
the type of a record or its address, go to the source as an option. They are decided once a record's
headers are parsed, and the payloads of other records are skipped, as are all payloads if the column
``payload`` is not asked for. Members of a compressed archive that state their length, as those
written here do, are skipped without being inflated.

The source doesn't take conditions from Spark's filters: Spark 4.1 keeps those given to a Python
source with the table, where they also hold for other queries on the same DataFrame.

A write gives every task files of its own. Only the files that its list of finished files names
belong to an archive folder, so what a lost executor leaves behind is never read.
"""

from __future__ import annotations

import io
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowrank.session import work_dir
from flowrank.sources.tables import read_table

#: Columns made from a record's headers, under the names of the headers.
HEADER_COLUMNS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "record_date": "warc-date",
    "target_uri": "warc-target-uri", "content_type": "content-type", "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to"}
SCHEMA = (", ".join(f"{c} string" for c in HEADER_COLUMNS)
          + ", headers map<string,string>, http_headers map<string,string>, payload binary")
#: Bytes of archive files per partition, payload bytes per batch, and bytes after which a new file begins.
PARTITION_BYTES, BATCH_BYTES, FILE_BYTES = 128 << 20, 8 << 20, 1 << 30
#: Equal payloads of at least this size are stored once.
REVISIT_BYTES = 100

_LIST = "_finished-"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _place(path: str) -> tuple[pf.FileSystem, str]:
    return pf.FileSystem.from_uri(path)


def archive_files(path: str) -> list[tuple[str, int]]:
    """Archive files of a folder, or the one file, with their sizes."""
    fs, where = _place(path)
    if fs.get_file_info(where).type == pf.FileType.File:
        return [(where, fs.get_file_info(where).size)]
    found = {i.base_name: i for i in fs.get_file_info(pf.FileSelector(where, recursive=False)) if i.is_file}
    lists = [i.path for name, i in found.items() if name.startswith(_LIST)]
    names = [n for p in lists for n in json.loads(fs.open_input_file(p).read())] if lists else [
        n for n in found if n.endswith((".warc", ".warc.gz"))]
    return sorted((found[n].path, found[n].size) for n in names)


class _Member:
    """One member of a compressed archive, inflated as far as it is read."""

    def __init__(self, file: BinaryIO) -> None:
        self.file, self.start, self.length = file, file.tell(), None
        head = file.read(12)
        if len(head) == 12 and head[3] & 4:
            extra = file.read(struct.unpack("<H", head[10:])[0])
            while len(extra) >= 4:
                name, size = extra[:2], struct.unpack("<H", extra[2:4])[0]
                if name == b"sl" and size == 8:
                    self.length = struct.unpack("<I", extra[4:8])[0]
                extra = extra[4 + size:]
        file.seek(self.start)
        self.inflate, self.ready = zlib.decompressobj(31), b""

    def _more(self) -> bool:
        if self.inflate.eof:
            return False
        data = self.file.read(16384)
        if not data:
            raise ValueError("the archive ends inside a compressed record")
        self.ready += self.inflate.decompress(data)
        return True

    def readline(self) -> bytes:
        while b"\n" not in self.ready and self._more():
            pass
        line, end, self.ready = self.ready.partition(b"\n")
        return line + end

    def read(self, n: int) -> bytes:
        parts, self.ready = [self.ready], b""
        size = len(parts[0])
        while size < n and self._more():
            parts.append(self.ready)
            size += len(self.ready)
            self.ready = b""
        data = b"".join(parts)
        self.ready = data[n:]
        return data[:n]

    def close(self) -> None:
        """Go to the next member."""
        if self.length is None:
            while self._more():
                self.ready = b""
            self.file.seek(-len(self.inflate.unused_data), io.SEEK_CUR)
        else:
            self.file.seek(self.start + self.length)


def _headers(source: BinaryIO | _Member) -> tuple[dict[str, str], int]:
    """Header lines up to a blank one, by lower-case name, and their size in bytes."""
    found, name, size = {}, None, 0
    while line := source.readline():
        size += len(line)
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:
            found[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            found[name] = value.strip()
    return found, size


def _body(data: bytes, http: dict[str, str]) -> bytes:
    """The payload of an HTTP message as the server meant it, without transfer and content codings."""
    if http.get("transfer-encoding", "").lower() == "chunked":
        source, parts = io.BytesIO(data), []
        while size := int(source.readline().split(b";")[0].strip() or b"0", 16):
            parts.append(source.read(size))
            source.readline()
        data = b"".join(parts)
    coding = http.get("content-encoding", "").lower()
    if coding in ("gzip", "x-gzip", "deflate"):
        bare = coding == "deflate" and data[:1] != b"\x78"
        data = zlib.decompressobj(-15 if bare else 47).decompress(data)
    return data


def records(file: BinaryIO, wanted=lambda headers: True,
            payloads: bool = True) -> Iterator[tuple[dict, dict, bytes | None]]:
    """Headers, HTTP headers and payload of each record that ``wanted`` chooses by its headers.

    Raises ValueError where the file is no archive, or is cut off inside something that is read.
    """
    while lead := file.read(2):
        file.seek(-len(lead), io.SEEK_CUR)
        source = _Member(file) if lead == b"\x1f\x8b" else file
        version = source.readline()
        left = 0
        if version.strip():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"no archive record before byte {file.tell()}")
            headers, _ = _headers(source)
            left = int(headers["content-length"])
            if wanted(headers):
                http = {}
                if left and headers.get("content-type", "").startswith("application/http"):
                    left -= len(source.readline())
                    http, size = _headers(source)
                    left -= size
                payload = None
                if payloads:
                    payload = source.read(left)
                    if len(payload) < left:
                        raise ValueError("the archive ends inside a record")
                    payload, left = _body(payload, http), 0
                yield headers, http, payload
        if source is file:
            file.seek(left, io.SEEK_CUR)
        else:
            source.close()


def chosen(only: dict[str, list[str]], headers: dict[str, str]) -> bool:
    """Whether every header named in ``only`` has one of the values, or starts like one that ends in ``*``."""
    return all(
        (value := headers.get(name)) is not None
        and any(value.startswith(v[:-1]) if v.endswith("*") else value == v for v in values)
        for name, values in only.items())


@dataclass
class Files(ds.InputPartition):
    paths: list[str]


class WarcReader(ds.DataSourceReader):
    def __init__(self, path: str, schema: StructType, partition_bytes: int, only: dict[str, list[str]]) -> None:
        self.path, self.schema, self.partition_bytes = path, schema, partition_bytes
        self.only = {HEADER_COLUMNS.get(name, name.lower()): values for name, values in only.items()}

    def partitions(self) -> list[Files]:
        parts, size = [Files([])], 0
        for path, more in archive_files(self.path):
            if parts[-1].paths and size + more > self.partition_bytes:
                parts.append(Files([]))
                size = 0
            parts[-1].paths.append(path)
            size += more
        return parts

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        fs, _ = _place(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with fs.open_input_file(path) as raw:
                file = io.BufferedReader(raw, 1 << 18)
                for headers, http, payload in records(
                        file, lambda h: chosen(self.only, h), "payload" in schema.names):
                    rows.append({c: headers.get(h) for c, h in HEADER_COLUMNS.items()}
                                | {"headers": list(headers.items()), "http_headers": list(http.items()),
                                   "payload": payload})
                    size += len(payload or b"") + 1000
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(ds.WriterCommitMessage):
    names: list[str]


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    """A compressed member with one record, which states its own length."""
    # A line break in a value would begin another header.
    lines = [f"{k}: {' '.join(v.splitlines())}" for k, v in headers.items() if v is not None]
    data = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = deflate.compress(data) + deflate.flush()
    length = 24 + len(packed) + 8
    return (b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHII", 12, b"sl", 8, length, len(data) % 2**32)
            + packed + struct.pack("<II", zlib.crc32(data), len(data) % 2**32))


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes rows with any of the header columns, payload_bytes and payload; see ``write_pages``."""

    def __init__(self, path: str, overwrite: bool) -> None:
        if overwrite:
            raise ValueError("archives are never replaced; write to a new folder")
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        fs, where = _place(self.path)
        fs.create_dir(where)
        names, out = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() > FILE_BYTES:
                    if out:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = fs.open_output_stream(f"{where}/{names[-1]}", compression=None)
                    out.write(_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                                       "WARC-Date": row["record_date"], "WARC-Filename": names[-1],
                                       "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                out.write(self.page_record(row))
        if out:
            out.close()
        return Written(names)

    @staticmethod
    def page_record(row: dict) -> bytes:
        revisit = row["record_type"] == "revisit"
        http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                f"Content-Length: {row['payload_bytes']}\r\n\r\n")
        return _record({
            "WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Date": row["record_date"],
            "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": row["payload_digest"],
            "WARC-Refers-To": row["refers_to"], "WARC-Profile": _REVISIT if revisit else None,
            "Content-Type": "application/http;msgtype=response"}, http.encode() + (row["payload"] or b""))

    def commit(self, messages: list[Written | None]) -> None:
        fs, where = _place(self.path)
        fs.create_dir(where)
        with fs.open_output_stream(f"{where}/{_LIST}{uuid.uuid4().hex}") as out:
            out.write(json.dumps([n for m in messages if m for n in m.names]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Nothing to undo: files that no list names are not part of the archive."""


class WarcSource(ds.DataSource):
    """``spark.read.format("warc").load(path)``; give a schema without payload to skip payloads."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema, int(self.options.get("partitionBytes", PARTITION_BYTES)),
                          json.loads(self.options.get("only", "{}")))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], overwrite)


def read_archives(spark: SparkSession, path: str, columns: list[str] | None = None,
                  only: dict[str, list[str]] | None = None) -> DataFrame:
    """Records of the archives in a folder, with some or all of the columns of ``SCHEMA``.

    ``only`` names header columns, or headers, and the values that a record must have, as in
    ``{"record_type": ["response"], "target_uri": ["https://*"]}``. The payloads of other records are
    skipped. A later ``where`` gives the same rows, but only after all payloads have been read.
    """
    spark.dataSource.register(WarcSource)
    fields = {f.split()[0]: f for f in SCHEMA.split(", ")}
    return (spark.read.format("warc").schema(", ".join(fields[c] for c in columns or fields))
            .option("only", json.dumps(only or {})).load(path))


def write_pages(pages: DataFrame, path: str, date: datetime | None = None, salts: int = 32) -> None:
    """Store pages (page_id, url, html) as archive records, each payload of some size only once.

    Of pages with equal payloads of at least ``REVISIT_BYTES``, the one with the smallest page_id is
    stored as a response; the others are revisits that refer to it. Shorter payloads are always stored.
    A null html is an empty payload, and a null url leaves its header out. Rows that repeat the
    smallest page_id are all responses. A page without an id has a record id without a number; it is
    a revisit if a page with an id has its payload.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.select("*", F.octet_length("payload").cast("long").alias("payload_bytes"),
                       F.sha2("payload", 256).alias("digest"))
    first = (rows.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # A payload may be shared by a large part of all pages, so its rows are dealt to several tasks.
    first = first.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salt = F.pmod(F.xxhash64("page_id", "url"), F.lit(salts)).cast("int")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first_id")) & F.col("first_id").isNotNull(), F.lit(False))

    def record_id(page_id: str):
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))
    pages.sparkSession.dataSource.register(WarcSource)
    (rows.withColumn("salt", salt).join(first, ["digest", "salt"], "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), record_id("page_id").alias("record_id"),
        F.lit((date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("record_date"),
        F.col("url").alias("target_uri"), F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(revisit, record_id("first_id")).alias("refers_to"), "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(path))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages and return what the archives say of each.

    One row per page: page_id, payload_bytes, payload_digest (SHA-256), record_type, and refers_to,
    the page_id of the stored copy of a revisit. Length and digest of responses are taken from the
    payloads as read back; those of revisits, from their headers, without reading any payload.
    """
    path = work_dir(spark, "page-archives")
    write_pages(read_table(spark, tables, "pages", ["page_id", "url", "html"]), path)

    def page_id(column: str):
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    stored = read_archives(spark, path, ["record_id", "record_type", "payload"], {"record_type": ["response"]}).select(
        page_id("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), "record_type", F.lit(None).cast("long").alias("refers_to"))
    again = read_archives(spark, path, ["record_id", "record_type", "payload_digest", "refers_to", "http_headers"],
                          {"record_type": ["revisit"]}).select(
        page_id("record_id").alias("page_id"), F.col("http_headers")["content-length"].cast("long").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
        page_id("refers_to").alias("refers_to"))
    return stored.unionByName(again)
