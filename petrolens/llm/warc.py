"""WARC archives as a Spark data source, and page archives without repeated payloads.

``spark.read.format("warc")`` plans one partition per file.  Of each record the
headers are parsed first; conditions on the record type, id, target or payload
digest are answered from them, and the payload of a record that is not wanted
is not decoded.  Records are compressed one by one.  A record written here also
carries its compressed length, so the reader can jump over it.

Files are opened through Arrow's file systems, so local, HDFS and object-store
paths work.  A task writes under a hidden name, and files get their names when
the whole job commits, so lost tasks leave no records behind.
"""

from __future__ import annotations

import datetime
import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)

from petrolens.session import new_run_dir, work_root
from petrolens.sources.tables import read_table

HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADER_FIELDS) + ", payload_bytes long"
_PEEK = 4096
_GZIP_HEAD = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff"  # deflate, extra field, no time, unknown system
_CHUNK_ROWS = 256


def _member(data: bytes) -> bytes:
    """A gzip member whose extra field ``sl`` gives its compressed and plain length."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    extra = b"sl" + struct.pack("<HQQ", 16, len(_GZIP_HEAD) + 2 + 20 + len(body) + 8, len(data))
    return _GZIP_HEAD + struct.pack("<H", len(extra)) + extra + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _member_length(head: bytes) -> int | None:
    if head.startswith(_GZIP_HEAD[:4]) and head[12:14] == b"sl" and len(head) >= 24:
        return struct.unpack("<Q", head[16:24])[0]
    return None


def record_bytes(row: dict, date: str) -> bytes:
    """A record of a web response.  A revisit holds the HTTP headers but not the payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    block = http + (row["payload"] or b"") if row["record_type"] == "response" else http
    headers = {"WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Date": date,
               "WARC-Target-URI": row["target_uri"], "WARC-Refers-To": row["refers_to"],
               "WARC-Payload-Digest": row["payload_digest"], "Content-Type": "application/http; msgtype=response",
               "Content-Length": len(block)}
    if row["record_type"] == "revisit":
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    # A line break in a value would end its header.
    lines = [f"{name}: {' '.join(str(value).split())}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _parsed(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


class _Stream:
    """The plain bytes of the record that starts at ``at``, decoded as far as they are asked for."""

    def __init__(self, file, at: int):
        self.file, self.at, self.read_to, self.plain = file, at, at, b""
        first = self._more()
        self.length = _member_length(first)
        self.inflate = zlib.decompressobj(31) if first[:2] == b"\x1f\x8b" else None
        self._take(first)

    def _more(self) -> bytes:
        self.file.seek(self.read_to)
        data = self.file.read(_PEEK if self.read_to == self.at else 1 << 20)
        self.read_to += len(data)
        return data

    def _take(self, data: bytes) -> None:
        self.plain += self.inflate.decompress(data) if self.inflate else data

    def upto(self, size: int) -> bytes:
        while len(self.plain) < size and not (self.inflate and self.inflate.eof):
            data = self._more()
            if not data:
                raise ValueError("the archive ends within a record")
            self._take(data)
        return self.plain[:size]

    def upto_blank_line(self, start: int = 0) -> int:
        """Where the headers that start at ``start`` end."""
        while (end := self.plain.find(b"\r\n\r\n", start)) < 0:
            self.upto(len(self.plain) + 1)
            if self.inflate and self.inflate.eof and b"\r\n\r\n" not in self.plain[start:]:
                raise ValueError("a record has no end of headers")
        return end + 4

    def end(self, size: int) -> int:
        """Where the next record starts, ``size`` plain bytes after this one's start."""
        if not self.inflate:
            return self.at + size
        if self.length:
            return self.at + self.length
        while not self.inflate.eof:
            self.plain = b""
            self.upto(1)
        return self.read_to - len(self.inflate.unused_data)


def read_records(file, size: int, wanted, with_payload: bool) -> Iterator[tuple]:
    """The records of an open archive for whose headers ``wanted`` is true."""
    at = 0
    while at < size:
        stream = _Stream(file, at)
        start = stream.upto_blank_line()
        headers = _parsed(stream.plain[:start])
        length = int(headers["content-length"])
        if wanted(headers):
            payload, payload_bytes = None, length
            body = start
            if "application/http" in headers.get("content-type", ""):
                body = stream.upto_blank_line(start)
                payload_bytes = int(_parsed(stream.plain[start:body]).get("content-length", start + length - body))
            if with_payload and headers.get("warc-type") != "revisit":
                payload = stream.upto(start + length)[body:]
            row = [headers.get(name) for name in HEADER_FIELDS.values()] + [payload_bytes]
            yield (*row, payload) if with_payload else tuple(row)
        at = stream.end(start + length + 4)


@dataclass
class _File(InputPartition):
    path: str
    size: int


class _Reader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload
        self.conditions: list[tuple[str, tuple | None]] = []  # header and allowed values, None for any

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            known = isinstance(condition, (EqualTo, In, IsNotNull)) and HEADER_FIELDS.get(condition.attribute[0])
            if not known:
                yield condition
            elif isinstance(condition, IsNotNull):
                self.conditions.append((known, None))
            else:
                self.conditions.append((known, tuple(condition.value) if isinstance(condition, In) else (condition.value,)))

    def partitions(self) -> list[InputPartition]:
        system, path = _located(self.path)
        found = system.get_file_info(fs.FileSelector(path, allow_not_found=True))
        files = sorted((x.path, x.size) for x in found if x.path.endswith((".warc", ".warc.gz")) and x.base_name[0] not in "._")
        return [_File(*x) for x in files] or [_File("", 0)]

    def read(self, partition: _File) -> Iterator[tuple]:
        if partition.path:
            system, _ = _located(self.path)
            with system.open_input_file(partition.path) as file:
                yield from read_records(file, partition.size, self._wanted, self.with_payload)

    def _wanted(self, headers: dict[str, str]) -> bool:
        return all(name in headers and (values is None or headers[name] in values) for name, values in self.conditions)


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else "file://" + os.path.abspath(path.removeprefix("file:")))


@dataclass
class _Written(WriterCommitMessage):
    name: str


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path
        self.date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, path = _located(self.path)
        system.create_dir(path)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{path}/_{name}", compression=None) as out:
            for batch in iterator:
                for k in range(0, batch.num_rows, _CHUNK_ROWS):
                    for row in batch.slice(k, _CHUNK_ROWS).to_pylist():
                        out.write(_member(record_bytes(row, self.date)))
        return _Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, path = _located(self.path)
        for message in filter(None, messages):
            system.move(f"{path}/_{message.name}", f"{path}/{message.name}")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        system, path = _located(self.path)
        for message in filter(None, messages):
            system.delete_file(f"{path}/_{message.name}")


class WarcDataSource(DataSource):
    """``path`` names a folder of archives.  Option ``payload`` adds the payload column when reading."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def _with_payload(self) -> bool:
        return str(self.options.get("payload", "false")).lower() == "true"

    def schema(self) -> str:
        return SCHEMA + ", payload binary" * self._with_payload()

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options["path"], self._with_payload())

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; write to a new one to replace them")
        return _Writer(self.options["path"])


def read_warc(spark: SparkSession, path: str, payload: bool = False) -> DataFrame:
    """The records of all archives in a folder; conditions on their headers are pushed into the reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", payload).load(path)


def write_warc(records: DataFrame, path: str) -> None:
    """Add a WARC record to the folder ``path`` for each row of ``records``."""
    records.sparkSession.dataSource.register(WarcDataSource)
    records.select(*HEADER_FIELDS, "payload_bytes", "payload").write.format("warc").mode("append").save(path)


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Records for ``pages`` (``page_id``, ``url``, ``html``) that store equal payloads once.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the
    largest id is a response and the others revisit it; pages that repeat the
    largest id are responses too.  NULL html is an empty payload.  Pages without
    an id revisit the others' response, if there is one."""
    work_root(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    latest = (pages.where(F.octet_length("payload") >= least_bytes).groupBy("sha1")
              .agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n")).where("n > 1").select("sha1", "latest").checkpoint())
    revisit = F.col("latest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("latest"))

    def name(column: str):
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    return pages.join(latest, "sha1", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), name("page_id").alias("record_id"),
        F.col("url").alias("target_uri"), F.when(revisit, name("latest")).alias("refers_to"),
        F.concat(F.lit("sha1:"), base32("sha1")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.when(~revisit, F.col("payload")).alias("payload"))


def base32(hex_column: str):
    """A column of 40 hexadecimal digits in base 32: five digits and four letters both hold 20 bits."""
    quarters = [F.lpad(F.conv(F.substring(hex_column, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*quarters), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back: each page's payload size and digest, and
    which page's record holds the payload if not its own.

    Size and digest of a stored payload are those of the bytes read, so damage shows.  A revisit
    has no payload, and its headers give them."""
    folder = new_run_dir(spark, "pages-warc")
    write_warc(page_records(read_table(spark, source_dir, "pages")), folder)

    def page(column: str):
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    records = read_warc(spark, folder, payload=True).withColumn("sha1", F.sha1("payload"))
    return records.select(
        page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(base32("sha1"), F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
