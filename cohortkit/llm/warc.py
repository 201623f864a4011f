"""WARC archives as a Spark data source.

``spark.read.format("warc")`` plans partitions from file sizes and reads
headers first. Record types and header values given as options (``types``,
``header.<name>``) or, where the session turns on
``spark.sql.python.filterPushdown.enabled`` and the option ``pushdown`` is
true, as filters on ``record_type``, decide there whether a record is wanted.
The payload of an unwanted record, or of any record when the schema has no
``payload``, is skipped by a seek and never read.

``df.write.format("warc")`` writes one archive per task under a name of its
own and publishes them at commit, so retried tasks leave no second copy.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    In,
    InputPartition,
    WriterCommitMessage,
)

from cohortkit.llm.columns import ready

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
PARTITION_BYTES = 128 << 20
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def one_line(value: str) -> str:
    """A header value cannot hold line ends."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def record(row) -> bytes:
    """A response, or a revisit, which has the HTTP headers of the full payload but not the payload."""
    payload = bytes(row.payload or b"")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if row.refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if row.refers_to else "response",
        "WARC-Record-ID": row.record_id,
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": row.target_uri,
        "WARC-Refers-To": row.refers_to,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if row.refers_to else None,
        "WARC-Payload-Digest": "sha1:" + sha1_base32(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = [f"{name}: {one_line(value)}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def read_headers(stream) -> dict[str, str] | None:
    """The next headers, names in lower case, up to the empty line; null at the end of the file."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    headers = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


@dataclass
class ArchiveFiles(InputPartition):
    paths: list[str]


@dataclass
class WrittenArchive(WriterCommitMessage):
    name: str


class WarcReader(DataSourceReader):
    def __init__(self, schema, options):
        self.fields = schema.names
        self.path = options["path"]
        self.most = int(options.get("partitionbytes", PARTITION_BYTES))
        self.types = set(filter(None, options.get("types", "").split(",")))
        self.wanted = {name[7:].lower(): value for name, value in options.items() if name.lower().startswith("header.")}

    def partitions(self) -> list[ArchiveFiles]:
        files, root = fs.FileSystem.from_uri(self.path)
        groups, size = [[]], 0
        found = files.get_file_info(fs.FileSelector(root))
        for info in sorted((f for f in found if f.base_name.endswith(".warc")), key=lambda f: f.path):
            if groups[-1] and size + info.size > self.most:
                groups.append([])
                size = 0
            groups[-1].append(info.path)
            size += info.size
        return [ArchiveFiles(paths) for paths in groups]

    def keeps(self, headers: dict[str, str]) -> bool:
        if self.types and headers.get("warc-type") not in self.types:
            return False
        return all(headers.get(name) == value for name, value in self.wanted.items())

    def read(self, partition: ArchiveFiles) -> Iterator[tuple]:
        files, _ = fs.FileSystem.from_uri(self.path)
        for path in partition.paths:
            with files.open_input_file(path) as raw:
                stream = io.BufferedReader(raw, 1 << 16)
                while (headers := read_headers(stream)) is not None:
                    after = stream.tell() + int(headers["content-length"])
                    if self.keeps(headers):
                        yield self.row(headers, stream, after)
                    stream.seek(after)

    def row(self, headers: dict[str, str], stream, after: int) -> tuple:
        values = {field: headers.get(name) for field, name in HEADERS.items()}
        values["payload_digest"] = (values["payload_digest"] or "").removeprefix("sha1:") or None
        if {"payload", "payload_bytes"} & set(self.fields):
            http = read_headers(stream) if "application/http" in headers.get("content-type", "") else {}
            values["payload_bytes"] = int(http.get("content-length", after - stream.tell()))
            if "payload" in self.fields:
                values["payload"] = stream.read(after - stream.tell()) if values["record_type"] != "revisit" else None
        return tuple(values.get(field) for field in self.fields)


class PushdownWarcReader(WarcReader):
    def pushFilters(self, filters):
        for test in filters:
            if isinstance(test, (EqualTo, In)) and test.attribute == ("record_type",):
                values = {test.value} if isinstance(test, EqualTo) else set(test.value)
                self.types = self.types & values if self.types else values
                if not self.types:
                    self.types = {""}
            else:
                yield test


class WarcWriter(DataSourceWriter):
    """Tasks write hidden files of their own; the commit gives them their final names."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator) -> WrittenArchive:
        files, root = fs.FileSystem.from_uri(self.path)
        files.create_dir(root, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc"
        with files.open_output_stream(f"{root}/.{name}.pending") as stream:
            stream.write(b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Type: application/warc-fields\r\nContent-Length: 0\r\n\r\n\r\n\r\n")
            for row in iterator:
                stream.write(record(row))
        return WrittenArchive(name)

    def commit(self, messages) -> None:
        files, root = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            files.move(f"{root}/.{message.name}.pending", f"{root}/{message.name}")

    def abort(self, messages) -> None:
        files, root = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            files.delete_file(f"{root}/.{message.name}.pending")


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        kind = PushdownWarcReader if self.options.get("pushdown") == "true" else WarcReader
        return kind(schema, self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def archive_pages(pages: DataFrame, path: str, least: int = 0, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record per page to ``path``, a new folder, and return all records' headers as read back.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    largest key is a response and the others are revisits of it. A null payload
    counts as empty and a null URL has no header. Keys become record
    identifiers ``urn:page:<key>``; pages that repeat a key and a payload are
    all responses. Other columns are not read.
    """
    spark = pages.sparkSession
    spark.dataSource.register(WarcSource)
    pages = pages.select(F.col(key).alias("page"), F.col(url).alias("uri"), F.col(html).alias("html"))
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    name = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    content = pages.select(F.col("page").alias("id"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes"))
    content = content.filter(F.col("bytes") >= least)
    firsts = content.groupBy("digest", "bytes").agg(F.max("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    revisits = content.join(firsts, ["digest", "bytes"]).filter("id < first").select(F.col("id").alias("again"), "first").distinct()
    rows = pages.join(ready(revisits), F.col("page") == F.col("again"), "left").select(
        name("page").alias("record_id"), F.lit(None).cast("string").alias("record_type"), F.col("uri").alias("target_uri"),
        name("first").alias("refers_to"), F.lit(None).cast("string").alias("payload_digest"),
        F.lit(None).cast("long").alias("payload_bytes"), payload.alias("payload"),
    )
    rows.write.format("warc").mode("append").save(path)
    headers = SCHEMA.removesuffix(", payload binary")
    return spark.read.format("warc").schema(headers).option("types", "response,revisit").load(path)
