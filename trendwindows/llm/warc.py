"""Web archives (WARC 1.1) written and read by many tasks.

Pages are range-sorted by id.  Each task writes its range to gzip files that it rolls
by compressed size, under temporary names; a manifest names the files of the attempts
that succeeded, and only those get their final names.  So a repeated task leaves no
part of an archive behind, and the same pages always give the same files.

Of pages with the same payload, one is stored in full and the others as revisits of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwindows.llm.storage import filesystem, stored

ROLL_BYTES = 256 << 20
MANIFEST = "name string, attempt string, records bigint, bytes bigint"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    page_id: str | None
    payload_bytes: int
    payload_digest: str
    record_type: str
    refers_to: str | None


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts)))}>"


def _header_value(text: str) -> str:
    """A URL fit for a header line: control characters and spaces are percent-encoded."""
    return "".join(f"%{ord(c):02X}" if ord(c) < 33 or ord(c) == 127 else c for c in text)


def record_bytes(page: str | None, url: str | None, payload: bytes, response: str | None, repeat: int, date: str) -> bytes:
    """A compressed record: the page itself, or with ``response`` (a page's id, empty for
    null) a revisit of that page's record.  ``repeat`` numbers equal rows."""
    digest = base32_sha1(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if response is None else b"")
    fields = [
        ("WARC-Type", "response" if response is None else "revisit"),
        ("WARC-Record-ID", _record_id(page, digest, repeat)),
        ("WARC-Date", date),
        ("WARC-Target-URI", _header_value(url or "")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Block-Digest", f"sha1:{base32_sha1(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    if page is not None:
        fields.append(("Page-ID", page))
    if response is not None:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", _record_id(response or None, digest, 0))]
        fields += [("Refers-To-Page-ID", response)] * bool(response)
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


class _RollingFiles:
    """Archive files of one task, under names that no other attempt has."""

    def __init__(self, folder: str, shard: int, roll_bytes: int):
        self._fs, self._root = filesystem(folder)
        self._shard, self._roll, self._attempt = shard, roll_bytes, uuid.uuid4().hex
        self._fs.create_dir(f"{self._root}/attempts", recursive=True)
        self._out: pa.NativeFile | None = None
        self.done: list[tuple[str, str, int, int]] = []

    def write(self, record: bytes) -> None:
        if self._out is None:
            self._name = f"pages-{self._shard:05d}-{len(self.done):05d}.warc.gz"
            self._records = self._bytes = 0
            self._out = self._fs.open_output_stream(
                f"{self._root}/attempts/{self._attempt}-{self._name}", compression=None
            )
        self._out.write(record)
        self._records += 1
        self._bytes += len(record)
        if self._bytes >= self._roll:
            self.close()

    def close(self) -> None:
        if self._out is not None:
            self._out.close()
            self._out = None
            self.done.append((self._name, f"{self._attempt}-{self._name}", self._records, self._bytes))


def revisited(pages: DataFrame, key: str, html: str, min_bytes: int) -> DataFrame:
    """Rows (key, digest, response): pages whose payload the page ``response`` has too.

    The response is the page with the largest key.  Only keys and digests are moved.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    small = pages.where(F.octet_length(payload) >= min_bytes).select(key, F.sha1(payload).alias("digest"))
    groups = small.groupBy("digest").agg(F.max(key).alias("response"), F.count("*").alias("n")).where("n > 1")
    return small.join(groups.drop("n"), "digest").where(~F.col(key).eqNullSafe(F.col("response"))).distinct()


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_bytes: int = 0,
    roll_bytes: int = ROLL_BYTES,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record for every row of ``pages`` into ``folder``; returns the manifest.

    Payloads of ``min_bytes`` or more are stored once.  A null ``html`` is an empty
    payload, a null URL an empty one; of repeated rows the first is the response.
    Other columns are left out.
    """
    text = "string"
    marks = revisited(pages, key, html, min_bytes).select(
        F.col(key).alias("id"), F.lit(0).alias("kind"), F.col("digest").alias("url"),
        F.coalesce(F.col("response").cast(text), F.lit("")).alias("html"),
    )
    records = pages.select(F.col(key).alias("id"), F.lit(1).alias("kind"), F.col(url).alias("url"), F.col(html).alias("html"))
    ordered = marks.unionByName(records).repartitionByRange("id").sortWithinPartitions("id", "kind", "url", "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _RollingFiles(folder, TaskContext.get().partitionId(), roll_bytes)
        current: tuple = ()
        responses: dict[str, str] = {}  # digest: response, for the page id at hand
        written: dict[str, int] = {}
        for batch in batches:
            for page, kind, address, body in zip(*(c.to_pylist() for c in batch.columns)):
                if current != (page,):
                    current, responses, written = (page,), {}, {}
                if kind == 0:
                    responses[address] = body
                    continue
                payload = (body or "").encode()
                digest = hashlib.sha1(payload).hexdigest()
                repeat = written.get(digest, 0)
                written[digest] = repeat + 1
                response = responses.get(digest)
                if response is None and repeat and len(payload) >= min_bytes:
                    response = page or ""
                files.write(record_bytes(page, address, payload, response, repeat, date))
        files.close()
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("name", "attempt", "records", "bytes"), f)) for f in files.done],
            pa.schema([("name", pa.string()), ("attempt", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]),
        )

    ordered = ordered.withColumn("id", F.col("id").cast(text))
    manifest = stored(ordered.mapInArrow(write, MANIFEST), "warc-manifest")

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem(folder)
        for batch in batches:
            for name, attempt in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if fs.get_file_info(f"{root}/{name}").type == pafs.FileType.NotFound:
                    fs.move(f"{root}/attempts/{attempt}", f"{root}/{name}")
            yield batch

    return stored(manifest.mapInArrow(commit, MANIFEST), "warc-manifest")


def parse_records(archive: BinaryIO) -> Iterator[Record]:
    """The records of an opened, uncompressed archive."""
    while line := archive.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        fields = {}
        while (line := archive.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            fields[name] = value
        block = archive.read(int(fields["Content-Length"]))
        archive.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        kind = fields["WARC-Type"]
        if kind == "response" and (len(payload) != size or base32_sha1(payload) != digest):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        yield Record(fields.get("Page-ID"), size, digest, kind, fields.get("Refers-To-Page-ID"))


def read_archives(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """A row for each record of the manifest's files, checked against its digest."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with fs.open_input_file(f"{root}/{name}") as raw, gzip.GzipFile(fileobj=raw) as archive:
                    rows = list(parse_records(archive))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=list(Record._fields)
                )

    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
    files = max(1, manifest.count())
    schema = "page_id string, payload_bytes bigint, payload_digest string, record_type string, refers_to string"
    return manifest.select("name").repartition(files).mapInArrow(read, schema)
