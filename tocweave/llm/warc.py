"""WARC archives as a Spark data source.

`read_archives` and `write_archives` are the usual way in; both use the format
"warc" registered here. Each archive is a gzip file with one member per record
(or an uncompressed .warc when read). Paths may lie in any store that pyarrow
knows, and every executor must reach them.

Reading plans one partition per group of archives, parses a record's headers
first, and skips its payload when a pushed-down filter rejects the record or the
requested schema has no payload.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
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
from pyspark.sql.types import StructType

from tocweave.llm.storage import saved
from tocweave.session import new_run_dir

# Column and WARC header of everything that a record's headers hold.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_length long, payload binary"
LISTING = re.compile(r"/_archives-[0-9a-f]+\.json$")
PARTITION_BYTES = 128 << 20
BATCH_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def record_bytes(row: dict) -> bytes:
    """One WARC record. A revisit keeps the length and digest of its payload, not the payload."""
    payload = row.get("payload") or b""
    length = len(payload) if row.get("payload_length") is None else row["payload_length"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n"
    revisit = row["record_type"] == "revisit"
    block = http.encode() + (b"" if revisit else payload)
    lines = ["WARC/1.1"]
    for column, header in HEADERS.items():
        if (value := row.get(column)) is not None:
            lines.append(f"{header}: {value}".replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


class _Unpacked(io.RawIOBase):
    """The bytes of a gzip file, up to the place where it is cut short or damaged."""

    def __init__(self, packed: io.BufferedIOBase):
        self.file = gzip.GzipFile(fileobj=packed)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        try:
            part = self.file.read1(len(buffer))
        except (EOFError, gzip.BadGzipFile, zlib.error):
            part = b""
        buffer[: len(part)] = part
        return len(part)


def _headers(stream: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Lower-cased names and values up to the empty line, and how many bytes they took."""
    found: dict[str, str] = {}
    used = 0
    while line := stream.readline():
        used += len(line)
        if not (line := line.rstrip(b"\r\n")):
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found, used


def _take(stream: io.BufferedIOBase, size: int, keep: bool = True) -> bytes | None:
    """The next bytes, or None after skipping them; EOFError if the stream ends before."""
    parts = []
    while size > 0:
        if not (part := stream.read(min(size, 1 << 20))):
            raise EOFError("the archive is cut short")
        size -= len(part)
        if keep:
            parts.append(part)
    return b"".join(parts) if keep else None


def read_records(stream: io.BufferedIOBase, wanted: Iterable[Filter], payload: bool) -> Iterator[dict]:
    """The records of one uncompressed stream that pass all filters.

    Raises EOFError at a record that is cut short. Anything between records is passed
    over.
    """
    names = {c: h.lower() for c, h in HEADERS.items()}
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers, _ = _headers(stream)
        size = int(headers.get("content-length", 0))
        row = {column: headers.get(header) for column, header in names.items()}
        if not all(_passes(f, row) for f in wanted):
            _take(stream, size, keep=False)
            continue
        length = size
        if headers.get("content-type", "").startswith("application/http") and size:
            block = io.BytesIO(_take(stream, size)) if size < 1 << 16 or payload else None
            http, used = _headers(block or stream)
            length = size - used
            body = block.read() if block else _take(stream, length, keep=False)
            if row["record_type"] == "revisit":
                length = int(http.get("content-length", length))
        else:
            body = _take(stream, size, keep=payload)
        row["payload_length"] = length
        row["payload"] = None if row["record_type"] == "revisit" else body
        yield row


def _next_whole(records: Iterator[dict]) -> dict | None:
    """The next record; None at the end of the archive, also where a record is cut short."""
    try:
        return next(records, None)
    except EOFError:
        return None


def _passes(wanted: Filter, row: dict) -> bool:
    value = row[wanted.attribute[0]]
    if isinstance(wanted, IsNotNull):
        return value is not None
    return value is not None and (value == wanted.value if isinstance(wanted, EqualTo) else value in wanted.value)


@dataclass
class Archives(InputPartition):
    paths: tuple[str, ...]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema, self.filters = path, schema, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Takes equality, IN and NOT NULL filters on header columns; Spark applies the rest."""
        for f in filters:
            if isinstance(f, EqualTo | In | IsNotNull) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[Archives]:
        store, path = _open_store(self.path)
        files = {f.path: f.size for f in store.get_file_info(fs.FileSelector(path, recursive=True)) if f.is_file}
        listings = [f for f in files if LISTING.search(f)]
        archives = {f: n for f, n in files.items() if f.endswith((".warc", ".warc.gz"))}
        if listings:  # only what a finished write has committed
            written = [f"{x.rpartition('/')[0]}/{name}" for x in listings for name in json.loads(store.open_input_stream(x).read())]
            archives = {f: archives[f] for f in written}
        groups, held = [], 0
        for file, size in sorted(archives.items()):
            if not groups or held + size > PARTITION_BYTES:
                groups.append([])
                held = 0
            groups[-1].append(file)
            held += size
        return [Archives(tuple(g)) for g in groups]

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        store, _ = _open_store(self.path)
        names = self.schema.names
        types = {**dict.fromkeys(HEADERS, pa.string()), "payload_length": pa.int64(), "payload": pa.binary()}
        kinds = pa.schema([(c, types[c]) for c in names])
        rows, held = [], 0
        for path in partition.paths if partition else ():
            with store.open_input_stream(path, compression=None, buffer_size=1 << 20) as raw:
                stream = io.BufferedReader(_Unpacked(raw) if path.endswith(".gz") else raw, 1 << 20)
                records = read_records(stream, self.filters, "payload" in names)
                while (row := _next_whole(records)) is not None:
                    rows.append({c: row[c] for c in names})
                    held += 200 + len(row["payload"] or b"" if "payload" in names else b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, kinds)


@dataclass
class Written(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceArrowWriter):
    """Writes one archive per task; the listing written at the end names those that count."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, path = _open_store(self.path)
        store.create_dir(path, recursive=True)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for k in range(len(batch)):
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                packer = zlib.compressobj(4, wbits=31)
                out.write(packer.compress(record_bytes(batch.slice(k, 1).to_pylist()[0])) + packer.flush())
        if out is None:
            return Written(None)
        out.close()
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = _open_store(self.path)
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/_archives-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([m.name for m in messages if m and m.name]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Leaves the files of a failed write; without a listing of them they are not read."""


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def write_archives(records: DataFrame, path: str) -> None:
    """Writes records with the columns of SCHEMA, any of which may be missing but record_type.

    Records that the folder holds already stay. A NULL payload is empty, a NULL header is left out. Header values keep their
    line breaks percent-encoded. Other columns are not written.
    """
    records.sparkSession.dataSource.register(WarcDataSource)
    kept = [c for c in records.columns if c in (*HEADERS, "payload_length", "payload")]
    records.select(*kept).write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """The records of all archives under a folder; leave payload out of `columns` to skip payloads.

    An archive that is cut short or damaged gives its whole records up to that place.
    Turns on Spark's filter pushdown for Python data sources in this session.
    """
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(columns).load(path)


def as_records(pages: DataFrame, date: str, least_bytes: int = 100) -> DataFrame:
    """WARC records of pages (page_id, url, html), each repeated payload stored once.

    Of pages with equal payloads of at least `least_bytes` bytes the one with the
    smallest page_id becomes the response and the others revisit it. A NULL html is
    an empty payload. Pages with a NULL page_id are responses.
    """
    hashed = pages.select(
        "page_id",
        F.col("url").alias("target_uri"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
    ).withColumns({"digest": F.sha2("payload", 256), "payload_length": F.length("payload").cast("long")})
    repeated = saved(
        hashed.where(F.col("payload_length") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages"),
        "repeated-payloads",
    )
    revisit = F.col("first") < F.col("page_id")
    return hashed.join(repeated, "digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.format_string("<urn:page:%s>", F.col("page_id").cast("string")).alias("record_id"),
        "target_uri",
        F.lit(date).alias("date"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(revisit, F.format_string("<urn:page:%s>", F.col("first").cast("string"))).alias("refers_to"),
        "payload_length",
        F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and describes the records read back from them.

    A response's length and digest are computed from the payload as read.
    """
    path = new_run_dir(spark, "archives")
    write_archives(as_records(spark.read.parquet(f"{tables_dir}/pages.parquet"), "2024-01-01T00:00:00Z"), path)
    records = read_archives(spark, path)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    stored = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(stored, F.length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256))
        .otherwise(F.substring_index("payload_digest", ":", -1))
        .alias("payload_digest"),
        "record_type",
        F.when(~stored, page("refers_to")).alias("refers_to"),
    )
