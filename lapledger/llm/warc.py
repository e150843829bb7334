"""Read and write web archives in the WARC format (ISO 28500).

Tasks stream the files, so the directory must be accessible to Arrow from every executor: a shared
mount, HDFS or an object store. Files may be uncompressed or have one gzip member per record.
"""

import gzip
import hashlib
import io
import math
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    substr,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapledger.llm.staging import materialize
from lapledger.shipping import ship_library
from lapledger.sources.files import Location

_GZIP_START = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_START) + b"|" + re.escape(_RECORD_START)
)
_HEADER_FIELD_PATTERN = re.compile(r"^([\w-]+):[ \t]*(.*?)\r?$", re.MULTILINE)
_HEADER_BYTES = 64 << 10
_STEP_BYTES = 4 << 10
_BUFFER_BYTES = 4 << 20
_ROWS_PER_BATCH = 512

_RECORD_SCHEMA = (
    "file string, offset long, length long, readable boolean, record_type string, "
    "record_id string, target_uri string, content binary"
)


@dataclass(frozen=True)
class FileSegment:
    """A byte range in a file: a record with its header fields, or unreadable bytes with none."""

    offset: int
    length: int
    fields: dict[str, str]

    def chunks(self, file: BinaryIO) -> Iterator[bytes]:
        """Yield the segment's raw bytes in chunks, without decompressing them."""
        file.seek(self.offset)
        for bytes_read in range(0, self.length, _BUFFER_BYTES):
            yield file.read(min(_BUFFER_BYTES, self.length - bytes_read))


def _parse_header_fields(head: bytes) -> dict[str, str]:
    """Parse a leading WARC header into fields keyed by lowercase name, or ``{}`` if invalid."""
    header, terminator, _ = head.partition(_BLANK_LINE)
    if not (terminator and header.startswith(_RECORD_START)):
        return {}
    matches = _HEADER_FIELD_PATTERN.findall(header.decode(errors="replace"))
    fields = {name.lower(): value for name, value in matches}
    return (
        fields if re.fullmatch("[0-9]{1,15}", fields.get("content-length", "")) else {}
    )


def _read_compressed_record(file: BinaryIO, offset: int) -> FileSegment | None:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    head = b""
    file.seek(offset)
    while not decompressor.eof and (compressed := file.read(_STEP_BYTES)):
        try:
            decompressed = decompressor.decompress(compressed)
        except zlib.error:
            return None
        head += decompressed[: _HEADER_BYTES - len(head)]
    fields = _parse_header_fields(head)
    end = file.tell() - len(decompressor.unused_data)
    return (
        FileSegment(offset, end - offset, fields)
        if fields and decompressor.eof
        else None
    )


def _read_uncompressed_record(
    file: BinaryIO, offset: int, file_size: int
) -> FileSegment | None:
    head = b""
    file.seek(offset)
    while not head.endswith(_BLANK_LINE) and (
        line := file.readline(_HEADER_BYTES - len(head))
    ):
        head += line
    fields = _parse_header_fields(head)
    length = len(head) + int(fields.get("content-length", 0)) + len(_BLANK_LINE)
    if not fields or offset + length > file_size:
        return None
    file.seek(offset + length - len(_BLANK_LINE))
    return (
        FileSegment(offset, length, fields)
        if file.read(len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )


def _find_next_record_start(file: BinaryIO, offset: int, file_size: int) -> int:
    """Return the first possible record start at or after ``offset``, or ``file_size`` if none."""
    for chunk_offset in range(offset, file_size, _STEP_BYTES):
        file.seek(chunk_offset)
        if match := _RECORD_START_PATTERN.search(
            file.read(_STEP_BYTES + len(_RECORD_START))
        ):
            return chunk_offset + match.start()
    return file_size


def iter_segments(file: BinaryIO) -> Iterator[FileSegment]:
    """Split an entire file into records and the unreadable byte ranges between them.

    Reading resumes at the next valid record after corruption, so one bad byte loses one record.
    """
    file_size = file.seek(0, io.SEEK_END)
    prev_end = 0
    offset = 0
    while (offset := _find_next_record_start(file, offset, file_size)) < file_size:
        file.seek(offset)
        if file.read(len(_GZIP_START)) == _GZIP_START:
            record = _read_compressed_record(file, offset)
        else:
            record = _read_uncompressed_record(file, offset, file_size)
        if record is None:
            offset += 1
            continue
        if offset > prev_end:
            yield FileSegment(prev_end, offset - prev_end, {})
        yield record
        prev_end = offset = offset + record.length
    if file_size > prev_end:
        yield FileSegment(prev_end, file_size - prev_end, {})


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path (not percent-encoded) to an Arrow filesystem and path."""
    root, subpath = re.fullmatch(r"(\w+:(?://[^/]*)?)(.*)", path, re.DOTALL).groups()
    fs, base = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root) + "/")
    return fs, base.rstrip("/") + subpath


def open_file(folder: str, name: str) -> BinaryIO:
    """Open a file for reading. ``folder`` must be a fully qualified path."""
    fs, path = _resolve_path(f"{folder}/{name}")
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)


def write_file_atomically(folder: str, name: str, chunks: Iterable[bytes]) -> int:
    """Write a file atomically so that task retries are safe, and return its size in bytes."""
    fs, base = _resolve_path(folder)
    temp_path = f"{base}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        size = sum(map(stream.write, chunks))
    fs.move(temp_path, f"{base}/{name}")
    return size


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)


def map_files(
    spark: SparkSession,
    folder: str,
    handler: Callable[[str, BinaryIO], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Return the rows from ``handler(name, file)`` for each WARC file in ``folder``, recursively.

    File names are relative to ``folder``. As usual in Spark, empty files are skipped.
    """
    ship_library(spark)
    folder = Location(spark, folder).qualified()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    paths = reader.option("recursiveFileLookup", True).load(folder)
    names = paths.select(substr(col("path"), lit(len(folder) + 2)).alias("name"))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["name"].to_pylist():
                with open_file(folder, name) as file:
                    yield from _to_record_batches(
                        iter(handler(name, file)), arrow_schema
                    )

    return names.mapInArrow(process_batches, schema)


def _read_records(name: str, file: BinaryIO) -> Iterator[tuple]:
    for segment in iter_segments(file):
        content = b"".join(segment.chunks(file))
        fields = segment.fields
        if fields:
            record_bytes = (
                gzip.decompress(content) if content.startswith(_GZIP_START) else content
            )
            content = record_bytes.partition(_BLANK_LINE)[2][
                : int(fields["content-length"])
            ]
        header_values = map(
            fields.get, ("warc-type", "warc-record-id", "warc-target-uri")
        )
        yield name, segment.offset, segment.length, bool(
            fields
        ), *header_values, content


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record in an archive, with its file location and content.

    Each corrupt byte range becomes a row with ``readable`` false and the raw bytes as its content.
    """
    return map_files(spark, folder, _read_records, _RECORD_SCHEMA)


def _record_id() -> Column:
    """Build a record ID that identifies one version of a page."""
    return format_string("<urn:page:%d:%016x>", "page_id", xxhash64("url", "html"))


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page ID from a record ID written by :func:`write_warc`; null for other IDs."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _serialize_record(page: dict, date: str, level: int) -> bytes:
    content = (page["html"] or "").encode()
    target_uri = re.sub(
        r"[\x00-\x20]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(content).hexdigest()}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(content),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + content + _BLANK_LINE, level, mtime=0
    )


def _write_files(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
        for page in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
    )
    for name, file_pages in groupby(pages, itemgetter("file")):
        size = write_file_atomically(
            folder, name, (_serialize_record(page, date, level) for page in file_pages)
        )
        yield pa.record_batch({"file": [name], "bytes": [size]})


def write_warc(
    pages: DataFrame,
    folder: str,
    date: datetime,
    file_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Archive pages (``page_id``, ``url``, ``html``) in a new directory and return the file list.

    The output is byte-identical for the same pages, regardless of partitioning or task retries. A
    null ``html`` produces an empty record and a null ``url`` becomes ``about:blank``. Duplicate
    rows produce duplicate records. Empty input leaves the directory empty.

    Args:
        file_bytes: Target average content size per file, before compression.
        level: The gzip compression level.
    """
    output_path = Location(pages.sparkSession, folder)
    if output_path.exists():
        raise ValueError(f"{folder} exists already. Name a new folder for the archive.")
    output_path.make_folder()
    ship_library(pages.sparkSession)
    n_files = math.ceil(
        (pages.agg(F.sum(octet_length("html"))).first()[0] or 1) / file_bytes
    )
    file_index = pmod(xxhash64("record_id"), lit(n_files)).cast("int")
    records = pages.select("url", "html", _record_id().alias("record_id"))
    file_name = format_string("pages-%06d.warc.gz", file_index)
    partitioned = records.repartitionById(n_files, file_index).withColumn(
        "file", file_name
    )
    sorted_records = partitioned.sortWithinPartitions("file", "record_id")
    timestamp = f"{date.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(_write_files, output_path.qualified(), timestamp, level)
    return materialize(
        sorted_records.mapInArrow(write_partition, "file string, bytes long")
    )
