"""Read and write WARC archives as a table of chunks, so a record never has to fit in memory or in a single row.

A record consists of the rows sharing a `record_id`, numbered from 0 by `chunk_no`; the last has `is_last` set. Each row
holds part of the payload in `data`, the record's header `fields` and, for an HTTP message, the `http_head` preceding
the payload. `read_chunks` adds `bytes_so_far` and `digest_so_far`, the cumulative payload size and digest.
The format is WARC 1.1 (ISO 28500), with one gzip member per record.
"""

import gzip
import io
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1
from itertools import chain, count
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.folders import HadoopDirectory
from quotemill.llm.arrays import split_batches_by_bytes
from quotemill.llm.frames import checkpoint_to_scratch
from quotemill.sources.object_files import resolve_filesystem

CHUNK_BYTES = 1 << 20

_CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)

# Field names are case-insensitive. Map the ones this library reads to their spelling in the standard.
_CANONICAL_FIELD_NAMES = {
    name.lower(): name
    for name in (
        "WARC-Type",
        "WARC-Record-ID",
        "WARC-Date",
        "WARC-Target-URI",
        "WARC-Refers-To",
        "WARC-Payload-Digest",
        "Content-Type",
        "Content-Length",
    )
}
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_BATCH_BYTES = 4 << 20


class WarcError(Exception):
    """Raised when an archive is corrupt or chunks don't form complete, valid records."""


def write_archives(
    chunks: DataFrame, path: str, compression_level: int = 3
) -> DataFrame:
    """Stream each partition to one archive in a new or empty directory, and return (archive, records) for each.

    A record's chunks must be consecutive within one partition, as they are after `read_chunks`. After a shuffle,
    repartition by record_id and sort by record_id and chunk_no. Each archive is written to a temporary file and renamed
    on completion. Task retries use the same final name, so executor loss leaves no partial or duplicate archive.
    """
    output_dir = HadoopDirectory(chunks.sparkSession, path)
    if output_dir.names():
        raise FileExistsError(f"{path} is not empty.")
    output_dir.create()
    uri = output_dir.resolved_uri()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches_by_bytes(batches, "data")
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        if (first_row := next(rows, None)) is None:
            return
        fs, root = resolve_filesystem(uri)
        temp_path = f"{root}/.{uuid4().hex}"
        filename = f"archive-{TaskContext.get().partitionId():06}.warc.gz"
        try:
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=CHUNK_BYTES
            ) as stream:
                record_count = _write_records(
                    stream, chain([first_row], rows), compression_level
                )
        except WarcError:
            fs.delete_file(temp_path)
            raise
        fs.move(temp_path, f"{root}/{filename}")
        yield pa.record_batch(
            {"archive": [f"{uri}/{filename}"], "records": [record_count]}
        )

    selected_df = chunks.select(
        "record_id", "chunk_no", "is_last", "fields", "http_head", "data"
    )
    return checkpoint_to_scratch(
        selected_df.mapInArrow(write_partition, "archive string, records long")
    )


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under a directory into a chunk table, streaming each file in one task.

    An empty payload yields one empty chunk. Values of a repeated field are joined with commas. Payloads are returned as
    stored, without HTTP decoding. A corrupt or truncated archive fails the job with an error naming the file.
    """
    if chunk_bytes < 1:
        raise ValueError("Chunks must hold at least one byte.")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (
            name for batch in batches for name in batch["path"].to_pylist()
        ):
            for row in _read_archive(archive, chunk_bytes):
                rows.append(row)
                buffered_bytes += len(row["data"]) + len(row["http_head"]) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return (
        reader.load(HadoopDirectory(spark, path).resolved_uri())
        .select("path")
        .mapInArrow(read_partition, from_arrow_schema(_CHUNK_SCHEMA))
    )


def _write_records(
    stream: pa.NativeFile, rows: Iterable[tuple], compression_level: int
) -> int:
    record_count, expected_chunk = 0, None
    for record_id, chunk_no, is_last, fields, http_head, data in rows:
        if (record_id, chunk_no) != (expected_chunk or (record_id, 0)):
            raise WarcError(f"Chunk {chunk_no} of {record_id} is out of order.")
        if not chunk_no:
            header_lines = [
                f"{name}: {value}" for name, value in fields if value is not None
            ]
            if any("\n" in line or "\r" in line for line in header_lines):
                raise WarcError(f"A field of {record_id} holds a line break.")
            compressor = zlib.compressobj(compression_level, wbits=16 + zlib.MAX_WBITS)
            stream.write(
                compressor.compress(
                    "\r\n".join(["WARC/1.1", *header_lines, "", ""]).encode()
                    + (http_head or b"")
                )
            )
            remaining_bytes = int(dict(fields)["Content-Length"]) - len(
                http_head or b""
            )
        stream.write(compressor.compress(data or b""))
        remaining_bytes -= len(data or b"")
        expected_chunk = None if is_last else (record_id, chunk_no + 1)
        if is_last:
            if remaining_bytes:
                raise WarcError(
                    f"The chunks of {record_id} don't add up to its Content-Length."
                )
            stream.write(compressor.compress(_RECORD_END) + compressor.flush())
            record_count += 1
    if expected_chunk:
        raise WarcError(f"Chunk {expected_chunk[1]} of {expected_chunk[0]} is missing.")
    return record_count


def _read_archive(archive: str, chunk_bytes: int) -> Iterator[dict]:
    fs, path = resolve_filesystem(archive)
    with fs.open_input_stream(path, compression=None) as raw_stream:
        stream = (
            gzip.GzipFile(fileobj=raw_stream, mode="rb")
            if path.endswith(".gz")
            else io.BufferedReader(raw_stream)
        )
        try:
            while version := stream.readline(64):
                if not version.startswith(b"WARC/"):
                    raise WarcError("a record doesn't start with its version")
                yield from (
                    {"archive": archive} | row
                    for row in _read_record(stream, chunk_bytes)
                )
        except (WarcError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise WarcError(f"{archive} is damaged: {error}") from error


def _read_record(stream: io.BufferedIOBase, chunk_bytes: int) -> Iterator[dict]:
    fields = _parse_fields(_read_header(stream, _MAX_HEADER_BYTES))
    if not fields.get("Content-Length", "").isdecimal():
        raise WarcError("a record has no valid Content-Length")
    remaining_bytes = int(fields["Content-Length"])
    is_http = fields.get("Content-Type", "").lower().startswith("application/http")
    http_head = (
        _read_header(stream, min(remaining_bytes, _MAX_HEADER_BYTES))
        if is_http
        else b""
    )
    payload_bytes = remaining_bytes = remaining_bytes - len(http_head)
    digest = sha1()
    for chunk_no in count():
        data = stream.read(min(remaining_bytes, chunk_bytes))
        remaining_bytes -= len(data)
        if (
            remaining_bytes
            and not data
            or not remaining_bytes
            and stream.read(len(_RECORD_END)) != _RECORD_END
        ):
            raise WarcError("a record doesn't end where its Content-Length says")
        digest.update(data)
        yield {
            "record_id": fields.get("WARC-Record-ID"),
            "chunk_no": chunk_no,
            "is_last": not remaining_bytes,
            "fields": fields,
            "http_head": http_head,
            "data": data,
            "bytes_so_far": payload_bytes - remaining_bytes,
            "digest_so_far": b32encode(digest.digest()).decode(),
        }
        if not remaining_bytes:
            return


def _read_header(stream: io.BufferedIOBase, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, stopping after at most `max_bytes` bytes."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _parse_fields(header: bytes) -> dict[str, str]:
    fields = {}
    unfolded = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    for line in filter(None, unfolded.split("\n")):
        name, _, value = line.partition(":")
        name = _CANONICAL_FIELD_NAMES.get(name.lower(), name)
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
