"""Read and write web archives (WARC 1.1, ISO 28500) as tables of payload chunks.

A *chunk table* stores each payload as rows of ``record_id``, a zero-based ``chunk_number`` and at most ``chunk_bytes``
of ``data``. Each row has the running size (``bytes_so_far``) and base32 SHA-1 (``digest_so_far``), so the ``is_last``
row holds the size and digest of the full payload. Tasks stream chunks and never assemble a whole record, so a record
can be larger than executor memory.

Archives are opened with PyArrow, so their folder must be on a file system it supports, such as HDFS, S3 or a mount
shared by all nodes.
"""

import base64
import hashlib
import io
import re
import string
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwork.llm.arrays import slice_batches
from tillwork.llm.corpus import deduplicate_by_key, sanitize_text
from tillwork.operators.joins import lookup
from tillwork.sources.files import resolve_hadoop_path, qualify_path
from tillwork.sources.scratch import materialize

CHUNK_BYTES = 2**16
FILE_BYTES = 10**9

_ID_PREFIX = "<urn:tillwork:record:"
_GZIP_LEVEL = 3
_GZIP_WBITS = 31
_MAX_HEADER_BYTES = 2**24
_BATCH_BYTES = 2**22
_BATCH_ROWS = 4096
_CHUNK_FIELDS = [
    ("chunk_number", pa.int64()),
    ("data", pa.binary()),
    ("bytes_so_far", pa.int64()),
    ("digest_so_far", pa.string()),
    ("is_last", pa.bool_()),
]
_PAYLOAD_CHUNK_SCHEMA = pa.schema([("record_id", pa.int64()), *_CHUNK_FIELDS])
# Maps each record metadata column to the WARC header it is read from.
_COLUMN_TO_HEADER = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
}
_WARC_CHUNK_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in _COLUMN_TO_HEADER),
        *_CHUNK_FIELDS,
        ("intact", pa.bool_()),
    ]
)


def archive_pages(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    revisit_from_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Archive each page's ``html`` as UTF-8 with ``write_warc``, using ``page_id`` as the record id.

    Null html becomes an empty payload, and html is never truncated. Rows are deduplicated by ``page_id``, and rows with
    a null id are dropped. Only ``page_id``, ``url`` and ``html`` are used. Empty input produces an empty folder.
    """
    records = pages.select(
        F.col("page_id").cast("long").alias("record_id"),
        "url",
        F.col("html").cast("binary"),
    )
    records = deduplicate_by_key(
        records.where("record_id IS NOT NULL"), "record_id", "html", "url"
    )
    chunks = chunk_payloads(
        records.withColumnRenamed("html", "payload"), chunk_bytes=chunk_bytes
    )
    return write_warc(
        records,
        chunks,
        folder,
        captured_at=captured_at,
        revisit_from_bytes=revisit_from_bytes,
    )


def chunk_payloads(payloads: DataFrame, *, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunk each binary ``payload``, keyed by bigint ``record_id``. A null or empty payload yields one empty chunk."""
    _validate_chunk_bytes(chunk_bytes)

    def split_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for record_id, payload in zip(
                batch["record_id"].to_pylist(), batch["payload"]
            ):
                stream = pa.BufferReader(payload.as_buffer() or b"")
                yield from (
                    (record_id, *chunk)
                    for chunk in _read_chunks(stream, stream.size(), chunk_bytes)
                )

    return payloads.select("record_id", "payload").mapInArrow(
        lambda batches: _to_record_batches(
            split_payloads(batches), _PAYLOAD_CHUNK_SCHEMA
        ),
        from_arrow_schema(_PAYLOAD_CHUNK_SCHEMA),
    )


def write_warc(
    records: DataFrame,
    chunks: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    revisit_from_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write gzipped WARC files to a new folder and return each file's ``path``, ``records`` and ``bytes``.

    ``records`` provides the ``url`` for each distinct ``record_id``, and ``chunks`` provides its payload. Identical
    payloads of at least ``revisit_from_bytes`` are deduplicated: the smallest id is written as a response and the rest
    as revisits referring to it. A null or empty url is written as ``about:blank``, and characters that are invalid in a
    header are percent-encoded. Records are timestamped with ``captured_at``, which defaults to the current time.

    Files are renamed into place only when complete, and task retries are idempotent, so executor loss leaves no
    partial or duplicate records.
    """
    spark = records.sparkSession
    file_system, output_path = resolve_hadoop_path(spark, folder)
    if file_system.exists(output_path):
        raise FileExistsError(
            f"{folder} exists; archives are written into a new folder."
        )
    file_system.mkdirs(output_path)

    dedup_keys = ["bytes_so_far", "digest_so_far"]
    digests = materialize(chunks.where("is_last").select("record_id", *dedup_keys))
    originals = (
        digests.where(F.col("bytes_so_far") >= revisit_from_bytes)
        .groupBy(*dedup_keys)
        .agg(F.nullif(F.min("record_id"), F.max("record_id")).alias("original_id"))
        .where("original_id IS NOT NULL")
    )
    urls = records.select("record_id", sanitize_text("url").alias("url"))
    headers = lookup(digests, materialize(originals), dedup_keys, "left").join(
        urls, "record_id"
    )
    headers = headers.select(
        "record_id", F.struct(*dedup_keys, "url", "original_id").alias("head")
    )
    parts = headers.unionByName(
        chunks.select("record_id", "chunk_number", "data"), allowMissingColumns=True
    )
    ordered = parts.repartition("record_id").sortWithinPartitions(
        "record_id", F.asc_nulls_first("chunk_number")
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_files,
        folder=output_path.toUri().toString(),
        date=date,
        file_bytes=file_bytes,
    )
    return materialize(
        ordered.drop("chunk_number").mapInArrow(
            write, "path string, records long, bytes long"
        )
    )


def read_warc(
    spark: SparkSession, folder: str, *, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a folder into a chunk table.

    Each row also has its record's ``record_type``, ``url``, ``date`` and ``refers_to``. On the last chunk, ``intact``
    indicates whether the payload matches the record's declared SHA-1 (base32 or hex); it is null for revisits and for
    records without a SHA-1. The payload of an HTTP message is its raw body. A truncated or invalid file fails the read.
    """
    _validate_chunk_bytes(chunk_bytes)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for uri in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            file_system, path = _resolve_filesystem(uri)
            with file_system.open_input_stream(path) as stream:
                try:
                    yield from _read_records(
                        io.BufferedReader(stream, CHUNK_BYTES), chunk_bytes
                    )
                except ValueError as error:
                    raise ValueError(f"{uri} is damaged: {error}") from error

    files = spark.read.load(
        qualify_path(spark, folder), "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    return files.select("_metadata.file_path").mapInArrow(
        lambda batches: _to_record_batches(read_files(batches), _WARC_CHUNK_SCHEMA),
        from_arrow_schema(_WARC_CHUNK_SCHEMA),
    )


def summarise_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record from ``read_warc``, with the computed ``payload_bytes`` and ``payload_digest``.

    Revisits take these values from the response they refer to, or nulls if it is missing. A record archived twice is
    listed twice, but its revisits are not duplicated.
    """
    payload_exprs = [
        "bytes_so_far payload_bytes",
        "digest_so_far payload_digest",
        "intact",
    ]
    records = materialize(
        chunks.where("is_last").selectExpr(*_COLUMN_TO_HEADER, *payload_exprs)
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    payload = F.min(F.struct("payload_bytes", "payload_digest", "intact")).alias(
        "payload"
    )
    originals = (
        non_revisits.groupBy("record_id")
        .agg(payload)
        .selectExpr("record_id refers_to", "payload.*")
    )
    revisits = records.where(is_revisit).select(*_COLUMN_TO_HEADER)
    return non_revisits.unionByName(lookup(revisits, originals, "refers_to", "left"))


def parse_record_id(record_id: Column | str) -> Column:
    """Extract the bigint id from a record identifier generated by ``write_warc``; return null for any other."""
    return F.regexp_extract(record_id, rf"^{_ID_PREFIX}(-?\d+)>$", 1).try_cast("long")


def _validate_chunk_bytes(chunk_bytes: int) -> None:
    if chunk_bytes < 1:
        raise ValueError("A chunk must hold at least one byte.")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return a URI's file system and path. PyArrow needs non-ASCII characters escaped, which Hadoop does not do."""
    return FileSystem.from_uri(quote(uri, safe=string.punctuation))


def _read_chunks(stream: BinaryIO, length: int, chunk_bytes: int) -> Iterator[tuple]:
    """Yield the next ``length`` bytes of a stream as tuples matching ``_CHUNK_FIELDS``."""
    digest = hashlib.sha1(usedforsecurity=False)
    bytes_read = 0
    for chunk_number, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        data = stream.read(min(chunk_bytes, length - start))
        bytes_read += len(data)
        if bytes_read < min(length, start + chunk_bytes):
            raise ValueError("it ends within a record")
        digest.update(data)
        yield chunk_number, data, bytes_read, base64.b32encode(
            digest.digest()
        ).decode(), bytes_read == length


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group chunk rows into Arrow record batches of bounded size."""
    data_idx = schema.names.index("data")
    for first_row in rows:
        batch = [first_row]
        size = len(first_row[data_idx])
        while (
            size < _BATCH_BYTES
            and len(batch) < _BATCH_ROWS
            and (row := next(rows, None))
        ):
            batch.append(row)
            size += len(row[data_idx])
        yield pa.record_batch(list(zip(*batch)), schema=schema)


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition to WARC files, one gzip member per record. Each header row must precede its chunks."""
    file_system, path = _resolve_filesystem(folder)
    rows = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "data")
    )
    records = groupby(rows, itemgetter("record_id"))
    for file_number, first_record in zip(count(), records):
        filename = (
            f"part-{TaskContext.get().partitionId():05d}-{file_number:03d}.warc.gz"
        )
        temp_path = f"{path}/_{uuid4().hex}.open"
        with file_system.open_output_stream(
            temp_path, buffer_size=_BATCH_BYTES
        ) as file:
            for num_records, (record_id, parts) in enumerate(
                chain([first_record], records), 1
            ):
                compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
                for data in _serialize_record(
                    record_id, next(parts)["head"], map(itemgetter("data"), parts), date
                ):
                    file.write(compressor.compress(data))
                file.write(compressor.flush())
                if (size := file.tell()) >= file_bytes:
                    break
        file_system.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch(
            {
                "path": [f"{folder}/{filename}"],
                "records": [num_records],
                "bytes": [size],
            }
        )


def _serialize_record(
    record_id: int, header: dict, payload: Iterable[bytes], date: str
) -> Iterator[bytes]:
    size = header["bytes_so_far"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"{_ID_PREFIX}{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(header["url"], safe=string.punctuation)
        or "about:blank",
        "WARC-Payload-Digest": f"sha1:{header['digest_so_far']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + size,
    }
    if header["original_id"] not in (None, record_id):
        payload = []
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"{_ID_PREFIX}{header['original_id']}>",
            "Content-Length": len(http_header),
        }
    yield "\r\n".join(
        [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in fields.items()),
            "",
            http_header,
        ]
    ).encode()
    yield from payload
    yield b"\r\n\r\n"


def _read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        fields = (
            _read_header_fields(stream, _MAX_HEADER_BYTES)[0]
            if line.startswith(b"WARC/")
            else {}
        )
        if not fields.get("content-length", "").isdigit():
            raise ValueError("a record lacks its version or its length")
        length = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            length -= _read_header_fields(stream, min(length, _MAX_HEADER_BYTES))[1]
        expected_digest = _parse_sha1_digest(fields.get("warc-payload-digest", ""))
        can_verify = (
            expected_digest is not None and fields.get("warc-type") != "revisit"
        )
        metadata = [fields.get(name) for name in _COLUMN_TO_HEADER.values()]
        for *chunk, digest, is_last in _read_chunks(stream, length, chunk_bytes):
            yield *metadata, *chunk, digest, is_last, (
                digest == expected_digest if is_last and can_verify else None
            )


def _parse_sha1_digest(field: str) -> str | None:
    """Return a digest field's SHA-1 in base32, or None. WARC does not fix the algorithm's spelling or the encoding."""
    algorithm, _, value = field.upper().partition(":")
    if algorithm not in ("SHA1", "SHA-1"):
        return None
    return (
        base64.b32encode(bytes.fromhex(value)).decode()
        if re.fullmatch("[0-9A-F]{40}", value)
        else value
    )


def _read_header_fields(stream: BinaryIO, limit: int) -> tuple[dict[str, str], int]:
    """Parse headers up to the next empty line. Return the fields by lowercase name and the number of bytes read."""
    fields, name, bytes_read = {}, "", 0
    while line := stream.readline(limit - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields, bytes_read
