"""Tests for WARC archives: lossless round trips, revisit records, third-party and corrupt files, and memory usage."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import defaultdict
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, load_rows, collect_rows
from tillwork.llm import queries, warc

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, some of which embed WARC syntax in their URL or payload.
EDGE_CASE_PAGES = [
    (9, "http://example.com/a", "<p>same</p>"),
    (-4, "http://example.com/ü b\r\nWARC-Type: revisit", "<p>same</p>"),
    (10, None, "<p>same</p>"),
    (2, "", None),
    (3, "http://example.com/empty", ""),
    (
        5,
        "http://example.com/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00😀",
    ),
    (6, "http://example.com/long", generate_text(100_000, 0)),
]


def sha1(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def expected_records(pages, revisit_from_bytes=0):
    first_id_by_payload, records = {}, []
    for page in sorted(pages, key=lambda page: page["page_id"]):
        payload = (page["html"] or "").encode()
        original_id = (
            first_id_by_payload.get(payload)
            if len(payload) >= revisit_from_bytes
            else None
        )
        first_id_by_payload.setdefault(payload, page["page_id"])
        metadata = {
            "page_id": page["page_id"],
            "payload_bytes": len(payload),
            "payload_digest": sha1(payload),
        }
        record_type = "response" if original_id is None else "revisit"
        records.append(
            metadata
            | {"record_type": record_type, "refers_to": original_id, "intact": True}
        )
    return records


def test_sample_pages_round_trip(spark, sample_source):
    expected = expected_records(load_rows(sample_source, "pages"))
    assert_same_rows(
        collect_rows(queries.archived_pages(spark, sample_source)), expected
    )


@pytest.mark.parametrize("revisit_from_bytes", [0, 11, 12])
def test_duplicate_payloads_become_revisits_of_lowest_id(
    spark, tmp_path, as_if_large, revisit_from_bytes
):
    pages = spark.createDataFrame(
        [*EDGE_CASE_PAGES, EDGE_CASE_PAGES[0], (None, "http://example.com/", "no id")],
        PAGE_SCHEMA,
    )
    with_conflicting_columns(pages).write.parquet(f"{tmp_path}/pages.parquet")
    records = queries.archived_pages(
        spark, str(tmp_path), revisit_from_bytes=revisit_from_bytes
    )
    assert_same_rows(
        collect_rows(records),
        expected_records(
            collect_rows(pages)[: len(EDGE_CASE_PAGES)], revisit_from_bytes
        ),
    )


def test_chunks_contain_payloads_and_running_digests(spark, tmp_path):
    archive_dir = tmp_path / "new archives é"
    captured_at = datetime(2020, 2, 3, tzinfo=timezone.utc)
    pages = spark.createDataFrame(EDGE_CASE_PAGES, PAGE_SCHEMA)
    warc.archive_pages(
        pages,
        str(archive_dir),
        captured_at=captured_at,
        revisit_from_bytes=10**9,
        chunk_bytes=1000,
    )
    chunks = warc.read_warc(spark, str(archive_dir), chunk_bytes=7001).withColumn(
        "id", warc.parse_record_id("record_id")
    )
    payloads, urls = defaultdict(bytes), {}
    for chunk in collect_rows(chunks):
        assert (
            len(payloads[chunk["id"]]) == 7001 * chunk["chunk_number"]
            and chunk["date"] == "2020-02-03T00:00:00Z"
        )
        prefix = payloads[chunk["id"]] = payloads[chunk["id"]] + chunk["data"]
        assert (chunk["bytes_so_far"], chunk["digest_so_far"]) == (
            len(prefix),
            sha1(prefix),
        )
        urls[chunk["id"]] = chunk["url"]
    assert payloads == {
        page_id: (html or "").encode() for page_id, _, html in EDGE_CASE_PAGES
    }
    assert (urls[10], urls[-4]) == (
        "about:blank",
        "http://example.com/%C3%BC%20b%0D%0AWARC-Type:%20revisit",
    )
    for path in archive_dir.iterdir():
        assert gzip.decompress(path.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )


def test_writer_rolls_over_files_and_rejects_existing_directory(spark, output):
    records = spark.range(50).select(
        F.col("id").alias("record_id"), F.lit("http://example.com/").alias("url")
    )
    chunks = warc.chunk_payloads(
        records.withColumn("payload", F.col("record_id").cast("string").cast("binary"))
    )
    files = collect_rows(warc.write_warc(records, chunks, output, file_bytes=1000))
    assert sorted(file["bytes"] for file in files) == sorted(
        path.stat().st_size for path in Path(output).iterdir()
    )
    assert (
        len(files) > 10
        and sum(file["records"] for file in files)
        == warc.read_warc(spark, output).count()
        == 50
    )
    with pytest.raises(FileExistsError):
        warc.write_warc(records, chunks, output)


def test_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()


def test_reads_third_party_records_and_reports_corruption(spark, tmp_path):
    # Synthetic record with a folded header line and a deliberately incorrect digest.
    header = b"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Payload-Digest: sha1:AAAA\r\nContent-Length: 5\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(header + b"hello\r\n\r\n")
    [chunk] = collect_rows(warc.read_warc(spark, str(tmp_path)))
    assert (chunk["record_type"], chunk["data"], chunk["intact"]) == (
        "resource",
        b"hello",
        False,
    )
    (tmp_path / "short.warc").write_bytes(header + b"he")
    with pytest.raises(PythonException, match="short.warc is damaged"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_accepts_hex_digests_and_duplicate_responses_do_not_fan_out_revisits(
    spark, tmp_path
):
    def make_record(record_id, digest, record_type="response", payload="hello"):
        """Build a synthetic WARC record as a third-party tool might write it."""
        headers = f"WARC-Type: {record_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Refers-To: a\r\nWARC-Payload-Digest: {digest}"
        return f"WARC/1.0\r\n{headers}\r\nContent-Length: {len(payload)}\r\n\r\n{payload}\r\n\r\n".encode()

    hex_digest = hashlib.sha1(b"hello").hexdigest()
    records = [
        make_record("a", f"sha1:{hex_digest}"),
        make_record("a", f"SHA-1:{sha1(b'hello')}"),
        make_record("b", f"sha1:{'0' * 40}"),
    ]
    records += [
        make_record("c", "md5:00"),
        make_record("d", f"sha1:{hex_digest}", "revisit", ""),
    ]
    (tmp_path / "foreign.warc").write_bytes(b"".join(records))
    summaries = collect_rows(
        warc.summarise_records(warc.read_warc(spark, str(tmp_path)))
    )
    actual = sorted(
        (row["record_id"], row["payload_bytes"], row["intact"]) for row in summaries
    )
    assert actual == [
        ("a", 5, True),
        ("a", 5, True),
        ("b", 5, False),
        ("c", 5, None),
        ("d", 5, True),
    ]


def test_streams_large_record_with_bounded_memory():
    size = 50_000_000
    compressed = gzip.compress(
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % size + bytes(size), 1
    )
    tracemalloc.start()
    chunk_count = sum(
        1 for _ in warc._read_records(gzip.open(io.BytesIO(compressed)), 10**5)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert chunk_count == 500 and peak_bytes < size / 20
