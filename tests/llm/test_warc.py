"""Test that WARC archives round-trip exactly and the capture index matches a plain sort."""

import base64
import gzip
import hashlib
import io
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import corpora
from ticklake.llm import capture_index, queries, warc
from ticklake.llm.kernels import loser_tree, warc_format

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic pages; some contain text that looks like WARC headers and delimiters.
ROWS = [
    (7, "https://example.com/a", "<p>same</p>"),
    (3, "http://www.example.com/A#top", "<p>same</p>"),
    (None, "https://example.com/b", "<p>same</p>"),
    (4, None, None),
    (5, "", ""),
    (
        6,
        "https://example.org/é x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\r\n\x00é",
    ),
    (8, "https://example.net/long", corpora.generate_text(200_000, 8)),
    (9, "https://example.net/twice", "twice"),
    (9, "https://example.net/twice", "twice"),
    (None, "https://example.net/no-id", "alone"),
]


def test_capture_index_query_covers_every_page(spark, tmp_path):
    pages_df = spark.createDataFrame(ROWS, PAGE_SCHEMA).withColumn("payload", F.lit(1))
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = Counter()
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        original_id = min(
            (i for i, _, h in ROWS if i and (h or "") == (html or "")), default=None
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id, len(payload), digest, *type_and_ref] += 1
    actual = queries.warc_capture_index(spark, str(tmp_path)).collect()
    assert Counter(tuple(row[:5]) for row in actual) == expected


def test_empty_input_produces_empty_index(spark, tmp_path):
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.warc_capture_index(spark, str(tmp_path)).collect() == []


def test_indexes_archives_from_other_crawlers(spark, tmp_path):
    def make_record(record_type, day, url, block, **extra_headers):
        headers = {"WARC-Type": record_type, "WARC-Date": f"2024-05-0{day}T10:00:00Z"}
        return warc_format.build_compressed_record(
            headers | {"WARC-Target-URI": url} | extra_headers, block, 1
        )

    # Synthetic crawl data.
    digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    page_url = "http://example.com/a b"
    digest_header = {"WARC-Payload-Digest": f"SHA1:{digest.lower()}"}
    records = [
        make_record("warcinfo", 1, None, b"software: test"),
        make_record("revisit", 3, page_url, b"", **digest_header),
        make_record("request", 2, page_url, b"GET /a%20b HTTP/1.1\r\n\r\n"),
        make_record(
            "response",
            2,
            f"<{page_url}>",
            b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\nhello",
        ),
        make_record("response", 1, "ftp://example.org/file", b"hello"),
    ]
    (tmp_path / "segment").mkdir()
    (tmp_path / "segment" / "0.warc.gz").write_bytes(b"".join(records))
    manifest_df = spark.createDataFrame([("segment/0.warc.gz",)], "archive string")
    index_df = capture_index.build_index(
        warc.read_from_manifest(manifest_df, str(tmp_path))
    )
    columns = "position", "url_key", "record_type", "payload_bytes", "payload_digest"
    assert sorted(map(tuple, index_df.select(*columns).collect())) == [
        (0, "com,example)/a%20b", "response", 5, digest),
        (1, "com,example)/a%20b", "revisit", None, digest),
        (2, "org,example)/file", "response", 5, digest),
    ]


def test_payloads_round_trip_and_are_readable_by_offset(spark, tmp_path):
    pages_df = spark.createDataFrame(ROWS, PAGE_SCHEMA).coalesce(1)
    warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=100, file_bytes=700)
    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(b"\x1f")
    records = warc.read_archives(spark, str(tmp_path)).collect()

    expected = Counter((page_id, (html or "").encode()) for page_id, _, html in ROWS)
    assert Counter((row.page_id, bytes(row.payload)) for row in records) == expected
    assert len({row.archive for row in records}) > 2
    for row in records:
        gzip_member = (tmp_path / row.archive).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert gzip.decompress(gzip_member).startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )
        assert gzip.decompress(gzip_member).endswith(
            b"\r\n\r\n" + row.payload + b"\r\n\r\n"
        )


def test_truncated_archive_raises_error():
    record = warc_format.build_compressed_record(
        {"WARC-Type": "resource"}, b"content", 1
    )
    with pytest.raises(ValueError, match="ends inside"):
        list(warc_format.read_records(io.BytesIO(record + record[:-3])))


def test_index_orders_hot_url_captures_across_tasks(spark, tmp_path):
    start = datetime(2025, 1, 1, tzinfo=UTC)
    rows = [
        (
            n,
            f"https://example.com/{n % 41 if n % 2 else 'hot'}",
            "",
            start + timedelta(n * 37 % 90),
        )
        for n in range(1200)
    ]
    pages_df = spark.createDataFrame(rows, f"{PAGE_SCHEMA}, fetched timestamp")
    warc.write_archives(
        pages_df, str(tmp_path), time_column="fetched", file_bytes=50_000
    )
    index_df = capture_index.build_index(
        warc.read_archives(spark, str(tmp_path)), block_lines=5
    )
    captures = (
        capture_index.with_capture_numbers(index_df).orderBy("position").collect()
    )

    assert [row.position for row in captures] == list(range(1200))
    assert [rows[row.page_id][1::2] for row in captures] == sorted(
        row[1::2] for row in rows
    )
    hot_captures = [row for row in captures if row.url_key == "com,example)/hot"]
    assert [row.capture_number for row in hot_captures] == list(range(1, 601))
    assert {row.n_captures for row in hot_captures} == {600}
    hot_files_df = index_df.filter(F.col("url").endswith("hot")).select(
        F.input_file_name()
    )
    assert hot_files_df.distinct().count() > 1


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user@WWW.Example.com:443/Path?b=2&a=1#top": "com,example)/path?a=1&b=2",
        "http://m.example.org:8080": "org,example,m:8080)/",
        "example.net?x=1": "net,example)/?x=1",
        None: "",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert (
        dict(urls_df.select("url", capture_index.url_key(F.col("url"))).collect())
        == expected_keys
    )


@given(st.lists(st.lists(st.integers(0, 20))))
def test_loser_tree_merges_sorted_runs(runs):
    merged = loser_tree.merge([iter(sorted(run)) for run in runs])
    assert list(merged) == sorted(item for run in runs for item in run)
