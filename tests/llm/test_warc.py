"""Test byte-exact round trips through the archive and WARC files, using synthetic pages and corruption."""

from __future__ import annotations

import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from starcast.llm.archive import read_archive, write_archive
from starcast.llm.queries import WEB_ARCHIVE_SQL, web_archive
from starcast.llm.warc import (
    describe_records,
    build_page_records,
    read_warc_files,
    write_warc_files,
)
from tests.comparison import assert_matches_sql, assert_same_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
RECORDS_SCHEMA = "record_no BIGINT, record BINARY"

_HTML = [None, "", "é" * 500, "é" * 499 + "x", "<p>" * 700_000]
_HTML.append("a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n")
_URLS = [
    None,
    "",
    "http://example.com/a b\r\n\r\nWARC-Type: revisit",
    "http://example.com/ü",
]
EDGE_CASE_PAGES = [(n - 3, _URLS[n % 4], html) for n, html in enumerate(_HTML * 3)]


def record(block, content_type="application/http;msgtype=response"):
    fields = f"content-type:{content_type}\r\nX-Note:  kept \r\n\tas is\r\nCONTENT-LENGTH: {len(block)}"
    header = f"WARC/1.0\r\n{fields}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


BINARY = bytes(range(256)) + b"\r\n\r\n\xe2"
EXTERNAL_RECORDS = [
    record(b"HTTP/1.0 200 \xfcber\r\nA: 1\r\nA: \xe2\r\n\r\n" + BINARY),
    record(BINARY, "image/png"),
    record(b"", "text/plain"),
    record(b"HTTP/1.1 304 cut short"),
]


def test_sample_data_matches_sql(spark, sample_dir):
    assert_matches_sql(web_archive(spark, sample_dir), WEB_ARCHIVE_SQL, sample_dir)


def test_edge_cases_match_sql(spark, table, cluttered, tmp_path):
    table(EDGE_CASE_PAGES, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/plain/pages.parquet"
    )
    cluttered(
        table([*EDGE_CASE_PAGES, EDGE_CASE_PAGES[2], (None, "u", "h")], PAGES_SCHEMA)
    ).write.parquet(f"{tmp_path}/pages.parquet")
    metadata_df = web_archive(spark, str(tmp_path), f"{tmp_path}/archive")
    assert_matches_sql(metadata_df, WEB_ARCHIVE_SQL, f"{tmp_path}/plain")
    assert (
        spark.read.parquet(f"{tmp_path}/archive/part=payloads").count()
        == len(_HTML) - 1
    )


def test_web_archive_matches_brute_force(spark, table, tmp_path):
    table(EDGE_CASE_PAGES, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    payloads = {page_id: (html or "").encode() for page_id, _, html in EDGE_CASE_PAGES}
    expected = []
    for page_id, payload in payloads.items():
        canonical_id = max(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert_same_rows(web_archive(spark, str(tmp_path)).select(columns), expected)


def test_empty_table(spark, table, tmp_path):
    table([], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert web_archive(spark, str(tmp_path)).collect() == []


def test_serializes_response_and_revisit_records(table):
    pages_df = table(
        [(1, None, "hé"), (2, "http://example.com/a b", "hé")], PAGES_SCHEMA
    )
    records_df = build_page_records(
        pages_df, "spring", "2031-03-04T05:06:07Z", min_revisit_bytes=3
    )
    (_, revisit), (_, response) = sorted(records_df.collect())
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 3\r\n\r\n"
    assert response.decode() == (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:starcast:spring:2>\r\n"
        "WARC-Date: 2031-03-04T05:06:07Z\r\nWARC-Target-URI: http://example.com/a%20b\r\n"
        f"WARC-Payload-Digest: sha1:{hashlib.sha1('hé'.encode()).hexdigest()}\r\n"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(http_header) + 3}\r\n\r\n{http_header}hé\r\n\r\n"
    )
    assert b"\r\nWARC-Refers-To: <urn:starcast:spring:2>\r\n" in revisit
    assert revisit.decode().endswith(
        f"Content-Length: {len(http_header)}\r\n\r\n{http_header}\r\n\r\n"
    )
    orphan_revisit_df = describe_records(records_df.filter("record_no = 1"))
    assert_same_rows(
        orphan_revisit_df, [(1, "revisit", "about:blank", None, None, None)]
    )


def test_archive_round_trips_records_and_deduplicates_payloads(spark, table, tmp_path):
    rows = list(enumerate([*EXTERNAL_RECORDS, b"", b"no record\xff"]))
    write_archive(
        table([*rows, rows[0], (9, None)], RECORDS_SCHEMA), f"{tmp_path}/archive"
    )
    assert_same_rows(read_archive(spark, f"{tmp_path}/archive"), rows)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/archive/part=payloads").select("payload"),
        [(BINARY,), (b"",)],
    )


@pytest.mark.parametrize("n_rows", [0, 1], ids=["missing", "altered"])
def test_read_archive_raises_on_missing_or_corrupt_payload(
    spark, table, tmp_path, n_rows
):
    write_archive(
        table([(1, EXTERNAL_RECORDS[0])], RECORDS_SCHEMA), f"{tmp_path}/sound"
    )
    for partition in ("headers", "payloads"):
        arrow_table = pq.read_table(
            tmp_path / "sound" / f"part={partition}", partitioning=None
        )
        if partition == "payloads":
            arrow_table = arrow_table.drop_columns("payload").append_column(
                "payload", pa.array([b"rot"])
            )[:n_rows]
        (tmp_path / "damaged" / f"part={partition}").mkdir(parents=True)
        pq.write_table(
            arrow_table, tmp_path / "damaged" / f"part={partition}" / "rows.parquet"
        )
    with pytest.raises(PySparkException, match="intact payload"):
        read_archive(spark, f"{tmp_path}/damaged").collect()


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_warc_files_concatenate_records_in_order(spark, table, tmp_path, compression):
    rows = list(enumerate(EXTERNAL_RECORDS * 3))
    write_warc_files(table(rows, RECORDS_SCHEMA), f"{tmp_path}/files", compression)
    content = b"".join(
        part.read_bytes() for part in sorted(tmp_path.glob("files/part-*"))
    )
    assert (gzip.decompress(content) if compression == "gzip" else content) == b"".join(
        EXTERNAL_RECORDS * 3
    )
    assert_same_rows(read_warc_files(spark, f"{tmp_path}/files"), rows)


@pytest.mark.parametrize(
    "records",
    [[], [None, EXTERNAL_RECORDS[0], b"", EXTERNAL_RECORDS[0]]],
    ids=["none", "odd"],
)
def test_warc_files_skip_null_and_empty_records(spark, table, tmp_path, records):
    write_warc_files(
        table(list(enumerate(records)), RECORDS_SCHEMA), f"{tmp_path}/files"
    )
    assert_same_rows(
        read_warc_files(spark, f"{tmp_path}/files"),
        list(enumerate(filter(None, records))),
    )


def test_rejects_truncated_warc_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(EXTERNAL_RECORDS[0][:-9])
    with pytest.raises(PySparkException, match="wrong length"):
        read_warc_files(spark, str(tmp_path))
