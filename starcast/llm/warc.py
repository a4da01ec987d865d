"""Build, read and write WARC records (ISO 28500) as rows of `record_no` and `record` (the raw bytes)."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    substring_index,
    unhex,
    when,
)

from starcast.llm.inputs import deduplicate_by_id
from starcast.llm.tasks import ship_package
from starcast.operators.joins import join_aggregate
from starcast.operators.ordering import with_row_index
from starcast.storage.scratch import materialize

# Terminates both a header block and a record.
BLANK_LINE = "\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)


def build_page_records(
    pages: DataFrame,
    crawl: str = "crawl",
    fetched_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Build one WARC record per page, numbered by `page_id`, with the UTF-8 `html` as its HTTP response payload.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes the response
    record and the others become revisit records that refer to it. Null html becomes an empty payload, and html is
    never truncated. A null or empty url becomes `about:blank`, and whitespace in urls is percent-encoded. Ids are
    handled by `deduplicate_by_id`, and empty input produces no records.

    Args:
        crawl: The crawl name, used to namespace record ids. Must not contain whitespace.
        fetched_at: The `WARC-Date` of every record.
    """
    payload = (
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload")
    )
    pages = deduplicate_by_id(
        pages.select(col("page_id").cast("long"), col("url").cast("string"), payload),
        "page_id",
    )
    large_pages = pages.filter(length("payload") >= min_revisit_bytes)
    digests = materialize(
        large_pages.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    )
    digest_groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("n_pages")
    )
    duplicate_groups = digest_groups.filter(col("n_pages") > 1)
    revisits = join_aggregate(digests, duplicate_groups, "digest").filter(
        col("page_id") != col("refers_to")
    )
    pages_with_refs = join_aggregate(
        pages, revisits.select("page_id", "refers_to"), "page_id", "left"
    )

    def format_record_id(column: str) -> Column:
        return concat(
            lit(f"<urn:starcast:{crawl}:"), col(column).cast("string"), lit(">")
        )

    is_revisit = col("refers_to").isNotNull()
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("payload"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_record_id("page_id"),
        "WARC-Date": lit(fetched_at),
        "WARC-Target-URI": _target_uri(col("url")),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Refers-To": format_record_id("refers_to"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    record = concat(
        _format_header("WARC/1.1", warc_fields),
        http_header,
        body,
        lit(BLANK_LINE.encode()),
    )
    return pages_with_refs.select(
        col("page_id").alias("record_no"), record.alias("record")
    )


def split_records(records: DataFrame) -> DataFrame:
    """Split each record losslessly into `head` (WARC and any HTTP headers), `payload` and `tail`."""
    record = col("record")
    text = col("record").cast("string")
    is_http = substring_index(text, BLANK_LINE, 1).rlike(
        r"(?i)\r\ncontent-type:[ \t]*application/http"
    )
    warc_header, warc_and_http_headers = (
        substring_index(text, BLANK_LINE, count) for count in (1, 2)
    )
    headers = when(is_http, warc_and_http_headers).otherwise(warc_header)
    with_head_size = records.select(
        "record_no", "record", (octet_length(headers) + len(BLANK_LINE)).alias("n_head")
    )
    head_size = col("n_head")
    payload_size = greatest(length(record) - head_size - len(BLANK_LINE), lit(0))
    return with_head_size.select(
        "record_no",
        substring(record, 1, head_size).alias("head"),
        substring(record, head_size + 1, payload_size).alias("payload"),
        substring(record, head_size + payload_size + 1, len(BLANK_LINE)).alias("tail"),
    )


def describe_records(records: DataFrame) -> DataFrame:
    """Return each record's `record_type`, `target_uri`, `payload_bytes` and SHA-1 `payload_digest`.

    Size and digest are computed from the payload, not read from a header. A revisit inherits both from the record it
    references and gets that record's number as `refers_to`; all three are null if that record is not in the input.
    """
    warc_header = substring_index(col("head").cast("string"), BLANK_LINE, 1)

    def extract_field(name: str) -> Column:
        return nullif(
            regexp_extract(warc_header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
        )

    parsed = materialize(
        split_records(records).select(
            "record_no",
            extract_field("WARC-Type").alias("record_type"),
            extract_field("WARC-Target-URI").alias("target_uri"),
            extract_field("WARC-Record-ID").alias("record_id"),
            extract_field("WARC-Refers-To").alias("original_id"),
            length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
        )
    )
    record_cols = ["record_no", "record_type", "target_uri"]
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = col("record_type").eqNullSafe("revisit")
    first_record = F.min(
        struct(col("record_no").alias("refers_to"), *payload_cols)
    ).alias("first")
    originals = (
        parsed.filter(~is_revisit)
        .groupBy(col("record_id").alias("original_id"))
        .agg(first_record)
    )
    revisits = parsed.filter(is_revisit).select(*record_cols, "original_id")
    resolved = join_aggregate(revisits, originals, "original_id", "left").select(
        *record_cols, "first.*"
    )
    return (
        parsed.filter(~is_revisit)
        .select(*record_cols, *payload_cols)
        .unionByName(resolved, allowMissingColumns=True)
    )


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write one WARC file per partition to a new directory, each sorted by `record_no`.

    Null and empty records are dropped, duplicates are preserved, and empty input produces an empty file.
    """
    records = records.filter(length("record") > 0)
    content = substring("record", 1, length("record") - len(BLANK_LINE)).cast("string")
    records.sortWithinPartitions("record_no").select(content).write.text(
        path, compression, lineSep=BLANK_LINE
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files of up to 2 GB each, numbering records from 0 by file name and position.

    An empty file yields no records. A truncated or malformed file fails the job.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, content in (
            row for batch in batches for row in zip(batch["path"], batch["content"])
        ):
            for chunk in batched(
                enumerate(_parse_records(content.as_py(), file_path.as_py())), 64
            ):
                positions, raw_records = zip(*chunk)
                yield pa.record_batch(
                    {
                        "path": [file_path.as_py()] * len(chunk),
                        "position": positions,
                        "record": raw_records,
                    }
                )

    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    records = materialize(
        files.mapInArrow(parse_files, "path STRING, position BIGINT, record BINARY")
    )
    record_numbers = with_row_index(
        records.drop("record"), ["path", "position"], "record_no"
    )
    return records.join(record_numbers, ["path", "position"]).select(
        "record_no", "record"
    )


def _parse_records(content: bytes, file_path: str) -> Iterator[bytes]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    while header := stream.readline():
        while not header.endswith(BLANK_LINE.encode()) and (line := stream.readline()):
            header += line
        if not header.startswith(b"WARC/") or not (
            length_match := _CONTENT_LENGTH.search(header)
        ):
            raise ValueError(
                f"{file_path} has no valid WARC header before byte {stream.tell()}"
            )
        block = stream.read(int(length_match[1]))
        terminator = stream.read(len(BLANK_LINE))
        if terminator != BLANK_LINE.encode():
            raise ValueError(
                f"{file_path} has a record of the wrong length before byte {stream.tell()}"
            )
        yield header + block + terminator


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block as bytes, including the trailing blank line. Null fields are omitted."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _target_uri(url: Column) -> Column:
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))
