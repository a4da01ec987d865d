"""Readers that load raw exports as line tables, and parsers that assign each line a status instead of failing.

A line table has `line_id`, `file_name` and `line_text`. The id may be of any type that sorts
in file order. Each parser returns `line_id`, `file_name`, `status`, the typed fields (null unless
the status is "ok") and `line_text` (null when the status is "ok").
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from starcast.functions import json_fields
from starcast.functions.numeric import parse_decimal
from starcast.operators.joins import join_aggregate
from starcast.sources import schemas
from starcast.storage.filesystem import expand_glob

OK = "ok"
HEADER = "header"


def file_split() -> Column:
    """Return a struct of a row's source file path and split offset. Must be selected directly on a file scan."""
    return struct(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("start"),
    )


def file_position(block: Column) -> Column:
    """Return a sort key that orders scanned rows by file name, then by position within the file.

    It needs no shuffle, but use it only for ordering: its value may differ between scans.
    """
    return struct(block.alias("block"), monotonically_increasing_id().alias("serial"))


def scanned_lines(text: DataFrame) -> DataFrame:
    """Convert a text scan to a line table. The scan must select `file_split()` as `block`."""
    return text.select(
        file_position(col("block")).alias("line_id"),
        col("block.path").alias("file_name"),
        col("value").alias("line_text"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under a path or glob as a line table."""
    return scanned_lines(
        spark.read.text(expand_glob(spark, path)).select(
            "value", file_split().alias("block")
        )
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse unquoted `user_id,business_id,stars`. The status is "header", "short", "empty_id", "bad_stars" or "ok"."""
    return _parse_csv(lines, needs_stars=True)


def parse_request_lines(lines: DataFrame) -> DataFrame:
    """Parse unquoted `user_id,business_id[,stars]`. The status is "header", "short", "empty_id" or "ok"."""
    return _parse_csv(lines, needs_stars=False)


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """Parse user profiles from JSON Lines. The status is "malformed", "no_id" or "ok"."""
    return _parse_json(lines, schemas.USERS, "user_id")


def parse_business_lines(lines: DataFrame) -> DataFrame:
    """Parse business profiles from JSON Lines. Non-string attribute values are kept as JSON text."""
    return _parse_json(lines, schemas.BUSINESSES, "business_id")


def get_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return `line_id` and the typed fields of the valid lines."""
    return parsed.filter(col("status") == OK).drop("file_name", "status", "line_text")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their file name, text and `reason`."""
    return parsed.filter(~col("status").isin(OK, HEADER)).select(
        "line_id", "file_name", col("status").alias("reason"), "line_text"
    )


def _parse_csv(lines: DataFrame, needs_stars: bool) -> DataFrame:
    headers = lines.groupBy("file_name").agg(
        min_by("line_text", "line_id").alias("header")
    )
    tokenized = join_aggregate(lines, headers, "file_name").withColumn(
        "fields", split("line_text", ",", 4)
    )
    user_id = get("fields", 0)
    business_id = get("fields", 1)
    stars = parse_decimal(get("fields", 2))
    status = (
        when(col("line_text") == col("header"), HEADER)
        .when(size("fields") < (3 if needs_stars else 2), "short")
        .when((user_id == "") | (business_id == ""), "empty_id")
        .when(lit(needs_stars) & stars.isNull(), "bad_stars")
        .otherwise(OK)
    )
    return _with_status(
        tokenized,
        status,
        {"user_id": user_id, "business_id": business_id, "stars": stars},
    )


def _parse_json(lines: DataFrame, ddl: str, id_field: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    text = col("line_text")
    sealed = col("sealed")
    untyped = col("untyped")
    parsed = lines.withColumns(
        {
            "sealed": json_fields.sealed_object(text, schema),
            "untyped": json_fields.untyped_fields(text, schema),
        }
    )
    fields = {
        field.name: json_fields.typed_field(field, untyped, sealed) for field in schema
    }
    is_malformed = ~json_fields.is_one_object(text, sealed)
    status = (
        when(is_malformed, "malformed")
        .when(fields[id_field] != "", OK)
        .otherwise("no_id")
    )
    return _with_status(parsed, status, fields)


def _with_status(
    lines: DataFrame, status: Column, fields: Mapping[str, Column]
) -> DataFrame:
    is_ok = col("status") == OK
    return lines.withColumn("status", status).select(
        "line_id",
        "file_name",
        "status",
        *(when(is_ok, value).alias(name) for name, value in fields.items()),
        when(~is_ok, col("line_text")).alias("line_text"),
    )
