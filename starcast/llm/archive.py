"""A content-addressed archive of WARC records.

    <path>/part=payloads   deduplicated payloads, keyed by SHA-256 digest
    <path>/part=headers    the raw bytes before and after each record's payload, with the payload digest

Joining the two partitions on the digest reconstructs every record byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    raise_error,
    sha2,
    struct,
    when,
)

from starcast.llm.warc import split_records

_FIELDS = {
    "digest": "STRING",
    "record_no": "BIGINT",
    "head": "BINARY",
    "tail": "BINARY",
    "payload": "BINARY",
}


def write_archive(records_df: DataFrame, path: str) -> None:
    """Write (`record_no`, `record`) rows to a new archive in a single pass.

    Payloads are deduplicated by content, map-side first, so even a payload shared by a third of all records
    is shuffled only once per task. Any bytes can be stored, including empty or malformed records. Null records
    are dropped, rows are deduplicated on both columns, and an empty input produces an empty archive.
    """

    def build_row(partition: str, *fields: str) -> Column:
        columns = [
            col(key) if key in fields else lit(None).cast(dtype).alias(key)
            for key, dtype in _FIELDS.items()
        ]
        return struct(*columns, lit(partition).alias("part"))

    hashed_df = split_records(records_df).withColumn("digest", sha2("payload", 256))
    rows = array(
        build_row("headers", "digest", "record_no", "head", "tail"),
        build_row("payloads", "digest", "payload"),
    )
    archive_df = hashed_df.select(inline(when(col("digest").isNotNull(), rows)))
    archive_df.distinct().write.partitionBy("part").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived (`record_no`, `record`) rows. Evaluation fails on a missing payload or a digest mismatch."""
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in {**_FIELDS, "part": "STRING"}.items()
    )
    archive_df = spark.read.schema(schema).parquet(path)
    headers_df = archive_df.filter(col("part") == "headers").select(
        "digest", "record_no", "head", "tail"
    )
    payloads_df = archive_df.filter(col("part") == "payloads").select(
        "digest", "payload"
    )
    error = raise_error(
        concat(lit(f"{path} lacks an intact payload with the digest "), "digest")
    )
    record = when(
        sha2("payload", 256) == col("digest"), concat("head", "payload", "tail")
    ).otherwise(error)
    return headers_df.join(payloads_df, "digest", "left").select(
        "record_no", record.alias("record")
    )
