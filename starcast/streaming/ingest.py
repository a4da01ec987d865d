"""Ingest ratings CSV files as they arrive, with exactly-once semantics.

Writes three `BatchTable`s to the job folder: `ratings`, `quarantine`, and `ledger`, which has one audit row per file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from starcast.sources import lines as raw
from starcast.storage.scratch import materialize, short_lived_scratch
from starcast.storage.tables import BatchTable
from starcast.streaming.runner import StreamJob, start

FILE_AUDIT_SCHEMA = "file_name STRING, n_headers BIGINT, n_accepted BIGINT, n_rejected BIGINT, sum_stars DOUBLE"


def ingest_rating_lines(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Ingest a stream of lines. All lines of a file must arrive in the same micro-batch."""
    return _start_ingestion(lines, lambda batch_df: batch_df, folder, every)


def ingest_rating_files(
    spark: SparkSession,
    landing_path: str,
    folder: str,
    every: str | None = None,
    files_per_batch: int = 1000,
) -> StreamJob:
    """Ingest files as they are moved into `landing_path`."""
    text_df = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        landing_path
    )
    return _start_ingestion(
        text_df.select("value", raw.file_split().alias("block")),
        raw.scanned_lines,
        folder,
        every,
    )


def _build_file_audit(parsed_df: DataFrame) -> DataFrame:
    status = col("status")
    return parsed_df.groupBy("file_name").agg(
        count_if(status == raw.HEADER).alias("n_headers"),
        count_if(status == raw.OK).alias("n_accepted"),
        count_if(~status.isin(raw.HEADER, raw.OK)).alias("n_rejected"),
        coalesce(F.sum("stars"), lit(0.0)).alias("sum_stars"),
    )


def _start_ingestion(
    stream_df: DataFrame,
    to_lines: Callable[[DataFrame], DataFrame],
    folder: str,
    every: str | None,
) -> StreamJob:
    spark = stream_df.sparkSession
    ratings_table = BatchTable(spark, f"{folder}/ratings")
    quarantine_table = BatchTable(spark, f"{folder}/quarantine")
    audit_table = BatchTable(spark, f"{folder}/ledger", schema=FILE_AUDIT_SCHEMA)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(spark):
            parsed_df = materialize(raw.parse_rating_lines(to_lines(batch_df)))
            ratings_table.append(raw.get_valid_rows(parsed_df), batch_id)
            quarantine_table.append(raw.get_rejected_lines(parsed_df), batch_id)
            # Write the audit table last, so that a file appears in it only after its rows are committed.
            audit_table.append(_build_file_audit(parsed_df), batch_id)

    return StreamJob(
        [
            start(
                stream_df.writeStream.foreachBatch(ingest_batch),
                f"{folder}/checkpoint",
                every,
            )
        ],
        audit_table.read,
    )
