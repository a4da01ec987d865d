"""Readers for the input tables in a data folder, each a Parquet file or folder named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.features import PROFILE_TABLES, Profiles
from starcast.sources import schemas

TABLE_SCHEMAS = {
    "ratings": schemas.RATINGS,
    "requests": schemas.REQUESTS,
    "user_profiles": schemas.USERS,
    "business_profiles": schemas.BUSINESSES,
    "prior_scores": schemas.SCORES,
    "rating_feed": schemas.FEED,
    "rating_lines": schemas.LINES,
    "request_lines": schemas.LINES,
    "user_lines": schemas.LINES,
    "business_lines": schemas.LINES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_profile_tables(spark: SparkSession, data_dir: str) -> Profiles:
    """Read both profile tables, preserving their bucketing if they were written by `Profiles.in_buckets`."""
    bucketed = Profiles.from_buckets(spark, data_dir)
    return bucketed or Profiles(
        *(read_table(spark, data_dir, name) for name in PROFILE_TABLES)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = 1000
) -> DataFrame:
    """Read a table as a file stream. If `files_per_batch` is None, each micro-batch reads all new files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a folder or a glob. The braces make a glob that also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
