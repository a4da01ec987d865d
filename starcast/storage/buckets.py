"""Bucketed Parquet tables, which can be joined on the bucket key without a shuffle or sort.

Spark stores a table's bucket spec in its catalog. This module also writes it to the table's folder, so any
session can open the table by path. Other readers see a plain Parquet folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcast.storage.filesystem import (
    is_folder,
    list_entries,
    qualify_path,
    read_json,
    write_json,
)

_BUCKET_SPEC_FILE = "_buckets.json"


def write_bucketed_table(df: DataFrame, path: str, key: str, n_buckets: int) -> None:
    """Write a new folder with one sorted file per bucket; fails if the path already exists."""
    spark = df.sparkSession
    if is_folder(spark, path) or list_entries(spark, path):
        raise FileExistsError(f"{path} exists")
    with _temporary_table_name(spark) as table_name:
        writer = (
            df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
        )
        writer.saveAsTable(table_name, "parquet", path=qualify_path(spark, path))
    write_json(
        spark,
        f"{path}/{_BUCKET_SPEC_FILE}",
        {"key": key, "n_buckets": n_buckets, "schema": df.schema.jsonValue()},
    )


def read_bucket_count(spark: SparkSession, path: str) -> int:
    """Return the number of buckets, or 0 if the path was not written by `write_bucketed_table`."""
    has_spec = is_folder(spark, path) and list_entries(
        spark, f"{path}/{_BUCKET_SPEC_FILE}"
    )
    return (
        read_json(spark, f"{path}/{_BUCKET_SPEC_FILE}")["n_buckets"] if has_spec else 0
    )


def read_bucketed_table(spark: SparkSession, path: str) -> DataFrame:
    spec = read_json(spark, f"{path}/{_BUCKET_SPEC_FILE}")
    schema = StructType.fromJson(spec["schema"])
    key = f"`{schema[spec['key']].name.replace('`', '``')}`"
    n_buckets = int(spec["n_buckets"])
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and DataFrames remain usable."""
    table_name = f"starcast_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
