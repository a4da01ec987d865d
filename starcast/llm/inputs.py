"""Corpus table readers and the id deduplication shared by operators that are keyed by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, desc, struct, to_json

from starcast.operators.ordering import top_n_per_group
from starcast.storage.scratch import materialize


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory.

    The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `embeddings`
    (vec_id, embedding) and `pages` (page_id, url, html).
    """
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def select_id_and_text(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return documents.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )


def deduplicate_by_id(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    Keeps the row with the greatest `text`, if that column exists, breaking ties by the greatest JSON serialization.
    The duplicate check reads only the id column, so wide columns are not shuffled when ids are already unique.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.groupBy(id_col).count().agg(F.max("count")).first()[0] in (None, 1):
        return df
    order = [desc("row.text")] * ("text" in df.columns) + [desc(to_json("row"))]
    return materialize(
        top_n_per_group(
            df.select(id_col, struct("*").alias("row")), [id_col], order, 1
        ).select("row.*")
    )


def total(df: DataFrame, column: Column | str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def in_fold(folds: int, fold: int) -> Column:
    """Return whether a document is in `fold`, assigned by the CRC-32 of its id string modulo `folds`."""
    return crc32(col("doc_id").cast("string")) % folds == fold
