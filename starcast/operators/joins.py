"""Skew-resistant joins for data in which one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from starcast.storage.key_ranges import DistinctKeys
from starcast.storage.scratch import materialize


def join_aggregate(
    df: DataFrame, aggregate: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate with one row per `key`.

    In a direct join the aggregate would keep its partitioning, and adaptive query execution could not
    split a skewed partition. Once materialized, it is broadcast if its measured size is small, and
    otherwise reshuffled, so that the hot key can be split.
    """
    return df.join(
        materialize(aggregate), key if isinstance(key, str) else list(key), how
    )


def matching(table: DataFrame, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of a large `table` whose `key` appears in `df`, as a scratch table.

    The keys are counted and broadcast if there are few, so the table is scanned but never shuffled. For repeated
    lookups, prefer a `HashRangeTable`, which also avoids the full scan.
    """
    return materialize(DistinctKeys(df, key).pick(table))


def join_bucketed_table(
    df: DataFrame,
    table: DataFrame,
    key: str,
    hot_keys: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join `df` to a table bucketed by its unique string `key`, without shuffling the table.

    Spark cannot split a hot key in a bucketed join. The table's row for each of the `hot_keys` is therefore
    broadcast, while rows of `df` with a hot or null key are spread across buckets by the `salt`.
    """

    def prefix_columns(lookup: DataFrame, prefix: str) -> DataFrame:
        return lookup.toDF(*(prefix + name for name in table.columns))

    is_hot_key = col(key).isin(list(hot_keys))
    is_regular_key = col(key).isNotNull() & ~is_hot_key
    joined = (
        df.withColumn(
            "_route", when(is_regular_key, col(key)).otherwise(salt.cast("string"))
        )
        .join(
            prefix_columns(table, "_routed_"),
            (col("_route") == col(f"_routed_{key}")) & is_regular_key,
            "left",
        )
        .join(
            broadcast(prefix_columns(table.filter(is_hot_key), "_sent_")),
            col(key) == col(f"_sent_{key}"),
            "left",
        )
    )
    coalesced = {
        name: coalesce(f"_routed_{name}", f"_sent_{name}").alias(name)
        for name in table.columns
    }
    is_matched = coalesced.pop(key).isNotNull()
    return (joined if how == "left" else joined.filter(is_matched)).select(
        key, *df.drop(key).columns, *coalesced.values()
    )


def with_membership_flag(
    df: DataFrame, members: DataFrame, flag_column: str
) -> DataFrame:
    """Add `flag_column`, which is true if the row matches one of the distinct `members` on all their columns."""
    joined = df.join(
        members.withColumn(flag_column, lit(True)), members.columns, "left"
    )
    return joined.withColumn(flag_column, col(flag_column).isNotNull())
