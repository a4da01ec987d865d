"""Ranking and row numbering that avoid moving an entire table or a large group into a single task."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    floor,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from starcast.operators.joins import with_membership_flag
from starcast.sources.literals import create_literal_table
from starcast.storage.scratch import materialize, materialize_counted

# Maximum size of a group that is indexed in a single task.
MAX_WINDOW_ROWS = 100_000

_COUNT_BUCKETS = 8192


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `rank_no`.

    Spark applies the limit both before and after the shuffle, so each input partition
    shuffles at most `limit` rows of a skewed group. This holds for limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, 1000 by default.
    """
    rank_no = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("rank_no", rank_no).filter(col("rank_no") <= limit)


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the greatest values in the `order` columns."""
    return top_n_per_group(rows, key, [desc(column) for column in order], 1).drop(
        "rank_no"
    )


def with_surrogate_key(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique numeric key that is cheaper to shuffle than the id. Rows are materialized to keep it stable."""
    return materialize(rows.withColumn(name, monotonically_increasing_id()))


def with_row_index(
    rows: DataFrame, order: Sequence[Column | str], name: str = "row_index"
) -> DataFrame:
    """Add a contiguous 0-based row index in the given order.

    The rows are range-partitioned and indexed within each partition. Only one summary row per
    partition is collected, to compute the offsets that make those indexes global.
    """
    with_ids = materialize(
        rows.orderBy(*order).withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        with_ids.groupBy("_slice").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_slice"] + 1 if partition_stats else 0)
    rows_before = 0
    for partition_id, first_id, n_rows in partition_stats:
        offsets[partition_id] = rows_before - first_id
        rows_before += n_rows
    offset = from_json(lit(json.dumps(offsets)), "ARRAY<BIGINT>")[col("_slice")]
    return with_ids.withColumn(name, col("_serial") + offset).drop("_slice", "_serial")


def with_split_index(
    rows: DataFrame, split_col: str, name: str = "row_index"
) -> DataFrame:
    """Add a contiguous 0-based row index to a file scan, ordered by `split_col` and then by position in the file.

    No rows are sorted or shuffled. Each split is indexed locally, then offset using the per-split row counts.

    Args:
        split_col: Column that identifies and orders the input splits, such as `file_split`. Dropped from the result.
    """
    with_ids = with_surrogate_key(rows, "_serial")
    return _apply_split_offsets(
        with_ids,
        split_col,
        sorted(with_ids.groupBy(split_col).agg(*_split_aggregates()).collect()),
        name,
    )


def with_presorted_index(
    rows: DataFrame, split_col: str, key: str, name: str = "row_index"
) -> DataFrame:
    """Index rows by `key` like `with_row_index`, optimized for a file scan that is likely already sorted.

    If the splits' key ranges do not overlap, they are indexed as in `with_split_index`. Otherwise all rows are sorted.
    """
    with_ids = with_surrogate_key(rows.sortWithinPartitions(key), "_serial")
    key_aggs = (
        F.min(key).alias("low"),
        F.max(key).alias("high"),
        count(key).alias("n_keys"),
    )
    split_stats = (
        with_ids.groupBy(split_col).agg(*_split_aggregates(), *key_aggs).collect()
    )
    if all(split.n_keys == split.n_rows for split in split_stats):
        split_stats.sort(key=lambda split: split.low)
        if all(prev.high < curr.low for prev, curr in pairwise(split_stats)):
            return _apply_split_offsets(with_ids, split_col, split_stats, name)
    return with_row_index(with_ids.drop(split_col, "_serial"), [key], name)


def _split_aggregates() -> list[Column]:
    return [F.min("_serial").alias("first_serial"), count("*").alias("n_rows")]


def _apply_split_offsets(
    with_ids: DataFrame, split_col: str, split_stats: Sequence[Row], name: str
) -> DataFrame:
    """Add a global index using one offset per split. Broadcasting is safe, as the driver already lists every split."""
    start_indexes = accumulate((split.n_rows for split in split_stats), initial=0)
    offsets = [
        (split[split_col], start - split.first_serial)
        for split, start in zip(split_stats, start_indexes)
    ]
    schema = with_ids.select(split_col, col("_serial").alias("_shift")).schema
    with_offsets = with_ids.join(
        broadcast(create_literal_table(with_ids.sparkSession, offsets, schema)),
        split_col,
    )
    return with_offsets.withColumn(name, col("_serial") + col("_shift")).drop(
        split_col, "_serial", "_shift"
    )


def find_oversized_groups(rows: DataFrame, group_col: str) -> tuple[DataFrame, int]:
    """Return the groups with more than `MAX_WINDOW_ROWS` rows, and the number of such groups.

    Rows are counted by hash bucket first, so only the keys in oversized buckets are shuffled.
    """
    keys = rows.select(
        group_col, pmod(xxhash64(group_col), lit(_COUNT_BUCKETS)).alias("_bucket")
    )
    is_large = col("count") > MAX_WINDOW_ROWS
    buckets = ", ".join(
        str(bucket)
        for bucket, _ in keys.groupBy("_bucket").count().filter(is_large).collect()
    )
    if not buckets:
        return rows.select(group_col).limit(0), 0
    group_sizes = keys.filter(f"_bucket IN ({buckets})").groupBy(group_col).count()
    return materialize_counted(group_sizes.filter(is_large).select(group_col))


def with_group_index(
    rows: DataFrame,
    group_col: str,
    order: Sequence[Column | str],
    deduplicate: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    code: str | None = None,
) -> DataFrame:
    """Add `group_size` and a 0-based `group_index` in the given order, for non-null groups of any size.

    Groups are counted first. Those with up to `MAX_WINDOW_ROWS` rows are indexed with a window function. Larger
    groups are indexed with `with_row_index`, and each group's first index is then subtracted.

    Args:
        deduplicate: Deduplicates rows within each group before indexing, reusing the same shuffle.
        code: Name of an optional output column with a unique id per group. Materialize the result to keep it stable.
    """
    group_window = Window.partitionBy(group_col).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def with_code(df: DataFrame, value: Column) -> DataFrame:
        return df.withColumn(code, value) if code else df

    def index_with_window(df: DataFrame) -> DataFrame:
        index = (
            row_number()
            .over(Window.partitionBy(group_col).orderBy(*order))
            .cast("long")
            - 1
        )
        size = count("*").over(group_window.orderBy(*order))
        numbered = deduplicate(df.repartition(group_col)).withColumns(
            {"group_size": size, "group_index": index}
        )
        return with_code(numbered, monotonically_increasing_id() - col("group_index"))

    oversized, n_oversized = find_oversized_groups(rows, group_col)
    if n_oversized == 0:
        return index_with_window(rows)

    # Materialize, because Spark does not split a skewed join key if a downstream window reuses the join's partitioning.
    flagged = materialize(with_membership_flag(rows, oversized, "_is_large"))
    large, small = (
        flagged.filter(col("_is_large") == is_large).drop("_is_large")
        for is_large in (True, False)
    )
    # Join the group totals on (group, block) to avoid a skewed join key.
    block = floor(col("_index") / MAX_WINDOW_ROWS)
    indexed = with_row_index(
        deduplicate(large), [group_col, *order], "_index"
    ).withColumn("_block", block)
    block_stats = indexed.groupBy(group_col, "_block").agg(
        F.min("_index").alias("_first"), count("*").alias("group_size")
    )
    totals = block_stats.withColumns(
        {
            "_first": F.min("_first").over(group_window),
            "group_size": F.sum("group_size").over(group_window),
        }
    )
    return (
        with_code(
            indexed.join(materialize(totals), [group_col, "_block"]), -1 - col("_first")
        )
        .withColumn("group_index", col("_index") - col("_first"))
        .drop("_index", "_block", "_first")
        .unionByName(index_with_window(small))
    )
