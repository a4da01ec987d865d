"""Rating matrix partitioning for iterative algorithms that alternate between users and businesses."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starcast.functions.arrays import compress_arrays, decompress_arrays, find_runs
from starcast.operators.ordering import with_surrogate_key
from starcast.session import run_concurrently
from starcast.storage.scratch import materialize, materialize_counted

OTHER_SIDE = {"user": "business", "business": "user"}

# Ids with more cells than this are sharded across several partitions to limit skew.
SHARD_CELLS = 100_000

_MAX_BATCHES_PER_CHUNK = 200


class DualPartitionedMatrix(NamedTuple):
    """The rating matrix with numeric surrogate keys, partitioned and sorted once by user and once by business.

    Attributes:
        ids: Lookup table per side, with `<side>_id`, the surrogate key `<side>`, the cell count `<side>_cells`
            and the mean rating `<side>_mean`.
        layouts: The cells partitioned by each side. `<side>_is_spread` flags ids whose cells span several shards.
    """

    ids: dict[str, DataFrame]
    layouts: dict[str, DataFrame]

    def cells_with(self, side: str, side_df: DataFrame) -> DataFrame:
        """Join the cells to `side_df`, which must have `<side>` and `<side>_cells`. Only `side_df` is shuffled."""
        shards = explode(sequence(lit(0), _n_shards(side) - 1))
        return (
            self.layouts[side]
            .join(side_df.withColumn("shard", shards), [side, "shard"])
            .drop("shard")
        )


def sum_by_side(df: DataFrame, side: str, value: Column) -> DataFrame:
    """Return the row count `<side>_cells` and the `total` of `value` per `<side>` key. `value` must be non-null.

    Each partition holds few cells per key, so map-side aggregation barely reduces the row count. The partial sums
    are therefore shuffled as compressed arrays, which are less than half the size of the equivalent rows.
    """

    def sum_by_key(
        keys: np.ndarray, counts: np.ndarray, totals: np.ndarray
    ) -> list[np.ndarray]:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return [
            unique_keys,
            np.bincount(inverse, counts).astype(np.int64),
            np.bincount(inverse, totals),
        ]

    def encode_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _MAX_BATCHES_PER_CHUNK)):
            blocks, keys, values = (
                col.to_numpy()
                for col in pa.Table.from_batches(chunk).sort_by("block").columns
            )
            partials = []
            for start, n in zip(*find_runs(blocks)):
                unique_keys, *sums = sum_by_key(
                    keys[start : start + n], np.ones(n), values[start : start + n]
                )
                content = compress_arrays([np.diff(unique_keys, prepend=0), *sums])
                partials.append(
                    {
                        "block": blocks[start],
                        "n_codes": len(unique_keys),
                        "content": content,
                    }
                )
            yield pa.RecordBatch.from_pylist(partials)

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        parts = [
            decompress_arrays(row["content"], 3 * row["n_codes"]).reshape(3, -1)
            for row in partials.to_pylist()
        ]
        keys, (_, counts, totals) = np.concatenate(
            [part[0].cumsum() for part in parts]
        ), np.hstack(parts)
        return pa.table(
            sum_by_key(keys, counts, totals.view(np.float64)),
            names=[side, f"{side}_cells", "total"],
        )

    n_blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = df.select(
        pmod(xxhash64(side), lit(n_blocks)).alias("block"), side, value.cast("double")
    )
    partials = bucketed.toDF("block", "code", "value").mapInArrow(
        encode_partial_sums, "block BIGINT, n_codes BIGINT, content BINARY"
    )
    return partials.groupBy("block").applyInArrow(
        merge_partial_sums, f"{side} BIGINT, {side}_cells BIGINT, total DOUBLE"
    )


def materialize_matrix(cells: DataFrame) -> DataFrame:
    """Materialize the cells, unless `build_indexed_cells` has already done so."""
    return cells if "history_no" in cells.columns else materialize(cells)


@contextmanager
def swept_matrix(cells: DataFrame) -> Iterator[DualPartitionedMatrix]:
    """Cache both layouts of a materialized matrix until the context exits. Lost partitions are reshuffled.

    Cells from `build_indexed_cells` already include the user surrogate key, which avoids a join.
    """
    spark, cells = cells.sparkSession, cells.withColumnRenamed("history_no", "user")

    def build_id_lookup(side: str) -> DataFrame:
        aggregates = count("*").alias(f"{side}_cells"), avg("stars").alias(
            f"{side}_mean"
        )
        if side in cells.columns:
            return materialize(cells.groupBy(f"{side}_id", side).agg(*aggregates))
        return with_surrogate_key(cells.groupBy(f"{side}_id").agg(*aggregates), side)

    ids = dict(
        zip(
            OTHER_SIDE,
            run_concurrently(
                spark, *(partial(build_id_lookup, side) for side in OTHER_SIDE)
            ),
        )
    )
    shards = [
        pmod(xxhash64(other), _n_shards(side)).alias(f"{side}_shard")
        for side, other in OTHER_SIDE.items()
    ]
    flags = {f"{side}_is_spread": _n_shards(side) > 1 for side in OTHER_SIDE}
    if "user" in cells.columns:
        joined = cells.withColumnRenamed("history_size", "user_cells")
    else:
        joined = cells.join(ids["user"], "user_id")
    joined = joined.join(ids["business"], "business_id").withColumns(flags)
    encoded, n_cells = materialize_counted(
        joined.select(*OTHER_SIDE, "stars", *shards, *flags)
    )
    n_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(n_cells / SHARD_CELLS) + 1,
    )

    def build_layout(side: str) -> DataFrame:
        df = encoded.select(
            *OTHER_SIDE, "stars", *flags, F.col(f"{side}_shard").alias("shard")
        )
        return (
            df.repartition(n_partitions, side, "shard")
            .sortWithinPartitions(side, "shard")
            .persist()
        )

    layouts = {side: build_layout(side) for side in OTHER_SIDE}
    try:
        # The planner only knows a cached DataFrame's partitioning once the cache is materialized.
        run_concurrently(spark, *(df.count for df in layouts.values()))
        yield DualPartitionedMatrix(ids, layouts)
    finally:
        for df in layouts.values():
            df.unpersist()


def _n_shards(side: str) -> Column:
    return ceil(F.col(f"{side}_cells") / SHARD_CELLS)
