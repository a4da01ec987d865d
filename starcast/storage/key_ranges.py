"""Tables partitioned by key hash range, so that the data a batch reads scales with the batch size.

A lookup prunes to the partitions that contain its keys, then filters to the rows with those keys. It therefore reads
at most one partition per key, and does not shuffle the table unless there are too many keys to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from starcast.storage.filesystem import read_json, write_json
from starcast.storage.scratch import materialize, materialize_counted, new_scratch_path

# Target row count per hash range, up to `MAX_RANGES` ranges. Each range is a partition directory.
RANGE_ROWS = 100_000
MAX_RANGES = 100_000

# Maximum number of distinct keys to broadcast (about 30 MB of ids) and to collect hashes for.
MAX_BROADCAST_KEYS = 250_000

# A key set is considered sparse when the table has more than this many rows per lookup key.
_SPARSE_BEYOND = 50

_HASH_BITS = 32


def _hash_key(key: Sequence[str]) -> Column:
    return shiftrightunsigned(xxhash64(*key), 64 - _HASH_BITS)


class DistinctKeys:
    """The distinct values of a DataFrame's `key` columns, materialized and counted."""

    def __init__(self, rows: DataFrame, key: Sequence[str]) -> None:
        self.key = list(key)
        self._values, self._n_values = materialize_counted(rows.select(*key).distinct())
        self._are_few = self._n_values <= MAX_BROADCAST_KEYS

    def are_worth_picking(self, n_rows: int) -> bool:
        """Return whether `pick` avoids shuffling a table of `n_rows` rows, or at least makes later shuffles small."""
        return self._are_few or n_rows > _SPARSE_BEYOND * self._n_values

    def pick(self, df: DataFrame) -> DataFrame:
        """Filter `df` to these keys with a left semi join."""
        keys_df = broadcast(self._values) if self._are_few else self._values
        return df.join(keys_df, self.key, "left_semi").select(df.columns)

    def in_their_ranges(self, n_ranges: int) -> Column:
        """Return a partition filter on `key_range` that retains every row with one of these keys."""
        if n_ranges == 1 or not self._are_few:
            return lit(True)
        range_ids = np.unique(self._hashes * n_ranges >> _HASH_BITS)
        # Use a SQL expression because `isin` makes one JVM call per value.
        return (
            expr(f"key_range IN ({', '.join(map(str, range_ids))})")
            if len(range_ids)
            else lit(False)
        )

    @cached_property
    def _hashes(self) -> np.ndarray:
        return self._values.select(_hash_key(self.key)).toArrow()[0].to_numpy()


@dataclass(frozen=True)
class HashRangeTable:
    """A Parquet table with one partition per key hash range. File listing happens only once."""

    key: list[str]
    n_ranges: int
    partitions: DataFrame

    @classmethod
    def write(
        cls, rows: DataFrame, key: Sequence[str], path: str | None = None
    ) -> HashRangeTable:
        """Write `rows` to a new folder, which defaults to a path from `new_scratch_path`.

        The input is counted first, so pass a materialized table. A hot key's range is written and read by several tasks.
        """
        spark = rows.sparkSession
        n_ranges = min(max(1, math.ceil(rows.count() / RANGE_ROWS)), MAX_RANGES)
        path = path or new_scratch_path(spark)
        ranged_df = rows.withColumn(
            "key_range", shiftright(_hash_key(key) * n_ranges, _HASH_BITS).cast("int")
        )
        rebalanced_df = (
            ranged_df.hint("rebalance", "key_range") if n_ranges > 1 else ranged_df
        )
        rebalanced_df.write.partitionBy("key_range").parquet(path)
        metadata = {
            "key": list(key),
            "n_ranges": n_ranges,
            "schema": ranged_df.schema.jsonValue(),
        }
        write_json(spark, f"{path}/_ranges.json", metadata)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HashRangeTable:
        metadata = read_json(spark, f"{path}/_ranges.json")
        return cls(
            partitions=spark.read.schema(
                StructType.fromJson(metadata.pop("schema"))
            ).parquet(path),
            **metadata,
        )

    def scan(self, keys: DistinctKeys | None = None) -> DataFrame:
        """Read the full table, or all rows of the partitions that may contain `keys`."""
        if keys is None:
            return self.partitions.drop("key_range")
        if keys.key != self.key:
            raise ValueError(f"the table is stored by {self.key}, not by {keys.key}")
        return self.partitions.filter(keys.in_their_ranges(self.n_ranges)).drop(
            "key_range"
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the table rows whose key appears in `rows`, materialized as a scratch table."""
        keys = DistinctKeys(rows, self.key)
        return materialize(keys.pick(self.scan(keys)))

    def covering(self, rows: DataFrame) -> DataFrame:
        """Return the `matching` rows for a join, or the full table if the filter is unselective and needs a shuffle."""
        keys = DistinctKeys(rows, self.key)
        if keys.are_worth_picking(self.n_ranges * RANGE_ROWS):
            return materialize(keys.pick(self.scan(keys)))
        return self.scan()
