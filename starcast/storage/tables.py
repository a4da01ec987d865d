"""Parquet tables with appends and upserts that are safe under failures and retries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from starcast.sources.literals import create_literal_table
from starcast.storage.key_ranges import DistinctKeys, HashRangeTable
from starcast.storage.scratch import materialize, short_lived_scratch
from starcast.storage.versions import Version, VersionedFolder

_SNAPSHOT = "snapshot"
_CHANGES = "changes"


class _VersionedTable:
    """Base class for versioned tables. With a `schema`, an unwritten table reads as empty instead of raising."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> None:
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._schema = schema

    def exists(self) -> bool:
        return self._folder.latest() is not None

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        if versions:
            return self._spark.read.parquet(*(version.path for version in versions))
        if self._schema is None:
            raise FileNotFoundError(f"nothing is stored in {self._folder.path}")
        return create_literal_table(self._spark, [], self._schema)


class BatchTable(_VersionedTable):
    """An append-only table with idempotent writes: each batch id is committed at most once."""

    def append(self, rows: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if self._folder.latest(label) is None:
            with self._folder.commit(label) as version:
                rows.write.parquet(version.path)

    def read(self) -> DataFrame:
        return self._scan(list(self._folder.newest_first()))


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per non-null key, stored as a snapshot plus later change sets.

    An upsert writes only its input rows, as a change set. Once `max_change_sets` have accumulated,
    they are compacted into a new snapshot to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | str | None = None,
        max_change_sets: int = 20,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._max_change_sets = max_change_sets

    def replace(self, rows: DataFrame) -> None:
        with self._folder.commit(_SNAPSHOT) as version:
            self._write(rows, version.path)

    def seed(self, rows: DataFrame) -> None:
        """Initialize the table with `rows` if it does not exist."""
        if not self.exists():
            self.replace(rows)

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique within `rows`."""
        if not self.exists():
            self.replace(rows)
            return
        with self._folder.commit(_CHANGES) as version:
            self._write(rows.withColumn("_version", lit(version.number)), version.path)
        if len(self._since_last_snapshot()) > self._max_change_sets:
            self.replace(self.read())

    def read(self) -> DataFrame:
        """Return the current state of the table. Later writes do not affect the returned DataFrame."""
        return self._current(self._scan)

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def _current(self, scan_fn: Callable[[Sequence[Version]], DataFrame]) -> DataFrame:
        versions = self._since_last_snapshot()
        snapshot_df = scan_fn(versions[:1])
        change_sets = versions[1:]
        if not change_sets:
            return snapshot_df
        changes_df = scan_fn(change_sets)
        if len(change_sets) > 1:
            latest_record = max_by(struct(*snapshot_df.columns), "_version").alias(
                "newest"
            )
            changes_df = (
                changes_df.groupBy(self.key).agg(latest_record).select("newest.*")
            )
        unchanged_df = snapshot_df.join(changes_df, self.key, "left_anti")
        return unchanged_df.select(snapshot_df.columns).unionByName(
            changes_df.select(snapshot_df.columns)
        )

    def _since_last_snapshot(self) -> list[Version]:
        versions = []
        for version in self._folder.newest_first():
            versions.insert(0, version)
            if version.label == _SNAPSHOT:
                break
        return versions


class IndexedTable(KeyedTable):
    """A `KeyedTable` that stores its snapshot and change sets as `HashRangeTable`s for selective lookups.

    Args:
        index_cols: The lookup columns, defaulting to the key. An upsert must not change their values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        index_cols: Sequence[str] | None = None,
        schema: StructType | str | None = None,
    ) -> None:
        super().__init__(spark, path, key, schema)
        self._index = list(index_cols or key)
        self._open = lru_cache(self._max_change_sets + 1)(
            partial(HashRangeTable.load, spark)
        )

    def lookup(self, keys: DistinctKeys) -> DataFrame:
        """Return the current rows whose index columns match one of `keys`."""
        return self._current(lambda versions: keys.pick(self._scan(versions, keys)))

    def _write(self, rows: DataFrame, path: str) -> None:
        with short_lived_scratch(self._spark):
            HashRangeTable.write(materialize(rows), self._index, path)

    def _scan(
        self, versions: Sequence[Version], keys: DistinctKeys | None = None
    ) -> DataFrame:
        version_dfs = [self._open(version.path).scan(keys) for version in versions]
        return (
            reduce(DataFrame.unionByName, version_dfs)
            if version_dfs
            else super()._scan(versions)
        )
