"""Test table upserts and lookups, idempotent and atomic writes, and checkpoint directory resolution."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from starcast.session import run_concurrently
from starcast.storage import key_ranges
from starcast.storage.key_ranges import DistinctKeys, HashRangeTable
from starcast.storage.scratch import (
    materialize,
    materialize_counted,
    get_checkpoint_folder,
    short_lived_scratch,
)
from starcast.storage.tables import BatchTable, IndexedTable, KeyedTable
from tests.comparison import assert_same_rows

SCHEMA = "key STRING, value INT"


def test_upserts_update_or_insert_and_compact_into_snapshots(spark, table, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], max_change_sets=3)
    keyed_table.replace(table([("kept", 0), ("changed", 0)], SCHEMA))
    initial_snapshot = keyed_table.read()
    expected = {"kept": 0}
    for step in range(1, 5):
        changes = {"changed": step if step % 2 else None, f"added{step}": step}
        keyed_table.upsert(table(list(changes.items()), SCHEMA))
        expected |= changes
        assert_same_rows(keyed_table.read(), expected.items())
    assert len(list(tmp_path.glob("*.snapshot.*"))) == 2
    assert_same_rows(initial_snapshot, [("kept", 0), ("changed", 0)])


@pytest.mark.parametrize(("max_broadcast_keys", "most_read"), [(100, 120), (1, 302)])
def test_lookup_returns_all_matching_rows(
    spark, table, tmp_path, monkeypatch, max_broadcast_keys, most_read
):
    monkeypatch.setattr(key_ranges, "RANGE_ROWS", 20)
    monkeypatch.setattr(key_ranges, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    rows = [(f"k{n % 150}", n) for n in range(300)] + [("", -1), (None, -2)]
    HashRangeTable.write(table(rows, SCHEMA), ["key"], str(tmp_path / "ranged"))
    range_table = HashRangeTable.load(spark, str(tmp_path / "ranged"))
    lookup_keys = table([(key, 0) for key in ("k7", "k7", "", "absent", None)], SCHEMA)
    assert_same_rows(
        range_table.matching(lookup_keys), [("k7", 7), ("k7", 157), ("", -1)]
    )
    assert range_table.scan(DistinctKeys(lookup_keys, ["key"])).count() <= most_read
    assert range_table.matching(lookup_keys.limit(0)).isEmpty()
    assert_same_rows(range_table.scan(), rows)


def test_lookup_includes_upserts_after_snapshot(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(key_ranges, "RANGE_ROWS", 4)
    schema = "owner STRING, key INT, value INT"
    lookup_keys = DistinctKeys(table([("1",)], "owner STRING"), ["owner"])
    indexed_table = IndexedTable(spark, str(tmp_path), ["key"], ["owner"], schema)
    assert indexed_table.lookup(lookup_keys).isEmpty()
    for value, upsert_keys in enumerate([range(20), range(10, 30), [21]]):
        indexed_table.upsert(
            table([(str(key % 10), key, value) for key in upsert_keys], schema)
        )
    assert_same_rows(
        indexed_table.lookup(lookup_keys), [("1", 1, 0), ("1", 11, 1), ("1", 21, 2)]
    )
    assert indexed_table.read().count() == 30


def test_failed_upsert_leaves_table_unchanged(spark, table, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"])
    keyed_table.replace(table([("0", 7)], SCHEMA))
    failing_expr = when(col("id") < 3, 1).otherwise(raise_error("lost"))
    with pytest.raises(PySparkException):
        keyed_table.upsert(
            spark.range(4).select(
                col("id").cast("string").alias("key"), failing_expr.alias("value")
            )
        )
    assert_same_rows(keyed_table.read(), [("0", 7)])


def test_batch_append_is_idempotent(spark, table, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), SCHEMA)
    assert batch_table.read().isEmpty()
    for batch_id in (0, 1, 1, 0):
        batch_table.append(table([("a", batch_id)], SCHEMA), batch_id)
    assert_same_rows(batch_table.read(), [("a", 0), ("a", 1)])


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path), ["key"]).read()


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_context_removes_only_its_own_tables_on_exit(spark):
    before_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        scoped_df = materialize(spark.range(3))
        [concurrent_df] = run_concurrently(spark, lambda: materialize(spark.range(3)))
    after_df = materialize(spark.range(3))
    files_exist = [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (before_df, scoped_df, concurrent_df, after_df)
    ]
    assert files_exist == [True, False, False, True]


@pytest.mark.parametrize("size", [0, 5])
def test_materialize_counted_returns_row_count(spark, size):
    assert materialize_counted(spark.range(size).distinct())[1] == size


def create_session_without_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(create_session_without_checkpoint_dir("yarn"))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    session = create_session_without_checkpoint_dir("local[2]")
    checkpoint_dir = get_checkpoint_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
