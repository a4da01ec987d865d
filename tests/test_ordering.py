"""Test row numbering across partitions and deduplication by key."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from starcast.operators import ordering
from starcast.operators.ordering import (
    get_latest_per_key,
    with_group_index,
    with_presorted_index,
    with_row_index,
)
from starcast.sources.lines import file_split
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("size", [0, 2, 1000])
def test_row_index_has_no_gaps(spark, size):
    df = spark.range(0, size, numPartitions=5).selectExpr("-3 * id AS key")
    assert_same_rows(
        with_row_index(df, ["key"]), [(-3 * n, size - 1 - n) for n in range(size)]
    )


@pytest.mark.parametrize(
    ("parts", "is_sorted_afresh"),
    [
        pytest.param(
            [[50, 70], [9, -4, 2], [], [80], [10, 30, 20, 40]],
            False,
            id="each_file_has_its_own_range",
        ),
        pytest.param([[1, 5], [4, 9], [20]], True, id="ranges_overlap"),
        pytest.param([[1, 2], [3, None]], True, id="a_key_is_null"),
        pytest.param([[]], False, id="empty"),
    ],
)
def test_presorted_index_skips_global_sort_for_disjoint_ranges(
    spark, tmp_path, monkeypatch, parts, is_sorted_afresh
):
    for file_index, keys in enumerate(parts):
        (tmp_path / f"{file_index}.csv").write_text("".join(f"{key}\n" for key in keys))
    monkeypatch.setattr(
        ordering, "with_row_index", sort_spy := Mock(wraps=with_row_index)
    )
    df = (
        spark.read.csv(str(tmp_path), "key INT")
        .withColumn("block", file_split())
        .coalesce(2)
    )
    expected = sorted(sum(parts, []), key=lambda key: (key is not None, key))
    assert_same_rows(
        with_presorted_index(df, "block", "key"),
        [(key, index) for index, key in enumerate(expected)],
    )
    assert sort_spy.called == is_sorted_afresh


@pytest.mark.parametrize("max_window_rows", [1, 40, 1000])
def test_group_index_is_independent_of_partitioning(
    table, monkeypatch, max_window_rows
):
    monkeypatch.setattr("starcast.operators.ordering.MAX_WINDOW_ROWS", max_window_rows)
    sizes = {"hot": 600, "also hot": 200, "borderline": 40, "single": 1}
    df = table(
        [(group, -n) for group, size in sizes.items() for n in range(size)],
        "name STRING, key INT",
    )
    indexed_df = with_group_index(df, "name", ["key"])
    assert_same_rows(
        indexed_df.select("name", "key", "group_size", "group_index"),
        [
            (group, -n, size, size - 1 - n)
            for group, size in sizes.items()
            for n in range(size)
        ],
    )


def test_get_latest_per_key_keeps_latest_row_and_drops_duplicates(table):
    df = table(
        [("a", 1, 9), ("a", 2, 1), ("a", 2, 3), ("a", 2, 3), ("b", 0, 0)],
        "key STRING, day INT, serial INT",
    )
    assert_same_rows(
        get_latest_per_key(df, ["key"], ["day", "serial"]), [("a", 2, 3), ("b", 0, 0)]
    )
