"""Pair moments do not depend on how businesses are assigned to blocks or histories are split into Arrow batches."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, collect_list, lit

from starcast.operators import pairing
from starcast.operators.corating import compute_self_moments, compute_pair_moments
from starcast.operators.matrix import build_indexed_cells
from starcast.operators.similarity import (
    find_shared_audiences,
    compute_supported_moments,
)
from starcast.sources import schemas
from tests.brute_force import ReferenceRatingMatrix
from tests.comparison import assert_same_rows
from tests.test_corating import random_ratings

RATINGS = random_ratings(5)


@pytest.fixture(autouse=True)
def small_blocks(configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(pairing, "BLOCK_WORK", 150)
    monkeypatch.setattr(pairing, "_CELLS_AT_ONCE", 10)


def test_blocks_have_bounded_workload_and_exclude_hot_businesses(table):
    workloads = (
        build_indexed_cells(table(RATINGS, schemas.RATINGS))
        .groupBy("business_id")
        .agg(*pairing.workload_aggregates())
    )
    assignments = pairing.assign_blocks(
        workloads.withColumn("load", col("work")), lit(True)
    )
    loads_by_block = dict(
        assignments.groupBy("block").agg(collect_list("load")).collect()
    )
    assert len(loads_by_block.pop(pairing.NO_BLOCK)) > 1 and len(loads_by_block) > 1
    assert max(map(sum, loads_by_block.values())) < 2 * pairing.BLOCK_WORK


@pytest.mark.parametrize(("min_coraters", "tile_size"), [(2, 512), (5, 1)])
def test_pair_moments_with_blocks_and_hot_businesses_match_brute_force(
    table, min_coraters, tile_size
):
    cells = build_indexed_cells(table(RATINGS, schemas.RATINGS))
    assert_same_rows(
        compute_pair_moments(cells, min_coraters, tile_size=tile_size),
        ReferenceRatingMatrix(RATINGS).moments(min_coraters),
    )


def test_shared_audiences_include_heavy_users(table, monkeypatch):
    monkeypatch.setattr("starcast.operators.corating.TILE_SIZE", 1)
    reference = ReferenceRatingMatrix(RATINGS)
    overlaps = [
        (a, b, n, n / (len(reference.raters[a]) + len(reference.raters[b]) - n))
        for a, b, n, *_ in reference.moments(1)
    ]
    expected = [row for row in overlaps if row[3] >= 0.4]
    assert 0 < len(expected) < len(overlaps)
    assert_same_rows(
        find_shared_audiences(table(RATINGS, schemas.RATINGS), 1, 0.4), expected
    )


def test_block_pairs_include_both_ids_without_downstream_shuffle(
    table, configure, monkeypatch, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(pairing, "BLOCK_WORK", 2000)
    moments = compute_pair_moments(
        build_indexed_cells(table(RATINGS, schemas.RATINGS)), 2
    )
    moments.explain()
    downstream_plan, cogroup_node, _ = capsys.readouterr().out.partition(
        "FlatMapCoGroupsInArrow"
    )
    assert cogroup_node and "Exchange" not in downstream_plan
    assert_same_rows(moments, ReferenceRatingMatrix(RATINGS).moments(2))


def test_self_moments_need_no_extra_aggregation(table, capsys):
    cells = build_indexed_cells(table(RATINGS, schemas.RATINGS))
    moments = compute_supported_moments(cells, 5)
    moments.explain()
    assert "HashAggregate(keys=[business_id" not in capsys.readouterr().out
    assert_same_rows(
        moments,
        compute_pair_moments(cells, 5).unionByName(
            compute_self_moments(cells).filter("n_coraters >= 5")
        ),
    )
