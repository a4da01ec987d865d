"""Test pruned co-rating aggregations against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.operators.corating import (
    get_corater_ratings,
    find_overlap_candidates,
    compute_pair_moments,
    filter_corated_pairs,
)
from starcast.operators.matrix import build_indexed_cells
from starcast.operators.similarity import find_shared_audiences
from starcast.sources import schemas
from tests.brute_force import ReferenceRatingMatrix
from tests.comparison import assert_same_rows


def random_ratings(seed, n_users=30, n_businesses=18):
    rng = random.Random(seed)
    return [
        (f"u{user}", f"b{business}", rng.randint(2, 10) / 2)
        for user, activity in enumerate(rng.choices([0.1, 0.4, 0.7, 1.0], k=n_users))
        for business in range(n_businesses)
        if rng.random() < activity * (1 - business / 25)
    ]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 1000),
    min_coraters=st.integers(2, 12),
    tile_size=st.sampled_from([1, 4, 512]),
)
def test_moments_match_brute_force(table, seed, min_coraters, tile_size):
    ratings = random_ratings(seed)
    cells_df = build_indexed_cells(table(ratings, schemas.RATINGS))
    assert_same_rows(
        compute_pair_moments(cells_df, min_coraters, tile_size=tile_size),
        ReferenceRatingMatrix(ratings).moments(min_coraters),
    )


def test_computes_only_pairs_with_an_affected_business(table):
    ratings = random_ratings(1)
    affected_ids = {"b0", "b7", "unknown"}
    affected_df = table(
        [(business,) for business in affected_ids], "business_id STRING"
    )
    assert_same_rows(
        compute_pair_moments(
            build_indexed_cells(table(ratings, schemas.RATINGS)),
            5,
            affected_df,
            tile_size=4,
        ),
        [
            row
            for row in ReferenceRatingMatrix(ratings).moments(5)
            if affected_ids & set(row[:2])
        ],
    )


def test_heavy_raters_are_counted_without_pair_explosion(spark, table):
    # A self-join of these nine users' histories would produce 45 billion pairs.
    heavy_raters_df = spark.range(900_000).selectExpr(
        "'crawler' || id % 9 AS user_id",
        "'b' || id DIV 9 AS business_id",
        "1d + id % 5 AS stars",
    )
    ratings = random_ratings(2)
    overlapping_ratings = [
        (f"crawler{n % 9}", f"b{n // 9}", 1.0 + n % 5) for n in range(9 * 18)
    ]
    cells_df = build_indexed_cells(
        heavy_raters_df.union(table(ratings, schemas.RATINGS))
    )
    assert_same_rows(
        compute_pair_moments(cells_df, 10),
        ReferenceRatingMatrix(ratings + overlapping_ratings).moments(10),
    )


@pytest.mark.parametrize(("min_raters", "min_overlap"), [(1, 0.2), (10, 0.6)])
def test_shared_audiences_match_brute_force(table, min_raters, min_overlap):
    ratings = [
        *random_ratings(4, n_users=60),
        ("u1", "tiny a", 1.0),
        ("u1", "tiny b", 1.0),
        ("u2", "tiny b", 1.0),
    ]
    matrix = ReferenceRatingMatrix(ratings)
    rater_counts = {business: len(raters) for business, raters in matrix.raters.items()}
    overlaps = [
        (a, b, n, n / (rater_counts[a] + rater_counts[b] - n))
        for a, b, n, *_ in matrix.moments(1)
    ]
    expected = [
        row
        for row in overlaps
        if row[3] >= min_overlap
        and min(rater_counts[row[0]], rater_counts[row[1]]) >= min_raters
    ]
    assert 0 < len(expected) < len(overlaps)
    assert_same_rows(
        find_shared_audiences(table(ratings, schemas.RATINGS), min_raters, min_overlap),
        expected,
    )


def test_low_overlap_pairs_are_pruned_despite_many_coraters(table):
    ratings = [
        (f"u{80 * business + n}", f"b{business}", 4.0)
        for business in range(6)
        for n in range(100)
    ]
    assert find_overlap_candidates(
        build_indexed_cells(table(ratings, schemas.RATINGS)), 10, 0.5
    ).isEmpty()


def test_finds_corated_pairs_across_shards(table):
    rng = random.Random(3)
    ratings = [
        (f"u{user}", f"b{size}", 4.0)
        for size in range(1, 30)
        for user in rng.sample(range(400), size)
    ]
    pairs = [(f"b{a}", f"b{b}") for a in range(30) for b in range(30) if a <= b]
    cells_df = build_indexed_cells(table(ratings, schemas.RATINGS))
    matrix = ReferenceRatingMatrix(ratings)
    assert_same_rows(
        filter_corated_pairs(
            table(pairs, "business_a STRING, business_b STRING"), cells_df, shard_size=5
        ),
        [pair for pair in pairs if matrix.common(*pair)],
    )


def test_corater_ratings_map_to_correct_side_of_pair(table):
    ratings = [
        ("u", "a", 1.0),
        ("v", "a", 2.0),
        ("u", "b", 3.0),
        ("u", "c", 4.0),
        ("v", "c", 5.0),
    ]
    cells_df = table(ratings, schemas.RATINGS)
    pairs_df = table(
        [("a", "b"), ("b", "c"), ("a", "unknown")],
        "business_a STRING, business_b STRING",
    )
    assert_same_rows(
        get_corater_ratings(pairs_df, cells_df),
        [("a", "b", "u", 1.0, 3.0), ("b", "c", "u", 3.0, 4.0)],
    )


@pytest.mark.parametrize(
    ("rater", "shard_size"), [("user_id", 3), ("history_no", 3), ("history_no", 1000)]
)
def test_corater_ratings_match_self_join_regardless_of_sharding(
    table, rater, shard_size
):
    cells_df = build_indexed_cells(table(random_ratings(5), schemas.RATINGS))
    left_df, right_df = (
        cells_df.selectExpr(
            "user_id", f"business_id AS business_{side}", f"stars AS stars_{side}"
        )
        for side in "ab"
    )
    expected_df = left_df.join(right_df, "user_id").filter("business_a < business_b")
    actual_df = get_corater_ratings(
        expected_df.select("business_a", "business_b").distinct(),
        cells_df,
        rater,
        shard_size,
    )
    assert_same_rows(actual_df, expected_df.select(actual_df.columns).collect())
