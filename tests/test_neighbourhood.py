"""Test similarities and neighbourhood predictions against worked examples and a brute-force reference."""

from __future__ import annotations

import math
import random

import pytest

from starcast.models.neighbourhood import (
    PearsonNeighbours,
    StoredNeighbourModel,
    fit_neighbour_model,
    load_neighbour_model,
    save_neighbour_model,
)
from starcast.operators.fallbacks import build_fallback_report
from starcast.operators.neighbours import PAGE_SIZE
from starcast.operators.similarity import compute_item_similarities
from starcast.plans.neighbourhood import SIMILARITY_FALLBACK_REPORT_SQL
from starcast.settings import NeighbourSettings
from starcast.sources import schemas
from starcast.sources.tables import read_table
from tests.brute_force import ReferenceRatingMatrix
from tests.comparison import assert_matches_sql, assert_same_rows

PAIRS_SCHEMA = "user_id STRING, business_id STRING"

STARS_BY_BUSINESS = {
    "A": [1, 2, 3, 4, 5] * 2,
    "B": [2, 2, 3, 5, 5] * 2,
    "C": [5, 4, 3, 2, 1] * 2,
    "D": [3] * 10,
    "E": [5, 1, 3, 1, 5] * 2,
    "F": [3.3] * 10,
    "G": [1, 2, 3, 4, 5, 1, 2, 3, 4],
    "H": [4.7, 1.1, 2.9, 1.1, 4.7] * 2,
}
RATINGS = [
    (f"u{n}", name, float(stars))
    for name, row in STARS_BY_BUSINESS.items()
    for n, stars in enumerate(row)
]
RATINGS += [("guest", "B", 5.0), ("guest", "C", 2.0), ("guest", "D", 4.0)]

A_B_SIMILARITY = 180 / math.sqrt(200 * 184)


def test_similarity_falls_back_for_constant_ratings_or_zero_correlation(table):
    pairs = (
        compute_item_similarities(table(RATINGS, schemas.RATINGS))
        .filter("business_a = 'A'")
        .drop("business_a")
    )
    fallbacks = [(name, 10, 0.5, 0.125, True) for name in "DEFH"]
    assert_same_rows(
        pairs,
        [
            ("B", 10, A_B_SIMILARITY, A_B_SIMILARITY**3, False),
            ("C", 10, -1.0, -1.0, False),
            *fallbacks,
        ],
    )


@pytest.mark.parametrize(
    ("settings", "n_neighbours", "for_a", "for_unknown"),
    [
        (
            NeighbourSettings(),
            3,
            (5 * A_B_SIMILARITY**3 - 2 + 0.5) / (A_B_SIMILARITY**3 + 1.125),
            11 / 3,
        ),
        (
            NeighbourSettings(k=2),
            2,
            (5 * A_B_SIMILARITY**3 + 0.5) / (A_B_SIMILARITY**3 + 0.125),
            3.5,
        ),
        (NeighbourSettings(similarity="constant"), 3, 11 / 3, 11 / 3),
        (NeighbourSettings(k=2, similarity="constant"), 2, 3.5, 3.5),
    ],
)
def test_saved_model_returns_expected_predictions(
    spark, table, tmp_path, settings, n_neighbours, for_a, for_unknown
):
    save_neighbour_model(
        spark,
        fit_neighbour_model(table(RATINGS, schemas.RATINGS), settings),
        str(tmp_path),
    )
    expected = [
        ("guest", "A", n_neighbours, for_a),
        ("guest", "A", n_neighbours, for_a),
        ("guest", "unknown", n_neighbours, for_unknown),
        ("guest", None, n_neighbours, for_unknown),
        ("nobody", "A", 0, None),
        (None, "A", 0, None),
    ]
    assert_same_rows(
        load_neighbour_model(spark, str(tmp_path)).score(
            table([row[:2] for row in expected], PAIRS_SCHEMA)
        ),
        expected,
    )


@pytest.mark.parametrize("k", [3, PAGE_SIZE])
def test_long_histories_with_many_links_match_brute_force(table, k):
    rng = random.Random(k)
    businesses = [f"b{n:03d}" for n in range(5 * PAGE_SIZE)]
    linked_ids = businesses[:150] + businesses[-40:]
    ratings = [("long", business, float(rng.randint(1, 5))) for business in businesses]
    ratings += [
        (f"u{n}", business, float(rng.randint(1, 5)))
        for n in range(4)
        for business in linked_ids
    ]
    ratings += [
        (f"v{n}", business, float(rng.randint(1, 5)))
        for n in range(4)
        for business in businesses[::97]
    ]
    pairs = [
        (user, business)
        for user in ("long", "u0", "v0")
        for business in [*businesses[::97], "b001", "new"]
    ]
    model = fit_neighbour_model(
        table(ratings, schemas.RATINGS), NeighbourSettings(k=k, min_coraters=4)
    )
    reference = ReferenceRatingMatrix(ratings)
    assert_same_rows(
        model.score(table(pairs, PAIRS_SCHEMA)).drop("n_neighbours"),
        [(*pair, reference.predict(*pair, k, 4)) for pair in pairs],
    )


@pytest.mark.parametrize("similarity", ["pearson", "constant"])
def test_pruned_model_scores_match_full_model(
    spark, table, tmp_path, monkeypatch, similarity
):
    monkeypatch.setattr("starcast.storage.key_ranges.RANGE_ROWS", 20)
    unrelated_ratings = [
        (f"other{n}", business, 1.0 + n % 5)
        for n in range(300)
        for business in ("X", "Y")
    ]
    ratings = table(RATINGS + unrelated_ratings, schemas.RATINGS)
    settings = NeighbourSettings(similarity=similarity)
    requests = table(
        [("guest", "A"), ("u0", "A"), ("guest", None), (None, "B")], PAIRS_SCHEMA
    )
    full_model = fit_neighbour_model(ratings, settings)
    save_neighbour_model(spark, full_model, str(tmp_path))
    pruned_model = StoredNeighbourModel.open(spark, str(tmp_path)).narrowed_to(requests)
    assert all(
        getattr(pruned_model, name).count() < getattr(full_model, name).count()
        for name in full_model.TABLES
    )
    expected = full_model.score(requests).collect()
    assert_same_rows(pruned_model.score(requests), expected)
    assert_same_rows(
        fit_neighbour_model(ratings, settings, only_for=requests).score(requests),
        expected,
    )


def test_lookup_row_count_is_independent_of_history_length(spark):
    ratings = spark.range(30_000).selectExpr(
        "'crawler' AS user_id", "'b' || id AS business_id", "4d AS stars"
    )
    pairs = ratings.limit(1000).drop("stars")
    assert PearsonNeighbours.fit(ratings).consult(pairs).count() == 1000


@pytest.mark.parametrize("giant_factor", [0.0, 0.3])
def test_heavy_user_lookup_counts_match_full_enumeration(
    spark, sample_dir, giant_factor
):
    ratings, requests = (
        read_table(spark, sample_dir, name) for name in ("ratings", "requests")
    )
    report = build_fallback_report(ratings, requests, giant_factor=giant_factor)
    assert_matches_sql(report, SIMILARITY_FALLBACK_REPORT_SQL, sample_dir)


def test_counts_billions_of_lookups_without_enumerating_them(spark, table):
    n = 100_000
    crawler_ratings = spark.range(6 * n).selectExpr(
        "'crawler' || id % 6 AS user_id",
        "'b' || id DIV 6 AS business_id",
        "4d AS stars",
    )
    ratings = crawler_ratings.union(
        table([("local", "b0", 3.0), ("local", "corner shop", 3.0)], schemas.RATINGS)
    )
    requests = crawler_ratings.filter("user_id <> 'crawler5'").union(
        table([("crawler0", "corner shop", None)], schemas.RATINGS)
    )
    assert_same_rows(
        build_fallback_report(ratings, requests).filter("n_pairs > 0"),
        [
            ("few_coraters", 5 * n * n + 1, n * (n + 1) // 2 + 1),
            ("no_coraters", n - 1, n - 1),
        ],
    )


def test_split_link_lists_and_pages_match_brute_force(table, configure, monkeypatch):
    monkeypatch.setattr("starcast.operators.neighbours.LIST_SIZE", PAGE_SIZE)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    test_long_histories_with_many_links_match_brute_force(table, k=20)
