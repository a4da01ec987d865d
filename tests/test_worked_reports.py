"""Test the reports against hand-calculated results on a small, fully synthetic dataset."""

from __future__ import annotations

import math
from statistics import stdev

import pytest

from starcast.plans import evaluation, neighbourhood, scores
from tests.awkward_data import write_tables
from tests.comparison import assert_same_rows

REQUESTS = [
    (1, "u", "a", 5.0),
    (2, "u", "b", 3.0),
    (3, "v", "a", 1.0),
    (4, "v", "a", 2.0),
]
REQUESTS += [(5, "w", "c", None), (6, None, "a", 6.0)]

# Prediction errors on requests 1 to 4 are -3, 1, null and null for item_cf, and -1, 0.5, 4 and 3 for the model.
SCORES = [
    (1, "item_cf", "u", "a", 2.0),
    (2, "item_cf", "u", "b", 4.0),
    (3, "item_cf", "x", "y", 1.0),
    (4, "model", "u", "a", 1.0),
    (5, "model", "u", "a", 4.0),
    (6, "model", "u", "b", 3.5),
    (7, "model", "u", "b", math.nan),
    (8, "model", "v", "a", 5.0),
]

# Across ten co-raters, a and b have a correlation of 1, c has a correlation of -1 with both, and d is partially
# correlated with both. Every business except d has a mean rating of 3.
STARS_BY_BUSINESS = {
    "a": [1, 2, 3, 4, 5],
    "b": [1, 2, 3, 4, 5],
    "c": [5, 4, 3, 2, 1],
    "d": [2, 2, 3, 5, 5],
}
RATINGS = [
    (f"r{i}", business_id, float(stars))
    for business_id, ratings in STARS_BY_BUSINESS.items()
    for i, stars in enumerate(ratings * 2)
]
RATINGS += [
    ("u", "b", 3.0),
    ("u", "c", 3.0),
    ("u", "e", 5.0),
    ("v", "e", 2.0),
    ("v", "e", 1.0),
]
B_D_SIMILARITY = 180 / math.sqrt(200 * 184)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, spark):
    tables = {
        "ratings": RATINGS,
        "requests": REQUESTS,
        "prior_scores": SCORES,
        "user_profiles": [("u", 3.0, 1, 1, 1, 1, 1)],
        "business_profiles": [(business_id, 3.0, 1, 1, None) for business_id in "abcd"],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


def test_rmse(spark, data_dir):
    expected = [
        ("item_cf", 2, 3, math.sqrt(5), 2.0, -1.0),
        ("model", 4, 1, math.sqrt(26.25 / 4), 8.5 / 4, 6.5 / 4),
    ]
    assert_same_rows(evaluation.rmse(spark, data_dir), expected)


def test_error_distribution(spark, data_dir):
    bucket_counts = {"item_cf": [0, 1, 0, 1, 0], "model": [1, 1, 0, 1, 1]}
    expected = [
        (scorer, bucket, n, n / sum(counts))
        for scorer, counts in bucket_counts.items()
        for bucket, n in enumerate(counts)
    ]
    assert_same_rows(evaluation.error_distribution(spark, data_dir), expected)


def test_ranking_metrics(spark, data_dir):
    reversed_ndcg = (3 + 5 / math.log2(3)) / (5 + 3 / math.log2(3))
    expected = [("item_cf", 1, reversed_ndcg, 0.0), ("model", 1, 1.0, 1.0)]
    assert_same_rows(evaluation.ranking_quality(spark, data_dir), expected)


def test_compare_scorers(spark, data_dir):
    expected = (
        "item_cf",
        "model",
        2,
        math.sqrt(5),
        math.sqrt(0.625),
        0,
        2,
        4.375,
        stdev([8, 0.75]) / math.sqrt(2),
    )
    assert_same_rows(evaluation.compare_scorers(spark, data_dir), [expected])


def test_prediction_calibration(spark, data_dir):
    deciles_by_scorer = {
        "item_cf": {1: (2.0, 5.0), 6: (4.0, 3.0)},
        "model": {1: (3.5, 3.0), 3: (4.0, 5.0), 6: (5.0, 1.0), 8: (5.0, 2.0)},
    }
    expected = [
        (scorer, decile, 1, score, score, score, stars)
        for scorer, deciles in deciles_by_scorer.items()
        for decile, (score, stars) in deciles.items()
    ]
    assert_same_rows(evaluation.prediction_calibration(spark, data_dir), expected)


def test_tune_blend_weight(spark, data_dir):
    def compute_rmse(weight):
        return math.sqrt(
            ((1 + 2 * weight) ** 2 + (0.5 + 0.5 * weight) ** 2 + 16 + 9) / 4
        )

    expected = [
        (permille, 4, compute_rmse(permille / 1000), permille == 0)
        for permille in (1, 10, *range(0, 1001, 50))
    ]
    assert_same_rows(scores.tune_blend_weight(spark, data_dir), expected)


def test_validate_score_files(spark, data_dir):
    expected = [
        ("item_cf", "v", "a", 2, 0, "missing"),
        ("item_cf", "w", "c", 1, 0, "missing"),
        ("item_cf", "x", "y", 0, 1, "unrequested"),
        ("model", "u", "a", 1, 2, "conflict"),
        ("model", "u", "b", 1, 2, "bad_score"),
        ("model", "v", "a", 2, 1, "miscounted"),
        ("model", "w", "c", 1, 0, "missing"),
    ]
    assert_same_rows(scores.validate_score_files(spark, data_dir), expected)


def test_tune_item_cf(spark, data_dir):
    def compute_rmse(user_u_prediction):
        return math.sqrt(
            ((user_u_prediction - 5) ** 2 + (user_u_prediction - 3) ** 2 + 1 + 0) / 4
        )

    pearson_rmse = compute_rmse((3 - 3 + 5 / 8) / (1 + 1 + 1 / 8))
    fallback_rmse = compute_rmse(11 / 3)
    expected = [
        (k, min_co_raters, 4, fallback_rmse if min_co_raters == 20 else pearson_rmse)
        for k in (5, 20, 100)
        for min_co_raters in (5, 10, 20)
    ]
    assert_same_rows(neighbourhood.tune_item_cf(spark, data_dir), expected)


def test_mean_centered_predictions(spark, data_dir):
    user_u_prediction = 3 + (1.5 / 8) / (1 + 1 + 1 / 8)
    predictions_df = neighbourhood.predict_item_cf_centered(spark, data_dir).select(
        "request_no", "prediction"
    )
    assert_same_rows(
        predictions_df,
        enumerate([user_u_prediction, user_u_prediction, 1.5, 1.5, 3.0, 3.0], 1),
    )
