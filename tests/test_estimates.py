"""Test that approximate queries stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from starcast.operators.similarity import sample_histories
from starcast.operators.sketches import estimate_raters, rater_sketches
from starcast.plans import evaluation, features, matrix, similarity
from starcast.plans import sql_parts as sql
from starcast.settings import PROFILE_FEATURES
from starcast.sources import schemas
from tests.comparison import assert_same_rows, fetch_sql_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, values, tolerance):
    """Assert that each estimate's relative rank error is within `tolerance`, plus one rank.

    `estimates` holds (probability, n, value) tuples in ascending order of probability.
    `values` must be sorted.
    """
    n = len(values)
    assert [value for _, _, value in estimates] == sorted(
        value for _, _, value in estimates
    )
    for probability, count, value in estimates:
        assert count == n
        assert values[0] <= value <= values[-1]
        assert bisect_left(values, value) <= (probability + tolerance) * n + 1
        assert bisect_right(values, value) >= (probability - tolerance) * n - 1


def test_error_quantiles(spark, data_dir):
    rows = sorted(evaluation.approx_error_quantiles(spark, data_dir).collect())
    errors = dict(
        fetch_sql_rows(
            data_dir,
            f"WITH {sql.SCORED} SELECT scorer, list(abs(miss)) FROM scored GROUP BY ALL",
        )
    )
    assert [row[:2] for row in rows] == [
        (scorer, p) for scorer in sorted(errors) for p in (50, 75, 90, 95, 99)
    ]
    for scorer, values in errors.items():
        estimates = [
            (row.percentile / 100, row.n, row.abs_error)
            for row in rows
            if row.scorer == scorer
        ]
        assert_quantiles(estimates, sorted(values), 0.001)


def test_feature_quantiles(spark, data_dir):
    rows = sorted(features.approx_feature_quantiles(spark, data_dir).collect())
    for name in PROFILE_FEATURES:
        finite_values_sql = f"WITH {sql.FEATURE_ROWS} SELECT {name}::DOUBLE AS x FROM training WHERE isfinite(x) ORDER BY x"
        values = [value for (value,) in fetch_sql_rows(data_dir, finite_values_sql)]
        cut_points = [row for row in rows if row.feature == name]
        assert [row.cut_no for row in cut_points] == (
            list(range(1, 32)) if values else []
        )
        assert_quantiles(
            [(row.cut_no / 32, row.n, row.cut_value) for row in cut_points],
            values,
            0.005,
        )


def test_distinct_raters(spark, data_dir):
    estimates = {
        row.business_id: row
        for row in matrix.approx_distinct_raters(spark, data_dir).collect()
    }
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT business_id, count(*), count(DISTINCT user_id)
            FROM (FROM ratings UNION ALL BY NAME FROM rating_feed) WHERE {sql.IS_VALID_RATING} GROUP BY ALL""",
    )
    assert len(estimates) == len(exact)
    for business, n_rows, n_raters in exact:
        assert estimates[business].n_rows == n_rows
        assert abs(estimates[business].approx_raters - n_raters) <= max(
            2, 0.05 * n_raters
        )


def test_high_cardinality_sketches_stay_small_and_merge_without_double_counting(spark):
    def build_sketches(start, end, source):
        ratings_df = spark.range(start, end).selectExpr(
            "string(id) AS user_id", "'hot' AS business_id", "4d AS stars"
        )
        return rater_sketches(ratings_df, source)

    sketches_df = build_sketches(0, 200_000, "old").union(
        build_sketches(100_000, 300_000, "new")
    )
    assert all(len(row.raters) < 10_000 for row in sketches_df.collect())
    assert estimate_raters(sketches_df).first().approx_raters == pytest.approx(
        300_000, rel=0.05
    )


def test_sampled_similarities(spark, data_dir):
    estimates = {
        row[:2]: row
        for row in similarity.approx_item_similarity(spark, data_dir).collect()
    }
    exact = {
        row[:2]: row[2:4]
        for row in fetch_sql_rows(data_dir, similarity.ITEM_SIMILARITY_SQL)
    }
    assert all(10 <= row.n_used <= exact[pair][0] for pair, row in estimates.items())
    for pair, row in estimates.items():
        if row.n_used == exact[pair][0]:
            assert row.similarity == pytest.approx(exact[pair][1])
    high_support_pairs = [
        (pair, value) for pair, (n, value) in exact.items() if n >= 30
    ]
    n_within_tolerance = sum(
        pair in estimates and abs(estimates[pair].similarity - value) <= 0.2
        for pair, value in high_support_pairs
    )
    assert n_within_tolerance >= int(0.95 * len(high_support_pairs))


def test_sampling_is_deterministic_and_only_affects_long_histories(table):
    history_sizes = {"long": 500, "borderline": 100, "short": 3}
    cells_df = table(
        [
            (user, f"b{n:03d}", 4.0)
            for user, size in history_sizes.items()
            for n in range(size)
        ],
        schemas.RATINGS,
    )
    sample = sample_histories(cells_df).collect()
    assert Counter(row.user_id for row in sample) == {
        "long": 100,
        "borderline": 100,
        "short": 3,
    }
    assert (
        35
        <= sum(row.user_id == "long" and row.business_id < "b250" for row in sample)
        <= 65
    )
    assert_same_rows(sample_histories(cells_df.repartition(5)), sample)
