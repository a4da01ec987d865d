"""Force the large-data code paths on the sample dataset and check that results are unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count, stddev_pop

from starcast.functions.numeric import root_mean_square
from starcast.models.factors import FactorSettings, predict_latent_factors
from starcast.operators.evaluation import filter_labelled
from starcast.operators.matrix import rating_cells, build_user_histories
from starcast.plans import evaluation, matrix, neighbourhood
from starcast.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture(autouse=True)
def planned_as_large(many_partitions, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("starcast.operators.ordering.MAX_WINDOW_ROWS", 50)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(matrix.item_raters, matrix.ITEM_RATERS_SQL, id="item_raters"),
        pytest.param(
            evaluation.prediction_calibration,
            evaluation.PREDICTION_CALIBRATION_SQL,
            id="calibration",
        ),
        pytest.param(
            neighbourhood.top_neighbours,
            neighbourhood.TOP_NEIGHBOURS_SQL,
            id="top_neighbours",
        ),
    ],
)
def test_range_partitioned_group_index_matches_sql(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), statement, sample_dir)


def test_multi_page_user_histories_match_sql(spark, sample_dir):
    histories = build_user_histories(
        read_table(spark, sample_dir, "ratings"), page_size=7
    )
    assert_matches_sql(histories, matrix.USER_HISTORY_SQL, sample_dir)


def test_sharding_hot_keys_preserves_latent_factor_predictions(
    spark, sample_dir, monkeypatch
):
    cells = rating_cells(read_table(spark, sample_dir, "ratings"))
    requests = read_table(spark, sample_dir, "requests")
    expected = predict_latent_factors(
        cells, filter_labelled(requests), FactorSettings(iterations=2)
    )
    monkeypatch.setattr("starcast.operators.sweeps.SHARD_CELLS", 100)
    predictions = predict_latent_factors(
        cells, filter_labelled(requests), FactorSettings(iterations=2)
    )
    assert_same_rows(predictions, expected)
    rmse_expr = root_mean_square(col("prediction") - col("stars"))
    n, rmse, stars_stddev = predictions.agg(
        count("prediction"), rmse_expr, stddev_pop("stars")
    ).first()
    assert n == filter_labelled(requests).count()
    assert rmse < 0.9 * stars_stddev


def test_fallback_report_includes_lookups_between_hot_businesses(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("starcast.operators.pairing.BLOCK_WORK", 3000)
    monkeypatch.setattr(
        "starcast.operators.fallbacks.all_candidates",
        lambda *_: pytest.fail("lookups were listed"),
    )
    report = neighbourhood.similarity_fallback_report(spark, sample_dir)
    assert_matches_sql(report, neighbourhood.SIMILARITY_FALLBACK_REPORT_SQL, sample_dir)
