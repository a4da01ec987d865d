"""Test gradient-boosted tree training against Spark ML and across cache and checkpoint intervals."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from starcast.models import boosting
from starcast.models.trees import RatingModel, TrainingSet
from starcast.settings import TreeSettings
from tests.comparison import assert_same_rows

SETTINGS = TreeSettings(
    trees=12, depth=3, learning_rate=0.3, features=("a", "b", "c"), min_leaf_share=0.021
)


@pytest.fixture
def rows(table):
    rng = random.Random(1)
    feature_rows = [[float(rng.randrange(n)) for n in (2, 5, 60)] for _ in range(600)]
    labeled_rows = [
        (a, b, c, a * b + c / 20 + rng.random()) for a, b, c in feature_rows
    ]
    return table(labeled_rows, "a DOUBLE, b DOUBLE, c DOUBLE, stars DOUBLE")


def test_predictions_match_spark_ml(rows, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    monkeypatch.setattr("starcast.models.trees.fit_partitions", lambda _: 3)
    monkeypatch.setattr("starcast.models.boosting._TREES_PER_CHECKPOINT", 7)
    assembled_df = VectorAssembler(
        inputCols=list("abc"), outputCol="features"
    ).transform(rows)
    # Halve the step size: Spark ML fits the gradient of the squared error, which is twice the residual.
    gbt = GBTRegressor(
        labelCol="stars", maxIter=12, maxDepth=3, stepSize=0.15, maxBins=64
    )
    expected_df = (
        gbt.setMinWeightFractionPerNode(0.021).fit(assembled_df).transform(assembled_df)
    )
    assert_same_rows(
        RatingModel.fit(rows, SETTINGS).predict(rows),
        expected_df.select("stars", "prediction"),
    )


def test_fit_cleans_up_checkpoints(spark, rows):
    training_set = TrainingSet.of(rows, SETTINGS)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    training_set.fit(trees=45, depth=1, learning_rate=0.3)
    assert set(checkpoint_dir.rglob("part-*")) <= existing_files


def test_fit_uses_fewer_histogram_passes_than_tree_levels(rows, monkeypatch):
    passes = []
    original_histograms = boosting._histograms
    monkeypatch.setattr(
        boosting,
        "_histograms",
        lambda *args: passes.append(1) or original_histograms(*args),
    )
    trees = RatingModel.fit(rows, SETTINGS).trees
    assert all(max(tree.values).bit_length() == SETTINGS.depth + 1 for tree in trees)
    assert len(passes) <= SETTINGS.trees * (SETTINGS.depth - 0.5)


def test_incorrect_speculative_split_does_not_change_trees(rows, monkeypatch):
    training_set = TrainingSet.of(
        rows.selectExpr("a", "b", "nullif(c, 59) AS c", "stars"), SETTINGS
    )
    expected_trees = training_set.fit(trees=6, depth=3, learning_rate=0.3).trees
    monkeypatch.setattr(
        boosting,
        "_first_level",
        lambda *_: [boosting._HistogramRequest({1: boosting.Split(2, 0, True)}, [2])],
    )
    for tree, expected in zip(
        training_set.fit(trees=6, depth=3, learning_rate=0.3).trees,
        expected_trees,
        strict=True,
    ):
        assert tree.splits == expected.splits and tree.weights == expected.weights
        assert tree.values == pytest.approx(expected.values)
