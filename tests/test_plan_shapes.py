"""Check that physical plans include the required optimizations and avoid operators that do not scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from starcast.plans import evaluation, features, matrix, neighbourhood, scores
from starcast.sources.files import read_requests

UNSCALABLE_PLAN_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|Window .*\n.*\n.*Exchange SinglePartition"


@pytest.fixture
def plans_of(spark, awkward_dir, capsys, monkeypatch):
    """Return a function that captures the physical plans of a query and every intermediate table it writes."""
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        write_parquet(writer, path)

    def capture_plans(query):
        query(spark, awkward_dir).explain()
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return capture_plans


@pytest.mark.parametrize(
    "query",
    [
        matrix.item_raters,
        features.leave_one_out_stats,
        neighbourhood.predict_item_cf_centered,
        scores.validate_score_files,
        evaluation.rmse,
    ],
)
def test_plans_have_no_cross_joins_forced_broadcasts_or_python_udfs(
    plans_of, configure, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = plans_of(query)
    assert "FileScan" in plans
    assert not re.search(f"{UNSCALABLE_PLAN_PATTERN}|BroadcastExchange", plans)


@pytest.mark.parametrize(
    "query", [neighbourhood.weighted_rating, evaluation.ranking_quality]
)
def test_rankings_apply_window_group_limit_before_shuffle(plans_of, query):
    final_plan = plans_of(query).split("== Physical Plan ==")[-1]
    assert re.search("WindowGroupLimit .*Partial", final_plan)


def test_scans_use_predicate_pushdown_and_column_pruning(plans_of, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert re.search(
        r"PushedFilters: \[.*GreaterThan\(stars,-Infinity\)",
        plans_of(matrix.rating_matrix),
    )
    assert "attributes" not in plans_of(features.user_rating_stats)


@pytest.mark.parametrize(
    "query", [features.business_features, features.nested_attribute_flags]
)
def test_attribute_features_need_no_shuffle(plans_of, query):
    assert "Exchange" not in plans_of(query)
