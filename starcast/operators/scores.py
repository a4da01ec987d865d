"""Join score files to requests by id and blend the scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, max_by, when

from starcast.functions.numeric import clip, is_finite
from starcast.operators.joins import join_aggregate
from starcast.operators.matrix import has_both_ids
from starcast.settings import HybridSettings
from starcast.sources.schemas import PAIR_KEY

CF_SCORER = "item_cf"
MODEL_SCORER = "model"

SCORE_COLUMNS = ["cf_score", "model_score", "prediction"]


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(has_both_ids() & is_finite("prediction"))


def scorer_names(scores: DataFrame) -> Column:
    """Return a scalar subquery that collects the distinct scorer names into an array."""
    return scores.agg(collect_set("scorer")).scalar()


def latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest finite prediction per scorer and pair as `score`, since retries append duplicate rows."""
    return (
        _filter_valid_scores(scores)
        .groupBy("scorer", *PAIR_KEY)
        .agg(max_by("prediction", "score_no").alias("score"))
    )


def align_scores(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Add each request's latest `cf_score` and `model_score`, or null where the scorer has no valid score."""

    def get_latest_score(scorer: str) -> Column:
        return max_by("prediction", when(col("scorer") == scorer, col("score_no")))

    score_aggs = get_latest_score(CF_SCORER).alias("cf_score"), get_latest_score(
        MODEL_SCORER
    ).alias("model_score")
    pivoted_scores = _filter_valid_scores(scores).groupBy(PAIR_KEY).agg(*score_aggs)
    return join_aggregate(requests, pivoted_scores, PAIR_KEY, "left").select(
        *requests.columns, "cf_score", "model_score"
    )


def blend_scores(cf_weight: float) -> Column:
    """Return the weighted mean of `cf_score` and `model_score`, falling back to `model_score` if `cf_score` is null."""
    return coalesce(
        cf_weight * col("cf_score") + (1 - cf_weight) * col("model_score"),
        col("model_score"),
    )


def with_blend(
    aligned_scores: DataFrame, settings: HybridSettings = HybridSettings()
) -> DataFrame:
    """Add the blended `prediction`."""
    prediction = blend_scores(settings.cf_weight)
    return aligned_scores.withColumn(
        "prediction", clip(prediction, *settings.clip) if settings.clip else prediction
    )
