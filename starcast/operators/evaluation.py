"""Evaluation metrics for scores against held-out ratings.

Most reports take a `scored` DataFrame: one row per scorer and labelled request, with `score` and `stars`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    log2,
    percentile_approx,
    posexplode,
    sqrt,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
)

from starcast.functions.numeric import (
    at_nine_decimals,
    clip,
    is_finite,
    root_mean_square,
    squared,
)
from starcast.operators.joins import join_aggregate
from starcast.operators.matrix import distinct_pairs, filter_valid_ratings
from starcast.operators.ordering import top_n_per_group, with_group_index
from starcast.operators.scores import blend_scores, latest_scores
from starcast.sources.schemas import PAIR_KEY
from starcast.storage.scratch import materialize

ERROR_BUCKETS = (0, 1, 2, 3, 4)
BLEND_WEIGHTS_PERMILLE = (0, 1, 10, *range(50, 1001, 50))


def filter_labelled(requests: DataFrame) -> DataFrame:
    return requests.filter(is_finite("stars"))


def join_scores_to_labels(scores: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per labelled request and scorer that has a score for it."""
    return filter_labelled(requests).join(latest_scores(scores), PAIR_KEY)


def _error() -> Column:
    return col("score") - col("stars")


def _error_bucket(error: Column) -> Column:
    return floor(clip(F.abs(error), ERROR_BUCKETS[0], ERROR_BUCKETS[-1])).cast("int")


def _error_metrics() -> list[Column]:
    return [root_mean_square(_error()).alias("rmse"), avg(F.abs(_error())).alias("mae")]


def compute_accuracy_metrics(scores: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each scorer's coverage of the labelled requests, and its RMSE, MAE and bias on those it scored."""
    metrics = (
        join_scores_to_labels(scores, requests)
        .groupBy("scorer")
        .agg(
            count("*").alias("n_scored"),
            *_error_metrics(),
            avg(_error()).alias("mean_error"),
        )
    )
    n_unscored = filter_labelled(requests).agg(count("*")).scalar() - col("n_scored")
    return (
        scores.select("scorer")
        .distinct()
        .join(metrics, "scorer", "left")
        .fillna({"n_scored": 0})
        .select(
            "scorer",
            "n_scored",
            n_unscored.alias("n_unscored"),
            "rmse",
            "mae",
            "mean_error",
        )
    )


def compute_error_distribution(scores: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each scorer's count and share of absolute errors per one-star bucket, including empty buckets."""
    histogram = array(
        *(count_if(_error_bucket(_error()) == bucket) for bucket in ERROR_BUCKETS)
    )
    counts = (
        join_scores_to_labels(scores, requests)
        .groupBy("scorer")
        .agg(count("*").alias("total"), histogram.alias("n"))
    )
    zero_counts = array_repeat(lit(0).cast("long"), len(ERROR_BUCKETS))
    return (
        scores.select("scorer")
        .distinct()
        .join(counts, "scorer", "left")
        .select(
            "scorer",
            "total",
            posexplode(coalesce("n", zero_counts)).alias("error_bucket", "n"),
        )
        .select("scorer", "error_bucket", "n", try_divide("n", "total").alias("share"))
    )


def build_accuracy_report(df: DataFrame, predictors: Mapping[str, Column]) -> DataFrame:
    """Compute the RMSE and error histogram of several prediction columns in a single pass, one row per predictor."""

    def build_metrics(name: str, prediction: Column) -> Column:
        error = prediction - col("stars")
        histogram = (
            count_if(_error_bucket(error) == bucket).alias(f"err_{bucket}")
            for bucket in ERROR_BUCKETS
        )
        rmse = root_mean_square(error).alias("rmse")
        return struct(
            lit(name).alias("predictor"), count(error).alias("n"), rmse, *histogram
        )

    report = array(
        *(build_metrics(name, prediction) for name, prediction in predictors.items())
    )
    return filter_labelled(df).agg(report.alias("report")).select(inline("report"))


def estimate_error_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of each scorer's absolute error, using mergeable sketches with a rank error of 0.01%."""
    estimates = percentile_approx(
        F.abs(_error()), [percentile / 100 for percentile in percentiles], 10_000
    )
    return (
        scored.groupBy("scorer")
        .agg(count("*").alias("n"), estimates.alias("estimates"))
        .select("scorer", "n", posexplode("estimates").alias("place", "abs_error"))
        .select(
            "scorer",
            lit(list(percentiles))[col("place")].alias("percentile"),
            "n",
            "abs_error",
        )
    )


def compute_error_by_history_size(scored: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each scorer's error, bucketed by the user's count of rated businesses and the business's rater count."""
    pairs = materialize(distinct_pairs(filter_valid_ratings(ratings)))
    for entity in ("user", "business"):
        size = col("count")
        band = (
            when(size < 10, "1-9")
            .when(size <= 100, "10-100")
            .otherwise("101+")
            .alias(f"{entity}_band")
        )
        bands = pairs.groupBy(f"{entity}_id").count().select(f"{entity}_id", band)
        scored = join_aggregate(scored, bands, f"{entity}_id", "left").fillna(
            {f"{entity}_band": "0"}
        )
    return scored.groupBy("scorer", "user_band", "business_band").agg(
        count("*").alias("n"), *_error_metrics()
    )


def calibration(scored: DataFrame) -> DataFrame:
    """Compare mean score with mean stars in each scorer's exact score deciles."""
    df = materialize(scored.select("scorer", "request_no", "score", "stars"))
    decile = (expr("10 * group_index DIV group_size") + 1).cast("int").alias("decile")
    return (
        with_group_index(df, "scorer", ["score", "request_no"])
        .groupBy("scorer", decile)
        .agg(
            count("*").alias("n"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            avg("score").alias("mean_score"),
            avg("stars").alias("mean_stars"),
        )
    )


def compute_ranking_metrics(
    scores: DataFrame, requests: DataFrame, depth: int = 10
) -> DataFrame:
    """Compute each scorer's mean NDCG at `depth` and top-1 hit rate, over users with at least two scored pairs."""
    gains = (
        filter_labelled(requests)
        .filter(col("stars") > 0)
        .groupBy(PAIR_KEY)
        .agg(F.max("stars").alias("gain"))
    )
    is_ideal = col("is_ideal")
    gain = col("gain")
    rank = col("rank_no")
    ranking_input = gains.join(latest_scores(scores), PAIR_KEY).withColumn(
        "is_ideal", explode(lit([False, True]))
    )
    order = [when(is_ideal, gain).otherwise(col("score")).desc(), "business_id"]
    discounted_gain = when(rank <= depth, gain / log2(rank + 1))
    user_metrics = (
        top_n_per_group(
            ranking_input, ["scorer", "user_id", "is_ideal"], order, max(depth, 2)
        )
        .groupBy("scorer", "user_id")
        .agg(
            F.max(rank).alias("n_places"),
            (
                F.sum(when(~is_ideal, discounted_gain))
                / F.sum(when(is_ideal, discounted_gain))
            ).alias("ndcg"),
            (F.max(when(~is_ideal & (rank == 1), gain)) == F.max(gain))
            .cast("double")
            .alias("top_hit"),
        )
    )
    return (
        user_metrics.filter(col("n_places") >= 2)
        .groupBy("scorer")
        .agg(
            count("*").alias("n_users"),
            avg("ndcg").alias("ndcg"),
            avg("top_hit").alias("top_hit_rate"),
        )
    )


def compare_scorers(scored: DataFrame) -> DataFrame:
    """Run a paired comparison of every pair of scorers on the labelled requests that both scored."""
    a, b = (
        scored.select(
            "request_no",
            col("scorer").alias(f"scorer_{side}"),
            _error().alias(f"error_{side}"),
        )
        for side in "ab"
    )
    abs_error_a = at_nine_decimals(F.abs("error_a"))
    abs_error_b = at_nine_decimals(F.abs("error_b"))
    squared_error_diff = squared("error_a") - squared("error_b")
    return (
        a.join(b, "request_no")
        .filter(col("scorer_a") < col("scorer_b"))
        .groupBy("scorer_a", "scorer_b")
        .agg(
            count("*").alias("n"),
            root_mean_square("error_a").alias("rmse_a"),
            root_mean_square("error_b").alias("rmse_b"),
            count_if(abs_error_a < abs_error_b).alias("wins_a"),
            count_if(abs_error_b < abs_error_a).alias("wins_b"),
            avg(squared_error_diff).alias("mean_diff"),
            (stddev_samp(squared_error_diff) / sqrt(count("*"))).alias("std_error"),
        )
    )


def evaluate_blend_weights(
    aligned: DataFrame, weights_permille: Sequence[int] = BLEND_WEIGHTS_PERMILLE
) -> DataFrame:
    """Compute the blend's RMSE for each neighbourhood weight in a single pass. Ties go to the smaller weight."""
    weights = sorted(weights_permille)
    errors = array(
        *(
            root_mean_square(blend_scores(weight / 1000) - col("stars"))
            for weight in weights
        )
    )
    rounded = transform("errors", at_nine_decimals)
    best_index = array_position(rounded, array_min(rounded)) - 1
    return (
        filter_labelled(aligned)
        .filter(col("model_score").isNotNull())
        .agg(count("*").alias("n"), errors.alias("errors"))
        .select(
            "n",
            best_index.alias("best_place"),
            posexplode("errors").alias("place", "rmse"),
        )
        .select(
            lit(weights)[col("place")].alias("weight_permille"),
            "n",
            "rmse",
            col("place").eqNullSafe(col("best_place")).alias("is_best"),
        )
    )
