"""Reports for feature discovery, screening and monitoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    inline,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from starcast.functions.attributes import parse_dict_entries
from starcast.functions.numeric import is_finite
from starcast.operators.features import known_value
from starcast.operators.joins import join_aggregate
from starcast.settings import MODEL_FEATURES, PROFILE_FEATURES
from starcast.sources.literals import create_literal_table
from starcast.storage.scratch import materialize


def _explode_attributes(businesses: DataFrame, *passthrough_columns: str) -> DataFrame:
    return businesses.select(
        *passthrough_columns,
        explode("attributes").alias("attribute_key", "attribute_value"),
    )


def profile_attribute_ratings(ratings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute the frequency of each scalar attribute value and the rating statistics of the businesses that have it."""
    rating_totals = (
        ratings.filter(is_finite("stars"))
        .groupBy("business_id")
        .agg(count("*").alias("n_ratings"), F.sum("stars").alias("sum_stars"))
    )
    value_stats = materialize(
        _explode_attributes(
            businesses.join(rating_totals, "business_id", "left"),
            "n_ratings",
            "sum_stars",
        )
        .filter(
            col("attribute_value").isNull() | ~col("attribute_value").startswith("{")
        )
        .groupBy("attribute_key", "attribute_value")
        .agg(
            count("*").alias("n_businesses"),
            coalesce(F.sum("n_ratings"), lit(0)).alias("n_ratings"),
            (F.sum("sum_stars") / F.sum("n_ratings")).alias("mean_stars"),
        )
    )
    # A free-text attribute has as many values as there are businesses, too many for one window partition.
    key_totals = value_stats.groupBy("attribute_key").agg(
        F.sum("n_businesses").alias("key_total")
    )
    joined = join_aggregate(value_stats, key_totals, "attribute_key")
    return joined.select(
        *value_stats.columns,
        (col("n_businesses") / col("key_total")).alias("key_share"),
    )


def extract_nested_attribute_flags(businesses: DataFrame) -> DataFrame:
    """Extract one flag per entry of each dictionary serialized in an attribute value, without a shuffle."""
    entry_name = col("entry_name")
    is_true = array_contains(
        "entries", struct(entry_name.alias("name"), lit("True").alias("word"))
    )
    return (
        _explode_attributes(businesses, "business_id")
        .filter(col("attribute_value").startswith("{"))
        .select(
            "business_id",
            "attribute_key",
            parse_dict_entries(col("attribute_value")).alias("entries"),
        )
        .withColumn("entry_name", explode(array_distinct("entries.name")))
        .select("business_id", "attribute_key", entry_name, is_true.alias("is_true"))
    )


def _unpivot_features(
    df: DataFrame, names: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Unpivot to one row per input row and feature, with its `feature_no` and `value` (null if missing)."""
    return df.select(
        *passthrough_columns,
        posexplode(array(*map(known_value, names))).alias("feature_no", "value"),
    )


def _with_feature_names(stats: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace `feature_no` with the feature name, including a row for each feature that has no statistics."""
    features = create_literal_table(
        stats.sparkSession, list(enumerate(names)), "feature_no INT, feature STRING"
    )
    return features.join(stats, "feature_no", "left").drop("feature_no")


def compute_label_correlations(
    training: DataFrame, names: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute each feature's Pearson correlation with `stars`, or null if either is constant."""
    both_vary = (F.min("value") < F.max("value")) & (F.min("stars") < F.max("stars"))
    correlation = try_divide(
        covar_pop("value", "stars"), stddev_pop("value") * stddev_pop("stars")
    )
    stats = (
        _unpivot_features(training, names, "stars")
        .filter(col("value").isNotNull())
        .groupBy("feature_no")
        .agg(count("*").alias("n"), when(both_vary, correlation).alias("correlation"))
    )
    return _with_feature_names(stats, names).fillna({"n": 0})


def compute_feature_drift(
    training: DataFrame, requests: DataFrame, names: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute each feature's missing count and mean for both the training rows and the enriched requests."""
    train_stats, request_stats = (
        _unpivot_features(df, names)
        .groupBy("feature_no")
        .agg(
            count_if(col("value").isNull()).alias(f"{prefix}_missing"),
            avg("value").alias(f"{prefix}_mean"),
        )
        for prefix, df in (("train", training), ("request", requests))
    )
    return (
        _with_feature_names(
            train_stats.join(request_stats, "feature_no", "full"), names
        )
        .fillna(0, ["train_missing", "request_missing"])
        .select(
            "feature", "train_missing", "request_missing", "train_mean", "request_mean"
        )
    )


def estimate_feature_quantiles(
    training: DataFrame, names: Sequence[str] = PROFILE_FEATURES, bins: int = 32
) -> DataFrame:
    """Estimate each feature's equal-frequency bin boundaries, using mergeable sketches with a rank error of 0.1%."""
    probabilities = lit([i / bins for i in range(1, bins)])

    def summarize_feature(name: str) -> Column:
        value = known_value(name)
        quantiles = percentile_approx(value, probabilities, 1000).alias("cuts")
        return struct(lit(name).alias("feature"), count(value).alias("n"), quantiles)

    return (
        training.agg(array(*map(summarize_feature, names)).alias("summaries"))
        .select(inline("summaries"))
        .select("feature", "n", posexplode("cuts").alias("place", "cut_value"))
        .select("feature", (col("place") + 1).alias("cut_no"), "n", "cut_value")
    )
