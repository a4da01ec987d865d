"""Data quality checks on inputs and score files, to run before a job relies on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from starcast.functions.numeric import finite_or_null
from starcast.operators.features import Profiles, with_profile_flags
from starcast.operators.joins import with_membership_flag
from starcast.operators.matrix import distinct_pairs, has_both_ids, filter_valid_ratings
from starcast.operators.scores import scorer_names
from starcast.settings import STAR_SCALE
from starcast.sources.schemas import PAIR_KEY
from starcast.storage.scratch import materialize

COVERAGE_FLAGS = [
    "has_user_profile",
    "has_business_profile",
    "user_rated",
    "business_rated",
    "pair_rated",
]


def audit_rows(df: DataFrame, profiles: Profiles) -> DataFrame:
    """Count data quality issues in a table of ids and stars, per `check_name`. A row can fail several checks."""
    stars = finite_or_null("stars")
    pairs = df.groupBy(PAIR_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count(stars).alias("n_finite"),
        count_if(~stars.between(*STAR_SCALE)).alias("n_off_scale"),
        (F.min(stars) < F.max(stars)).alias("has_conflict"),
    )
    n_rows = col("n_rows")
    checks = {
        "rows": n_rows,
        "null_id": when(~has_both_ids(), n_rows),
        "no_stars": n_rows - col("n_finite"),
        "off_scale": col("n_off_scale"),
        "unknown_user": when(
            col("user_id").isNotNull() & ~col("has_user_profile"), n_rows
        ),
        "unknown_business": when(
            col("business_id").isNotNull() & ~col("has_business_profile"), n_rows
        ),
        "repeated_pair": when(has_both_ids(), n_rows - 1),
        "conflicting_pair": when(has_both_ids() & col("has_conflict"), 1),
    }
    totals = (
        coalesce(F.sum(count), lit(0)).alias(name) for name, count in checks.items()
    )
    return (
        with_profile_flags(pairs, profiles)
        .agg(*totals)
        .unpivot([], list(checks), "check_name", "n")
    )


def _build_id_coverage(
    entity: str, profiles: DataFrame, ratings: DataFrame
) -> DataFrame:
    key = f"{entity}_id"
    is_profile = col("is_profile")
    tagged_ids = profiles.select(key, lit(True).alias("is_profile")).union(
        ratings.select(key, lit(False))
    )
    return materialize(
        tagged_ids.groupBy(key).agg(
            bool_or(is_profile).alias(f"has_{entity}_profile"),
            bool_or(~is_profile).alias(f"{entity}_rated"),
        )
    )


def compute_request_coverage(
    requests: DataFrame, ratings: DataFrame, profiles: Profiles
) -> DataFrame:
    """Count requests and distinct users for each observed combination of `COVERAGE_FLAGS`."""
    valid_ratings = filter_valid_ratings(ratings)
    return (
        with_membership_flag(
            requests.groupBy(PAIR_KEY).count(),
            distinct_pairs(valid_ratings),
            "pair_rated",
        )
        .join(
            _build_id_coverage("user", profiles.users, valid_ratings), "user_id", "left"
        )
        .join(
            _build_id_coverage("business", profiles.businesses, valid_ratings),
            "business_id",
            "left",
        )
        .fillna(False, COVERAGE_FLAGS)
        .groupBy(COVERAGE_FLAGS)
        .agg(
            F.sum("count").alias("n_requests"),
            count_distinct("user_id").alias("n_users"),
        )
    )


def _classify_score_problem() -> Column:
    return (
        when(col("n_lines") == 0, "missing")
        .when(col("n_requests") == 0, "unrequested")
        .when(col("n_finite") < col("n_lines"), "bad_score")
        .when(col("has_conflict"), "conflict")
        .when(col("n_lines") != col("n_requests"), "miscounted")
    )


def find_score_file_problems(scores: DataFrame, requests: DataFrame) -> DataFrame:
    """Reconcile each scorer's output with the requests, returning each failing pair with its first `problem`."""
    expected = (
        requests.filter(has_both_ids())
        .groupBy(PAIR_KEY)
        .agg(F.count("*").alias("n_requests"))
        .withColumn("scorers", scorer_names(scores))
        .select(explode("scorers").alias("scorer"), *PAIR_KEY, "n_requests")
    )
    actual = (
        scores.filter(has_both_ids())
        .groupBy("scorer", *PAIR_KEY)
        .agg(
            F.count("*").alias("n_lines"),
            F.count(finite_or_null("prediction")).alias("n_finite"),
            (F.min("prediction") < F.max("prediction")).alias("has_conflict"),
        )
    )
    return (
        expected.join(actual, ["scorer", *PAIR_KEY], "full")
        .fillna(0, ["n_requests", "n_lines"])
        .select(
            "scorer",
            *PAIR_KEY,
            "n_requests",
            "n_lines",
            _classify_score_problem().alias("problem"),
        )
        .filter(col("problem").isNotNull())
    )
