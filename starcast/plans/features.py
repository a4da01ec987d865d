"""Feature engineering queries and feature reports for the rating model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.attributes import MEALS, SERVICE_KEYS
from starcast.operators import feature_reports, features, rating_stats
from starcast.plans import sql_parts as sql
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.tables import read_profile_tables, read_table


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_training_rows(
        read_table(spark, data_dir, "ratings"), read_profile_tables(spark, data_dir)
    )


def _read_enriched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_features(
        read_table(spark, data_dir, "requests"), read_profile_tables(spark, data_dir)
    )


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each business's attribute map as numeric features: price range, seven service and four meal flags."""
    return features.extract_business_features(
        read_table(spark, data_dir, "business_profiles")
    )


BUSINESS_FEATURES_SQL = sql.business_feature_query()


def business_features_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `business_features` with the legacy encoding, where a service flag means the attribute is present."""
    return features.extract_business_features(
        read_table(spark, data_dir, "business_profiles"), "presence"
    )


BUSINESS_FEATURES_PRESENCE_SQL = sql.business_feature_query(
    flag="map_contains(attributes, '{key}')"
)


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's price range, defaulting to 2 when missing."""
    return business_features(spark, data_dir).select("business_id", "price_range")


PRICE_RANGE_SQL = f"SELECT business_id, price_range FROM ({BUSINESS_FEATURES_SQL})"


def attribute_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service flags for each business."""
    return business_features(spark, data_dir).select("business_id", *SERVICE_KEYS)


ATTRIBUTE_FLAGS_SQL = (
    f"SELECT business_id, {', '.join(SERVICE_KEYS)} FROM ({BUSINESS_FEATURES_SQL})"
)


def meal_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the good-for-meal flags for each business."""
    return business_features(spark, data_dir).select("business_id", *MEALS)


MEAL_FLAGS_SQL = (
    f"SELECT business_id, {', '.join(MEALS)} FROM ({BUSINESS_FEATURES_SQL})"
)


def project_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias user profile columns to their feature names. See `business_features` for the business equivalent."""
    return features.select_user_features(read_table(spark, data_dir, "user_profiles"))


PROJECT_PROFILES_SQL = f"WITH {sql.FEATURE_ROWS} FROM user_rows"


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join valid ratings to user and business profiles, including columns the model does not use."""
    return _read_training_rows(spark, data_dir)


ENRICH_RATINGS_SQL = f"WITH {sql.FEATURE_ROWS} FROM training"


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's training table: ids, the label `stars` and the 18 features."""
    return _read_training_rows(spark, data_dir).select(
        *PAIR_KEY, "stars", *features.feature_columns()
    )


FEATURE_MATRIX_SQL = f"""
WITH {sql.FEATURE_ROWS} SELECT user_id, business_id, stars, {sql.render_per_feature("{name}::DOUBLE AS {name}")} FROM training
"""


def enrich_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's scoring table: every request with the 18 features, null where an id is unknown."""
    return _read_enriched_requests(spark, data_dir).select(
        "request_no", *PAIR_KEY, *features.feature_columns()
    )


ENRICH_REQUESTS_SQL = f"""
WITH {sql.FEATURE_ROWS}
SELECT request_no, user_id, business_id, {sql.render_per_feature("{name}::DOUBLE AS {name}")} FROM enriched
"""


def impute_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing request features with training means and count the imputed values per request."""
    imputed = features.imputed_columns(
        features.compute_feature_means(_read_training_rows(spark, data_dir))
    )
    return _read_enriched_requests(spark, data_dir).select(
        "request_no", features.count_missing().alias("n_imputed"), *imputed
    )


IMPUTE_REQUEST_FEATURES_SQL = f"""
WITH {sql.FEATURE_ROWS}
SELECT request_no, {sql.render_per_feature("({known} IS NULL)::INT", " + ")} AS n_imputed,
       {sql.render_per_feature("coalesce({known}, (SELECT avg({known}) FROM training), 0) AS {name}")}
FROM enriched
"""


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, minimum, maximum and squared deviation from the profile average."""
    return rating_stats.user_rating_stats(_read_training_rows(spark, data_dir))


_SQUARED_DEVIATION = (
    "CASE WHEN isfinite(average_stars) THEN pow(stars - average_stars, 2) END"
)

USER_RATING_STATS_SQL = f"""
WITH {sql.FEATURE_ROWS}
SELECT user_id, count(*) AS n_ratings, min(stars) AS min_stars, max(stars) AS max_stars,
       sum({_SQUARED_DEVIATION}) AS sum_sq_dev, avg({_SQUARED_DEVIATION}) AS mean_sq_dev
FROM training GROUP BY ALL
"""


def attach_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each request to its user's rating statistics from the training rows."""
    enriched = rating_stats.with_user_stats(
        read_table(spark, data_dir, "requests"), _read_training_rows(spark, data_dir)
    )
    return enriched.select(
        "request_no", *PAIR_KEY, "n_ratings", "min_stars", "max_stars", "mean_sq_dev"
    )


ATTACH_USER_STATS_SQL = f"""
SELECT request_no, user_id, business_id, coalesce(n_ratings, 0) AS n_ratings, min_stars, max_stars, mean_sq_dev
FROM requests LEFT JOIN ({USER_RATING_STATS_SQL}) USING (user_id)
"""


def leave_one_out_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user and business statistics for each training pair, excluding the pair's own ratings."""
    ratings = read_table(spark, data_dir, "ratings")
    return rating_stats.leave_one_out_stats(
        ratings, read_profile_tables(spark, data_dir)
    )


LEAVE_ONE_OUT_STATS_SQL = f"""
WITH {sql.FEATURE_ROWS},
pairs AS (SELECT user_id, business_id, count(*) AS n, sum(stars) AS total FROM training GROUP BY ALL),
by_user AS (
    SELECT p.user_id, p.business_id, count(stars) AS user_n, min(stars) AS user_min, max(stars) AS user_max,
           avg({_SQUARED_DEVIATION}) AS user_mean_sq_dev
    FROM pairs p LEFT JOIN training t ON t.user_id = p.user_id AND t.business_id <> p.business_id GROUP BY ALL
), by_business AS (
    SELECT user_id, business_id, coalesce(sum(n) OVER other_users, 0)::BIGINT AS business_n,
           sum(total) OVER other_users / sum(n) OVER other_users AS business_mean
    FROM pairs WINDOW other_users AS (
        PARTITION BY business_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
FROM by_user JOIN by_business USING (user_id, business_id)
"""


def attribute_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and mean rating of each business attribute value to support feature selection."""
    ratings = read_table(spark, data_dir, "ratings")
    businesses = read_table(spark, data_dir, "business_profiles")
    return feature_reports.profile_attribute_ratings(ratings, businesses)


_ATTRIBUTE_ENTRIES = """entries AS (
    SELECT business_id, unnest(map_keys(attributes)) AS attribute_key, unnest(map_values(attributes)) AS attribute_value
    FROM business_profiles
)"""

ATTRIBUTE_RATING_PROFILE_SQL = f"""
WITH {_ATTRIBUTE_ENTRIES}
SELECT attribute_key, attribute_value, count(DISTINCT business_id) AS n_businesses, count(stars) AS n_ratings,
       avg(stars) AS mean_stars, n_businesses / sum(n_businesses) OVER (PARTITION BY attribute_key) AS key_share
FROM entries LEFT JOIN (FROM ratings WHERE isfinite(stars)) USING (business_id)
WHERE starts_with(attribute_value, '{{') IS NOT TRUE GROUP BY attribute_key, attribute_value
"""


def nested_attribute_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stringified dictionaries in attribute values, such as meals and parking, into one flag per entry."""
    return feature_reports.extract_nested_attribute_flags(
        read_table(spark, data_dir, "business_profiles")
    )


NESTED_ATTRIBUTE_FLAGS_SQL = f"""
WITH {_ATTRIBUTE_ENTRIES}
SELECT business_id, attribute_key, split_part(entry, '''', 2) AS entry_name, bool_or(entry LIKE '%True') AS is_true
FROM (
    SELECT *, unnest(regexp_extract_all(attribute_value, '''[A-Za-z0-9_-]+'': (True|False)')) AS entry
    FROM entries WHERE starts_with(attribute_value, '{{')
) GROUP BY ALL
"""


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each model feature and the label `stars`."""
    return feature_reports.compute_label_correlations(
        _read_training_rows(spark, data_dir)
    )


FEATURE_LABEL_CORRELATION_SQL = f"WITH {sql.FEATURE_ROWS} " + sql.render_per_feature(
    """SELECT '{name}' AS feature, count(*) AS n,
              CASE WHEN min({name}) < max({name}) AND min(stars) < max(stars) THEN corr({name}, stars) END
                  AS correlation
       FROM training WHERE {known} IS NOT NULL""",
    " UNION ALL ",
)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature means and missing counts between training rows and requests to detect drift."""
    return feature_reports.compute_feature_drift(
        _read_training_rows(spark, data_dir), _read_enriched_requests(spark, data_dir)
    )


FEATURE_DRIFT_SQL = f"WITH {sql.FEATURE_ROWS} " + sql.render_per_feature(
    """SELECT '{name}' AS feature,
              (SELECT count(*) - count({known}) FROM training) AS train_missing,
              (SELECT count(*) - count({known}) FROM enriched) AS request_missing,
              (SELECT avg({known}) FROM training) AS train_mean, (SELECT avg({known}) FROM enriched) AS request_mean""",
    " UNION ALL ",
)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the boundaries of 32 equal-frequency bins for each long-tailed profile feature."""
    return feature_reports.estimate_feature_quantiles(
        _read_training_rows(spark, data_dir)
    )
