"""Streaming jobs that process all available input in a data folder and then stop.

When rerun with the same `work_dir`, a query resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.plans import sql_parts as sql
from starcast.plans.neighbourhood import WEIGHTED_RATING_SQL
from starcast.settings import COMPACT_HYBRID, HybridSettings
from starcast.sources.tables import read_profile_tables, read_table, stream_table
from starcast.storage.scratch import resolve_job_folder
from starcast.streaming import feed, ingest, scoring


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest each ratings file exactly once and return per-file ingestion statistics."""
    # The lines of one CSV file may span several Parquet files, so each micro-batch reads all available files.
    lines = stream_table(spark, data_dir, "rating_lines", files_per_batch=None)
    return ingest.ingest_rating_lines(
        lines, resolve_job_folder(spark, work_dir)
    ).finish()


STREAM_INGEST_RATINGS_SQL = f"""
WITH {sql.csv_fields("rating_lines")}
SELECT file_name, count(*) FILTER (is_header) AS n_headers, count(good_stars) AS n_accepted,
       count(*) - n_headers - n_accepted AS n_rejected, coalesce(sum(good_stars), 0) AS sum_stars
FROM (
    SELECT *, CASE WHEN NOT is_header AND user_id <> '' AND business_id <> '' THEN stars END AS good_stars
    FROM csv_fields
) GROUP BY file_name
"""


def stream_rating_matrix(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the latest rating per user-business pair from a feed with late, duplicate and corrected events."""
    return feed.start_rating_matrix_stream(
        stream_table(spark, data_dir, "rating_feed"),
        resolve_job_folder(spark, work_dir),
    ).finish()


STREAM_RATING_MATRIX_SQL = f"WITH {sql.EVENTS} FROM latest_events"


def stream_user_rating_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally compute each user's rating count, min, max and mean squared deviation from the profile average."""
    events = stream_table(spark, data_dir, "rating_feed")
    profiles = read_profile_tables(spark, data_dir)
    return feed.start_user_stats_stream(
        events, profiles, resolve_job_folder(spark, work_dir)
    ).finish()


STREAM_USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS n_ratings, min(stars) AS min_stars, max(stars) AS max_stars,
       avg(CASE WHEN isfinite(average_stars) THEN pow(stars - average_stars, 2) END) AS mean_sq_dev
FROM (SELECT DISTINCT * FROM rating_feed WHERE isfinite(stars))
JOIN user_profiles USING (user_id) SEMI JOIN business_profiles USING (business_id) GROUP BY ALL
"""


def stream_business_daily_ratings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each business's daily rating count and mean stars by event time, counting late events separately."""
    return feed.start_daily_ratings_stream(
        stream_table(spark, data_dir, "rating_feed"),
        resolve_job_folder(spark, work_dir),
    ).finish()


STREAM_BUSINESS_DAILY_RATINGS_SQL = f"""
WITH {sql.EVENTS}
SELECT business_id, rated_on, count(*) FILTER (NOT is_late) AS n_on_time, count(*) FILTER (is_late) AS n_late,
       avg(stars) FILTER (NOT is_late) AS mean_stars
FROM (SELECT *, epoch_us(received_at) - epoch_us(rated_at) > 86400e6 AS is_late FROM feed_events) GROUP BY ALL
"""


def stream_prediction_error(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track RMSE per scorer and day by comparing incoming ratings with prior scores."""
    events = stream_table(spark, data_dir, "rating_feed")
    scores = read_table(spark, data_dir, "prior_scores")
    return feed.start_prediction_error_stream(
        events, scores, resolve_job_folder(spark, work_dir)
    ).finish()


STREAM_PREDICTION_ERROR_SQL = f"""
WITH {sql.EVENTS}, {sql.LATEST_SCORES}
SELECT scorer, rated_on, count(score) AS n_scored, count(*) - count(score) AS n_unscored,
       sqrt(avg(pow(score - stars, 2))) AS rmse
FROM (SELECT *, unnest((SELECT list(DISTINCT scorer) FROM prior_scores)) AS scorer FROM feed_events)
LEFT JOIN latest_scores USING (scorer, user_id, business_id) GROUP BY ALL
"""


def stream_item_cf_scoring(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score the request stream with item-based CF, using a precomputed rating matrix and similarities."""
    requests = stream_table(spark, data_dir, "requests")
    ratings = read_table(spark, data_dir, "ratings")
    return scoring.serve_item_cf(
        requests, ratings, resolve_job_folder(spark, work_dir)
    ).finish()


STREAM_ITEM_CF_SCORING_SQL = (
    f"SELECT * EXCLUDE (n_neighbours) FROM ({WEIGHTED_RATING_SQL})"
)


def stream_hybrid_scoring(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: HybridSettings = COMPACT_HYBRID,
) -> DataFrame:
    """Score the request stream with the hybrid predictor, using a saved model and precomputed similarities."""
    requests = stream_table(spark, data_dir, "requests")
    ratings = read_table(spark, data_dir, "ratings")
    profiles = read_profile_tables(spark, data_dir)
    return scoring.serve_hybrid(
        requests, ratings, profiles, resolve_job_folder(spark, work_dir), settings
    ).finish()
