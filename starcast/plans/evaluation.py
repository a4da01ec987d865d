"""Queries that evaluate score files against the requests' held-out ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import evaluation
from starcast.plans import sql_parts as sql
from starcast.sources.tables import read_table


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "prior_scores"), read_table(
        spark, data_dir, "requests"
    )


def _read_scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.join_scores_to_labels(*_read_inputs(spark, data_dir))


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's coverage, root mean squared error, mean absolute error and bias."""
    return evaluation.compute_accuracy_metrics(*_read_inputs(spark, data_dir))


RMSE_SQL = f"""
WITH {sql.SCORED}
SELECT scorer, count(miss) AS n_scored,
       (SELECT count(*) FROM requests WHERE isfinite(stars)) - count(miss) AS n_unscored,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae, avg(miss) AS mean_error
FROM (SELECT DISTINCT scorer FROM prior_scores) LEFT JOIN scored USING (scorer) GROUP BY scorer
"""


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each scorer's absolute errors, using five one-star buckets."""
    return evaluation.compute_error_distribution(*_read_inputs(spark, data_dir))


ERROR_DISTRIBUTION_SQL = f"""
WITH {sql.SCORED}
SELECT scorer, error_bucket, count(miss) AS n, n / nullif(sum(n) OVER (PARTITION BY scorer), 0) AS share
FROM (SELECT scorer, unnest([0, 1, 2, 3, 4]) AS error_bucket FROM prior_scores GROUP BY scorer)
LEFT JOIN (SELECT *, least(floor(abs(miss)), 4)::INT AS error_bucket FROM scored) USING (scorer, error_bucket)
GROUP BY scorer, error_bucket
"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each scorer's absolute error."""
    return evaluation.estimate_error_quantiles(_read_scored_requests(spark, data_dir))


def error_by_history_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down error by user and business rating counts to show where predictions are least accurate."""
    return evaluation.compute_error_by_history_size(
        _read_scored_requests(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


_HISTORY_SIZE_BAND = "CASE WHEN count(*) < 10 THEN '1-9' WHEN count(*) <= 100 THEN '10-100' ELSE '101+' END AS band"

ERROR_BY_HISTORY_SIZE_SQL = f"""
WITH {sql.SCORED}, {sql.CELLS}
SELECT scorer, coalesce(u.band, '0') AS user_band, coalesce(b.band, '0') AS business_band, count(*) AS n,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM scored
LEFT JOIN (SELECT user_id, {_HISTORY_SIZE_BAND} FROM cells GROUP BY ALL) u USING (user_id)
LEFT JOIN (SELECT business_id, {_HISTORY_SIZE_BAND} FROM cells GROUP BY ALL) b USING (business_id)
GROUP BY ALL
"""


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration by comparing the mean score with the mean actual rating in each score decile."""
    return evaluation.calibration(_read_scored_requests(spark, data_dir))


PREDICTION_CALIBRATION_SQL = f"""
WITH {sql.SCORED}, placed AS (
    SELECT *, row_number() OVER (PARTITION BY scorer ORDER BY score, request_no) - 1 AS place,
           count(*) OVER (PARTITION BY scorer) AS total
    FROM scored
)
SELECT scorer, (1 + 10 * place // total)::INT AS decile, count(*) AS n, min(score) AS min_score,
       max(score) AS max_score, avg(score) AS mean_score, avg(stars) AS mean_stars
FROM placed GROUP BY ALL
"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each scorer's recommendation quality as NDCG and top-1 hit rate over a user's requested businesses."""
    return evaluation.compute_ranking_metrics(*_read_inputs(spark, data_dir))


RANKING_QUALITY_SQL = f"""
WITH {sql.SCORED}, placed AS (
    SELECT *, row_number() OVER (PARTITION BY scorer, user_id ORDER BY score DESC, business_id) AS place,
           row_number() OVER (PARTITION BY scorer, user_id ORDER BY gain DESC) AS ideal
    FROM (SELECT scorer, user_id, business_id, score, max(stars) AS gain FROM scored WHERE stars > 0 GROUP BY ALL)
), users AS (
    SELECT scorer, sum(gain / log2(place + 1)) FILTER (place <= 10) / sum(gain / log2(ideal + 1)) FILTER (ideal <= 10)
               AS ndcg,
           (arg_min(gain, place) = max(gain))::INT AS top_hit
    FROM placed GROUP BY scorer, user_id HAVING count(*) >= 2
)
SELECT scorer, count(*) AS n_users, avg(ndcg) AS ndcg, avg(top_hit) AS top_hit_rate FROM users GROUP BY ALL
"""


def compare_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired comparison of each pair of scorers on the requests that both scored."""
    return evaluation.compare_scorers(_read_scored_requests(spark, data_dir))


COMPARE_SCORERS_SQL = f"""
WITH {sql.SCORED}
SELECT a.scorer AS scorer_a, b.scorer AS scorer_b, count(*) AS n,
       sqrt(avg(a.miss * a.miss)) AS rmse_a, sqrt(avg(b.miss * b.miss)) AS rmse_b,
       count(*) FILTER (round(abs(a.miss), 9) < round(abs(b.miss), 9)) AS wins_a,
       count(*) FILTER (round(abs(b.miss), 9) < round(abs(a.miss), 9)) AS wins_b,
       avg(a.miss * a.miss - b.miss * b.miss) AS mean_diff,
       stddev_samp(a.miss * a.miss - b.miss * b.miss) / sqrt(count(*)) AS std_error
FROM scored a JOIN scored b USING (request_no) WHERE a.scorer < b.scorer GROUP BY ALL
"""
