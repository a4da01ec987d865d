"""Queries for each stage of item-based collaborative filtering and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.models.neighbourhood import (
    PearsonNeighbours,
    evaluate_neighbour_grid,
    predict_centered,
)
from starcast.operators import neighbours
from starcast.operators.fallbacks import build_fallback_report
from starcast.operators.matrix import distinct_pairs, build_indexed_cells
from starcast.plans import sql_parts as sql
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.tables import read_table


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ratings"), read_table(
        spark, data_dir, "requests"
    )


def neighbour_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested pair's candidate neighbours: every business the user has rated, with its rating."""
    ratings, requests = _read_inputs(spark, data_dir)
    pages = neighbours.cell_pages(build_indexed_cells(ratings))
    return neighbours.all_candidates(distinct_pairs(requests), pages)


NEIGHBOUR_CANDIDATES_SQL = f"""
WITH {sql.LOOKUPS} SELECT user_id, business_id, neighbour_id, stars FROM lookups WHERE business_id IS NOT NULL
"""


def lookup_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `neighbour_candidates` with each candidate's weight and similarity to the requested business."""
    ratings, requests = _read_inputs(spark, data_dir)
    model = PearsonNeighbours.fit(ratings)
    candidates = neighbours.all_candidates(
        distinct_pairs(requests), model.pages, model.links
    )
    return neighbours.with_weights(candidates, model.settings.default_similarity)


LOOKUP_WEIGHTS_SQL = f"""
WITH {sql.LOOKUPS}
SELECT user_id, business_id, neighbour_id, stars, similarity, pow(similarity, 3) AS weight
FROM lookups WHERE business_id IS NOT NULL
"""


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked neighbours and weights that explain each prediction."""
    ratings, requests = _read_inputs(spark, data_dir)
    return PearsonNeighbours.fit(ratings).neighbours_of(distinct_pairs(requests))


TOP_NEIGHBOURS_SQL = (
    f"WITH {sql.NEIGHBOURS} FROM neighbours WHERE business_id IS NOT NULL"
)


def weighted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request's rating as the weighted mean of the user's ratings of the nearest neighbours."""
    ratings, requests = _read_inputs(spark, data_dir)
    scored = PearsonNeighbours.fit(ratings).score(requests)
    return scored.select(
        "request_no", *PAIR_KEY, "n_neighbours", col("cf_score").alias("prediction")
    )


WEIGHTED_RATING_SQL = f"""
WITH {sql.NEIGHBOURS}
SELECT request_no, r.user_id, r.business_id, coalesce(n_neighbours, 0) AS n_neighbours, cf_score AS prediction
FROM requests r LEFT JOIN cf_scores s ON {sql.REQUEST_JOIN_CONDITION}
"""


def predict_item_cf_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a neighbourhood prediction per request, centred on business means and clipped to the rating scale."""
    return predict_centered(*_read_inputs(spark, data_dir)).drop("stars")


PREDICT_ITEM_CF_CENTERED_SQL = f"""
WITH {sql.NEIGHBOURS}, means AS (SELECT business_id AS id, avg(stars) AS mean FROM cells GROUP BY ALL),
deviations AS (
    SELECT user_id, business_id, sum(weight * (stars - mean)) / sum(abs(weight)) AS deviation
    FROM neighbours JOIN means ON id = neighbour_id GROUP BY ALL
), unclipped AS (
    SELECT r.*, coalesce(mean, (SELECT avg(stars) FROM cells)) + coalesce(deviation, 0) AS score
    FROM requests r LEFT JOIN deviations s ON {sql.REQUEST_JOIN_CONDITION} LEFT JOIN means ON id = r.business_id
)
SELECT request_no, user_id, business_id, CASE WHEN score < 1 THEN 1 WHEN score > 5 THEN 5 ELSE score END AS prediction
FROM unclipped
"""


def tune_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out RMSE over a grid of three neighbourhood sizes and three minimum co-rater counts."""
    return evaluate_neighbour_grid(*_read_inputs(spark, data_dir))


TUNE_ITEM_CF_SQL = f"""
WITH {sql.LOOKUPS}, ranked AS (
    SELECT *, coalesce(CASE WHEN n_coraters >= min_coraters THEN correlation END, 0.5) AS trusted,
           row_number() OVER (
               PARTITION BY user_id, business_id, min_coraters ORDER BY round(trusted, 9) DESC, neighbour_id
           ) AS rank_no
    FROM (SELECT *, unnest([5, 10, 20]) AS min_coraters FROM lookups)
), scores AS (
    SELECT k, min_coraters, user_id, business_id, sum(pow(trusted, 3) * stars) / sum(abs(pow(trusted, 3))) AS score
    FROM (SELECT *, unnest([5, 20, 100]) AS k FROM ranked) WHERE rank_no <= k GROUP BY ALL
), misses AS (
    SELECT k, min_coraters, score - stars AS miss FROM requests r JOIN scores s ON {sql.REQUEST_JOIN_CONDITION}
    WHERE isfinite(stars)
), grid AS (SELECT *, unnest([5, 10, 20]) AS min_coraters FROM (SELECT unnest([5, 20, 100]) AS k))
SELECT k, min_coraters, count(miss) AS n, sqrt(avg(miss * miss)) AS rmse
FROM grid LEFT JOIN misses USING (k, min_coraters) GROUP BY ALL
"""


def similarity_fallback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests' similarity lookups by reason, separating measured correlations from fallbacks."""
    ratings, requests = _read_inputs(spark, data_dir)
    return build_fallback_report(ratings, requests)


SIMILARITY_FALLBACK_REPORT_SQL = f"""
WITH {sql.LOOKUPS}, judged AS (
    SELECT list_sort([business_id, neighbour_id]) AS pair,
           CASE WHEN n_coraters IS NULL THEN 'no_coraters' WHEN n_coraters < 10 THEN 'few_coraters'
                WHEN is_constant THEN 'constant' WHEN correlation IS NULL THEN 'zero'
                WHEN correlation < 0 THEN 'negative' ELSE 'positive' END AS reason
    FROM lookups WHERE business_id IS NOT NULL
)
SELECT reason, count(pair) AS n_lookups, count(DISTINCT pair) AS n_pairs
FROM (SELECT unnest(['no_coraters', 'few_coraters', 'constant', 'zero', 'negative', 'positive']) AS reason)
LEFT JOIN judged USING (reason) GROUP BY ALL
"""
