"""Queries for item-item similarity between businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.functions.correlation import amplify
from starcast.operators import corating, graph, similarity
from starcast.operators.corating import BUSINESS_PAIR_KEY
from starcast.operators.matrix import build_indexed_cells
from starcast.plans import sql_parts as sql
from starcast.settings import NeighbourSettings
from starcast.sources.tables import read_table
from starcast.storage.scratch import resolve_job_folder
from starcast.storage.tables import KeyedTable

_MIN_CORATERS = NeighbourSettings().min_coraters


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _build_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.compute_similarity_links(
        build_indexed_cells(_read_ratings(spark, data_dir)), _MIN_CORATERS
    )


def corated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both ratings from each co-rater, for business pairs with at least ten co-raters."""
    cells = build_indexed_cells(_read_ratings(spark, data_dir))
    return corating.get_corater_ratings(
        corating.compute_pair_moments(cells, _MIN_CORATERS), cells, rater="history_no"
    )


CORATED_PAIRS_SQL = f"""
WITH {sql.CELLS}
SELECT a.business_id AS business_a, b.business_id AS business_b, user_id, a.stars AS stars_a, b.stars AS stars_b
FROM cells a JOIN cells b USING (user_id) WHERE a.business_id < b.business_id
QUALIFY count(*) OVER (PARTITION BY business_a, business_b) >= 10
"""


def pair_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sufficient statistics for the correlation of each business pair with at least two co-raters."""
    return corating.compute_pair_moments(
        build_indexed_cells(_read_ratings(spark, data_dir)), min_coraters=2
    )


PAIR_MOMENTS_SQL = f"""
WITH {sql.CORRELATIONS}
SELECT * EXCLUDE (is_constant, correlation) FROM correlations WHERE business_a < business_b AND n_coraters >= 2
"""


def item_similarity(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build and store the table of similarities and amplified weights."""
    table = KeyedTable(
        spark, f"{resolve_job_folder(spark, work_dir)}/similarities", BUSINESS_PAIR_KEY
    )
    table.replace(similarity.compute_item_similarities(_read_ratings(spark, data_dir)))
    return table.read()


ITEM_SIMILARITY_SQL = f"""
WITH {sql.CORRELATIONS}
SELECT business_a, business_b, n_coraters, coalesce(correlation, 0.5) AS similarity, pow(similarity, 3) AS weight,
       correlation IS NULL AS is_fallback
FROM correlations WHERE business_a < business_b AND n_coraters >= 10
"""


def amplify_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring lookup table: every measured similarity, in both directions, with its amplified weight."""
    return (
        _build_links(spark, data_dir)
        .drop("n_coraters")
        .withColumn("weight", amplify(col("similarity")))
    )


AMPLIFY_WEIGHTS_SQL = f"""
WITH {sql.CORRELATIONS}
SELECT business_a AS business_id, business_b AS neighbour_id, correlation AS similarity, pow(correlation, 3) AS weight
FROM correlations WHERE n_coraters >= 10 AND correlation IS NOT NULL
"""


def similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar businesses for each business, ranked by rating correlation."""
    return similarity.find_most_similar(_build_links(spark, data_dir), limit=10).select(
        "business_id",
        "rank_no",
        col("neighbour_id").alias("similar_id"),
        "similarity",
        "n_coraters",
    )


SIMILAR_BUSINESSES_SQL = f"""
WITH {sql.RANKED_POSITIVE_LINKS}
SELECT business_a AS business_id, rank_no::INT AS rank_no, business_b AS similar_id,
       correlation AS similarity, n_coraters
FROM positive_lists WHERE rank_no <= 10
"""


def similarity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster businesses into connected components, using correlations of at least 0.7 as edges."""
    return graph.find_similarity_clusters(_build_links(spark, data_dir))


SIMILARITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {sql.CORRELATIONS}, links AS (
    FROM correlations WHERE business_a <> business_b AND n_coraters >= 10 AND round(correlation, 9) >= 0.7
), reachable AS (
    SELECT business_a AS business_id, business_a AS origin FROM links
    UNION
    SELECT business_b, origin FROM reachable JOIN links ON business_a = business_id AND origin < business_b
)
SELECT business_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size, n_links
FROM (SELECT business_id, min(origin) AS cluster_id FROM reachable GROUP BY ALL)
JOIN (SELECT business_a AS business_id, count(*) AS n_links FROM links GROUP BY ALL) USING (business_id)
"""


def approx_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate similarities from a uniform sample of at most 100 ratings per user, which bounds the cost per user."""
    estimates = similarity.compute_item_similarities(
        similarity.sample_histories(_read_ratings(spark, data_dir))
    )
    return estimates.select(
        *BUSINESS_PAIR_KEY, col("n_coraters").alias("n_used"), "similarity"
    )


def approx_shared_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business pairs whose rater sets have high Jaccard similarity, such as affiliated listings."""
    return similarity.find_shared_audiences(_read_ratings(spark, data_dir))


APPROX_SHARED_AUDIENCES_SQL = f"""
WITH {sql.CORRELATIONS}, audiences AS (SELECT business_id, count(*) AS n FROM cells GROUP BY ALL HAVING n >= 10)
SELECT business_a, business_b, n_coraters AS n_shared, n_coraters / (a.n + b.n - n_coraters) AS overlap
FROM correlations JOIN audiences a ON a.business_id = business_a JOIN audiences b ON b.business_id = business_b
WHERE business_a < business_b AND overlap >= 0.5
"""
