"""Queries that build the rating matrix and its derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import matrix, sketches
from starcast.operators.graph import find_dense_core
from starcast.plans import sql_parts as sql
from starcast.sources.tables import read_table
from starcast.storage.scratch import resolve_job_folder
from starcast.storage.tables import KeyedTable


def distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ratings with exact duplicates removed."""
    return matrix.distinct_ratings(read_table(spark, data_dir, "ratings"))


DISTINCT_RATINGS_SQL = f"SELECT DISTINCT * FROM ratings WHERE {sql.IS_VALID_RATING}"


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one cell per rated pair, with counts that show where duplicates and conflicts were resolved."""
    return matrix.build_cells_with_provenance(read_table(spark, data_dir, "ratings"))


RATING_MATRIX_SQL = f"""
SELECT user_id, business_id, max(stars) AS stars, count(*) AS n_rows, count(DISTINCT stars) AS n_distinct
FROM ratings WHERE {sql.IS_VALID_RATING} GROUP BY ALL
"""


def item_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's raters in pages of 1,000 to avoid oversized rows for very popular businesses."""
    return matrix.build_rater_pages(read_table(spark, data_dir, "ratings"))


ITEM_RATERS_SQL = f"""
SELECT business_id, page_no, count(*)::INT AS n_entries, n_total, string_agg(user_id, ',' ORDER BY user_id) AS raters
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY business_id ORDER BY user_id) - 1) // 1000)::INT AS page_no,
           count(*) OVER (PARTITION BY business_id) AS n_total
    FROM ({DISTINCT_RATINGS_SQL})
) GROUP BY ALL
"""


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the set of businesses that each user has rated."""
    return matrix.build_user_histories(read_table(spark, data_dir, "ratings"))


USER_HISTORY_SQL = f"""
WITH {sql.CELLS}
SELECT user_id, count(*) AS n_businesses, string_agg(business_id, ',' ORDER BY business_id) AS businesses
FROM cells GROUP BY ALL
"""


def user_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `user_history` in pages of 1,000 to avoid oversized rows for very active users."""
    return matrix.build_history_pages(read_table(spark, data_dir, "ratings"))


USER_HISTORY_PAGES_SQL = f"""
WITH {sql.CELLS}, paged AS (
    SELECT *, ((row_number() OVER (PARTITION BY user_id ORDER BY business_id) - 1) // 1000)::INT AS page_no,
           count(*) OVER (PARTITION BY user_id) AS n_total
    FROM cells
)
SELECT user_id, page_no, count(*)::INT AS n_entries, n_total,
       string_agg(business_id, ',' ORDER BY business_id) AS businesses
FROM paged GROUP BY ALL
"""


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submatrix in which every user has at least five ratings and every business at least ten."""
    return find_dense_core(
        matrix.build_indexed_cells(read_table(spark, data_dir, "ratings"))
    )


DENSE_RATING_CORE_SQL = f"""
WITH RECURSIVE {sql.CELLS}, thinned AS (
    SELECT *, NULL::BIGINT AS user_cells, NULL::BIGINT AS business_cells, false AS is_final FROM cells
    UNION ALL
    SELECT *, bool_and(user_cells >= 5 AND business_cells >= 10) OVER ()
    FROM (
        SELECT user_id, business_id, stars, count(*) OVER (PARTITION BY user_id) AS user_cells,
               count(*) OVER (PARTITION BY business_id) AS business_cells
        FROM thinned t WHERE NOT is_final AND (t.user_cells >= 5 AND t.business_cells >= 10) IS NOT FALSE
    )
)
SELECT * EXCLUDE (is_final) FROM thinned WHERE is_final
"""


def approx_distinct_raters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert a rater sketch per business and source, then merge them to estimate distinct raters across sources."""
    training_sketches, feed_sketches = (
        sketches.rater_sketches(read_table(spark, data_dir, source), source)
        for source in ("ratings", "rating_feed")
    )
    sketch_table = KeyedTable(
        spark,
        f"{resolve_job_folder(spark, work_dir)}/rater_sketches",
        ["business_id", "source"],
    )
    sketch_table.upsert(training_sketches.union(feed_sketches))
    return sketches.estimate_raters(sketch_table.read())
