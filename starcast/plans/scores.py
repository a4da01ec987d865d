"""Queries that validate, align, blend and export externally produced score files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

from starcast.models.stacking import with_stacked_blend
from starcast.operators.audits import find_score_file_problems
from starcast.operators.evaluation import evaluate_blend_weights
from starcast.operators.ordering import with_row_index
from starcast.operators.scores import align_scores, with_blend
from starcast.plans import sql_parts as sql
from starcast.sources import files
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.tables import read_table
from starcast.storage.scratch import resolve_job_folder


def _read_aligned_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return align_scores(
        read_table(spark, data_dir, "requests"),
        read_table(spark, data_dir, "prior_scores"),
    )


def validate_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with missing, unrequested, invalid, conflicting or miscounted scores that would corrupt a blend."""
    return find_score_file_problems(
        read_table(spark, data_dir, "prior_scores"),
        read_table(spark, data_dir, "requests"),
    )


VALIDATE_SCORE_FILES_SQL = """
WITH mentions AS (
    SELECT scorer, user_id, business_id, score_no, prediction FROM prior_scores
    UNION ALL BY NAME
    SELECT unnest((SELECT list(DISTINCT scorer) FROM prior_scores)) AS scorer, user_id, business_id, request_no
    FROM requests
)
SELECT scorer, user_id, business_id, count(request_no) AS n_requests, count(score_no) AS n_lines,
       CASE WHEN n_lines = 0 THEN 'missing' WHEN n_requests = 0 THEN 'unrequested'
            WHEN count(*) FILTER (isfinite(prediction)) < n_lines THEN 'bad_score'
            WHEN count(DISTINCT prediction) > 1 THEN 'conflict' WHEN n_lines <> n_requests THEN 'miscounted'
       END AS problem
FROM mentions WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY 1, 2, 3 HAVING problem IS NOT NULL
"""


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its neighbourhood and model scores by id rather than by line number."""
    return _read_aligned_scores(spark, data_dir).drop("stars")


ALIGN_PREDICTIONS_SQL = f"WITH {sql.ALIGNED} SELECT * EXCLUDE (stars) FROM aligned"


def restore_request_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blended scores in request order, with a zero-based row index."""
    indexed = with_row_index(
        with_blend(_read_aligned_scores(spark, data_dir)), ["request_no"]
    )
    return indexed.select("row_index", *PAIR_KEY, "prediction").orderBy("row_index")


RESTORE_REQUEST_ORDER_SQL = f"""
WITH {sql.ALIGNED}
SELECT row_number() OVER (ORDER BY request_no) - 1 AS row_index, user_id, business_id,
       coalesce(0.001 * cf_score + 0.999 * model_score, model_score) AS prediction
FROM aligned ORDER BY row_index
"""


def write_predictions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the model's scores in request order to a CSV with a header, then read it back and return it."""
    output_path = f"{resolve_job_folder(spark, work_dir)}/predictions.csv"
    predictions = _read_aligned_scores(spark, data_dir).withColumnRenamed(
        "model_score", "prediction"
    )
    files.write_predictions(predictions, output_path, single_file)
    id_columns = (nullif(column, lit("")).alias(column) for column in PAIR_KEY)
    return files.read_scores(spark, output_path, "row_index", multiline=True).select(
        "row_index", *id_columns, "prediction"
    )


WRITE_PREDICTIONS_SQL = f"""
WITH {sql.ALIGNED}
SELECT row_number() OVER (ORDER BY request_no) - 1 AS row_index, nullif(user_id, '') AS user_id,
       nullif(business_id, '') AS business_id, model_score AS prediction
FROM aligned
"""


def tune_blend_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the blend's held-out RMSE for 23 neighbourhood weights and flag the best one."""
    return evaluate_blend_weights(_read_aligned_scores(spark, data_dir))


TUNE_BLEND_WEIGHT_SQL = f"""
WITH {sql.ALIGNED}, misses AS (
    SELECT weight, coalesce(weight / 1000 * cf_score + (1 - weight / 1000) * model_score, model_score) - stars AS miss
    FROM (SELECT unnest([1, 10] || range(0, 1001, 50)) AS weight) LEFT JOIN aligned ON isfinite(stars)
), errors AS (
    SELECT weight::INT AS weight_permille, count(miss) AS n, sqrt(avg(miss * miss)) AS rmse FROM misses GROUP BY ALL
)
SELECT *, n > 0 AND row_number() OVER (ORDER BY round(rmse, 9), weight_permille) = 1 AS is_best FROM errors
"""


def predict_stacked_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the two scores with a stacking model trained on other labelled requests, instead of fixed weights."""
    return with_stacked_blend(_read_aligned_scores(spark, data_dir)).drop("stars")
