"""Score a stream of requests with predictors that are trained before the stream starts.

The predictor is saved to the job folder on the first run and loaded from there on every run,
so predictions stay consistent across restarts. They are appended to the `BatchTable` `predictions`.
Each micro-batch reads only the predictor and profile key ranges that contain its users and businesses.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starcast.models.hybrid import NEIGHBOURS_FOLDER, HybridPredictor
from starcast.models.neighbourhood import (
    StoredNeighbourModel,
    fit_neighbour_model,
    save_neighbour_model,
)
from starcast.operators.features import ProfileIndex, Profiles
from starcast.operators.scores import SCORE_COLUMNS
from starcast.settings import HybridSettings, NeighbourSettings
from starcast.sources.schemas import PAIR_KEY
from starcast.storage.scratch import short_lived_scratch
from starcast.storage.tables import BatchTable
from starcast.storage.versions import VersionedFolder
from starcast.streaming.runner import StreamJob, start


def serve_item_cf(
    requests: DataFrame,
    ratings: DataFrame,
    folder: str,
    settings: NeighbourSettings = NeighbourSettings(),
    every: str | None = None,
) -> StreamJob:
    """Compute an item-based collaborative filtering `prediction` for each streaming request."""
    spark = requests.sparkSession
    model_path = _get_or_create_predictor_path(
        spark,
        folder,
        lambda path: save_neighbour_model(
            spark, fit_neighbour_model(ratings, settings), path
        ),
    )
    model = StoredNeighbourModel.open(spark, model_path)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return (
            model.narrowed_to(batch_df)
            .score(batch_df)
            .withColumn("prediction", col("cf_score"))
        )

    return _start_scoring_stream(requests, score_batch, ["prediction"], folder, every)


def serve_hybrid(
    requests: DataFrame,
    ratings: DataFrame,
    profiles: Profiles,
    folder: str,
    settings: HybridSettings = HybridSettings(),
    every: str | None = None,
) -> StreamJob:
    """Compute `cf_score`, `model_score` and the blended `prediction` for each streaming request."""
    spark = requests.sparkSession

    def fit_and_save(path: str) -> None:
        HybridPredictor.fit(ratings, profiles, settings).save(spark, path)

    predictor_path = _get_or_create_predictor_path(spark, folder, fit_and_save)
    predictor = HybridPredictor.load(spark, predictor_path)
    profile_index = ProfileIndex.of(profiles)
    neighbour_model = StoredNeighbourModel.open(
        spark, f"{predictor_path}/{NEIGHBOURS_FOLDER}"
    )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return replace(
            predictor, neighbours=neighbour_model.narrowed_to(batch_df)
        ).predict(batch_df, profile_index.narrowed_to(batch_df))

    return _start_scoring_stream(requests, score_batch, SCORE_COLUMNS, folder, every)


def _get_or_create_predictor_path(
    spark: SparkSession, folder: str, save_fn: Callable[[str], None]
) -> str:
    predictor_folder = VersionedFolder(spark, f"{folder}/predictor")
    if predictor_folder.latest() is None:
        with predictor_folder.commit("predictor") as version:
            save_fn(version.path)
    return predictor_folder.latest().path


def _start_scoring_stream(
    requests: DataFrame,
    score_batch: Callable[[DataFrame], DataFrame],
    score_cols: list[str],
    folder: str,
    every: str | None,
) -> StreamJob:
    requests = requests.select("request_no", *PAIR_KEY)
    schema = requests.withColumns(
        {name: lit(None).cast("double") for name in score_cols}
    ).schema
    predictions_table = BatchTable(
        requests.sparkSession, f"{folder}/predictions", schema=schema
    )

    def write_predictions(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            predictions_table.append(
                score_batch(batch_df).select(schema.names), batch_id
            )

    query = start(
        requests.writeStream.foreachBatch(write_predictions),
        f"{folder}/checkpoint",
        every,
    )
    return StreamJob([query], predictions_table.read)
