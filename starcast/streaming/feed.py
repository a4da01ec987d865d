"""Tables maintained incrementally from the stream of rating events.

Late and out-of-order events must always be counted, so these jobs set no watermark and keep one
bit of state for every event id. `session.RECOMMENDED_CONFIG` keeps state off-heap.

If the feed is known to arrive in `received_at` order, pass `feed.withWatermark("received_at", ...)`
to evict older ids from state. A redelivered event keeps its original `received_at`, so one that
arrives after its id was evicted is behind the watermark and is still not counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from starcast.functions.numeric import squared
from starcast.operators.features import ProfileIndex, Profiles, build_training_rows
from starcast.operators.feed import is_late, rated_on, usable_events
from starcast.operators.matrix import filter_valid_ratings
from starcast.operators.rating_stats import user_rating_stats
from starcast.operators.scores import latest_scores
from starcast.sources.schemas import PAIR_KEY
from starcast.storage.key_ranges import HashRangeTable
from starcast.storage.scratch import materialize
from starcast.streaming.redeliveries import deduplicate_events
from starcast.streaming.runner import (
    StreamJob,
    start_upsert_stream,
    start_incremental_aggregation,
    start,
)


def start_rating_matrix_stream(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain the latest rating and event count per user-business pair. An older event never replaces a newer one."""
    latest_event = F.max(struct("rated_at", "event_id", "stars")).alias("latest")
    matrix_df = (
        deduplicate_events(usable_events(feed))
        .groupBy(PAIR_KEY)
        .agg(latest_event, count("*").alias("n_events"))
    )
    return start_upsert_stream(
        matrix_df.select(*PAIR_KEY, "latest.stars", "latest.event_id", "n_events"),
        PAIR_KEY,
        folder,
        every,
    )


def start_user_stats_stream(
    feed: DataFrame, profiles: Profiles, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain each user's rating count, min, max and mean squared deviation over events that have both profiles."""
    profile_index = ProfileIndex.of(profiles)

    def aggregate_batch(events: DataFrame) -> DataFrame:
        return user_rating_stats(
            build_training_rows(events, profile_index.narrowed_to(events))
        ).drop("mean_sq_dev")

    schema = "user_id STRING, n_ratings BIGINT, min_stars DOUBLE, max_stars DOUBLE, sum_sq_dev DOUBLE"
    merge_fns = {
        "n_ratings": F.sum,
        "min_stars": F.min,
        "max_stars": F.max,
        "sum_sq_dev": F.sum,
    }
    job = start_incremental_aggregation(
        deduplicate_events(filter_valid_ratings(feed)),
        aggregate_batch,
        schema,
        merge_fns,
        folder,
        every,
    )
    mean_sq_dev = (col("sum_sq_dev") / col("n_ratings")).alias("mean_sq_dev")
    return job.showing("user_id", "n_ratings", "min_stars", "max_stars", mean_sq_dev)


def start_daily_ratings_stream(
    feed: DataFrame, folder: str, every: str | None = None, max_delay_hours: int = 24
) -> StreamJob:
    """Maintain the rating count and mean stars per business and rating date.

    Events received more than `max_delay_hours` after their event time are counted separately, excluded
    from the mean, and copied to the Parquet table `late_events` in the job folder.
    """
    events = usable_events(feed)
    is_late_event = is_late(max_delay_hours)
    daily_stats_df = (
        deduplicate_events(events)
        .groupBy("business_id", rated_on())
        .agg(
            count_if(~is_late_event).alias("n_on_time"),
            count_if(is_late_event).alias("n_late"),
            avg(when(~is_late_event, col("stars"))).alias("mean_stars"),
        )
    )
    daily_job = start_upsert_stream(
        daily_stats_df, ["business_id", "rated_on"], folder, every
    )
    late_events = deduplicate_events(events.filter(is_late_event))
    late_writer = late_events.writeStream.format("parquet").option(
        "path", f"{folder}/late_events"
    )
    return StreamJob(
        [*daily_job.queries, start(late_writer, f"{folder}/late_checkpoint", every)],
        daily_job.read,
    )


def start_prediction_error_stream(
    feed: DataFrame, scores: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain daily coverage and RMSE per scorer by comparing incoming ratings with prior scores."""
    scorers = scores.agg(collect_set("scorer")).first()[0]
    scores_table = HashRangeTable.write(materialize(latest_scores(scores)), PAIR_KEY)

    def aggregate_batch(events: DataFrame) -> DataFrame:
        return (
            events.withColumn("scorer", explode(lit(scorers).cast("array<string>")))
            .join(scores_table.matching(events), ["scorer", *PAIR_KEY], "left")
            .groupBy("scorer", rated_on())
            .agg(
                count("score").alias("n_scored"),
                count_if(col("score").isNull()).alias("n_unscored"),
                F.sum(squared(col("score") - col("stars"))).alias("squared_error"),
            )
        )

    schema = "scorer STRING, rated_on DATE, n_scored BIGINT, n_unscored BIGINT, squared_error DOUBLE"
    merge_fns = dict.fromkeys(["n_scored", "n_unscored", "squared_error"], F.sum)
    job = start_incremental_aggregation(
        deduplicate_events(usable_events(feed)),
        aggregate_batch,
        schema,
        merge_fns,
        folder,
        every,
    )
    rmse = sqrt(try_divide("squared_error", "n_scored")).alias("rmse")
    return job.showing("scorer", "rated_on", "n_scored", "n_unscored", rmse)
