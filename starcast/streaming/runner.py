"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starcast.storage.key_ranges import DistinctKeys
from starcast.storage.scratch import materialize, new_scratch_path, short_lived_scratch
from starcast.storage.tables import IndexedTable, KeyedTable


class StreamJob(NamedTuple):
    """Running streaming queries and a function that reads their current output."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the output. If one fails, the others are stopped."""
        try:
            active_queries = list(self.queries)
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()
        return self.read()

    def showing(self, *columns: Column | str) -> StreamJob:
        """Return a job with the same queries whose `read` selects `columns` from the output."""
        return StreamJob(self.queries, lambda: self.read().select(*columns))

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start or resume a query with trigger interval `every`, or with an `availableNow` trigger if none is given."""
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint_path).start()


def start_upsert_stream(
    aggregated_df: DataFrame, key: Sequence[str], folder: str, every: str | None
) -> StreamJob:
    """Upsert the results of a streaming aggregation into a table.

    Each micro-batch upserts the complete new values of its updated keys, so replaying a batch
    after a restart is idempotent and does not double count.
    """
    table = KeyedTable(
        aggregated_df.sparkSession, f"{folder}/table", key, schema=aggregated_df.schema
    )
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda updates_df, _: table.upsert(updates_df)
    )
    return StreamJob([start(writer, f"{folder}/checkpoint", every)], table.read)


def start_incremental_aggregation(
    stream_df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    schema: str,
    merge_fns: Mapping[str, Callable[[str], Column]],
    folder: str,
    every: str | None,
) -> StreamJob:
    """Merge each micro-batch's aggregates into a table, for aggregations that join the stream to large static tables.

    Within a batch, those tables can be pruned to its keys and a hot key can be split, neither of which Spark does
    in a stateful query. Each stored row records its last batch id, so a replayed batch is not merged twice.

    Args:
        schema: The schema of `aggregate_batch`'s output. Columns not listed in `merge_fns` form the grouping key.
    """
    spark = stream_df.sparkSession
    key = [name for name in StructType.fromDDL(schema).names if name not in merge_fns]
    table = IndexedTable(
        spark, f"{folder}/table", key, schema=f"{schema}, batch_id BIGINT"
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(spark):
            # Read the batch back in the caller's session, because the stream's session disables adaptive execution.
            batch_df.write.parquet(path := new_scratch_path(spark))
            batch_agg_df = materialize(
                aggregate_batch(spark.read.schema(batch_df.schema).parquet(path))
            )
            existing_df = materialize(table.lookup(DistinctKeys(batch_agg_df, key)))
            if existing_df.filter(col("batch_id") == batch_id).isEmpty():
                grouped = batch_agg_df.unionByName(
                    existing_df.drop("batch_id")
                ).groupBy(key)
                merged_df = grouped.agg(
                    *(
                        merge_fn(name).alias(name)
                        for name, merge_fn in merge_fns.items()
                    )
                )
                table.upsert(
                    merged_df.withColumn("batch_id", lit(batch_id).cast("long"))
                )

    return StreamJob(
        [
            start(
                stream_df.writeStream.foreachBatch(merge_batch),
                f"{folder}/checkpoint",
                every,
            )
        ],
        table.read,
    )
