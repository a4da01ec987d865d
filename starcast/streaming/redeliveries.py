"""Exact deduplication of redelivered events, however late they arrive, using one bit of state per event."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Each state row is a bitmap covering a block of 2**BLOCK_BITS consecutive event ids.
BLOCK_BITS = 12

# Pandas would convert timestamps to local time and reject invalid UTF-8, so both are encoded as other types.
_ENCODE_EXPRS = {"timestamp": "string(unix_micros(`{}`))", "string": "binary(`{}`)"}
_DECODE_EXPRS = {
    "timestamp": "timestamp_micros(bigint(`{}`))",
    "string": "string(`{}`)",
}


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate the stream by `event_id`. Events with a null id cannot be deduplicated and are dropped.

    The state has one row per block of ids in use, so it is smallest when ids are sequential. A stream with a
    watermark on `received_at` instead keeps one state row per recent event and evicts older ones.
    """
    events = events.where(col("event_id").isNotNull())
    if "spark.watermarkDelayMs" in events.schema["received_at"].metadata:
        return events.dropDuplicates(["event_id", "received_at"])

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Deduplicate each Arrow batch before the shuffle, so a burst of duplicates does not overload one task."""
        for batch in batches:
            yield batch.take(
                np.unique(batch["event_id"].to_numpy(), return_index=True)[1]
            )

    def emit_unseen_events(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        seen = np.unpackbits(
            np.frombuffer(
                state.get[0] if state.exists else bytes(2**BLOCK_BITS // 8), np.uint8
            )
        )
        for pdf in pdfs:
            bit_offsets, row_indices = np.unique(
                pdf["event_id"].to_numpy() % len(seen), return_index=True
            )
            yield pdf.iloc[row_indices[seen[bit_offsets] == 0]]
            seen[bit_offsets] = 1
        state.update((np.packbits(seen).tobytes(),))

    def cast_columns(df: DataFrame, cast_exprs: dict[str, str]) -> DataFrame:
        return df.select(
            *(
                expr(cast_exprs.get(dtype, "`{}`").format(name)).alias(name)
                for name, dtype in events.dtypes
            )
        )

    encoded_df = cast_columns(events, _ENCODE_EXPRS).withColumn(
        "_block", shiftright("event_id", BLOCK_BITS)
    )
    by_block = encoded_df.mapInArrow(
        deduplicate_within_batches, encoded_df.schema
    ).groupBy("_block")
    deduplicated_df = by_block.applyInPandasWithState(
        emit_unseen_events,
        encoded_df.schema,
        "seen BINARY",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return cast_columns(deduplicated_df, _DECODE_EXPRS)
