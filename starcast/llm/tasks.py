"""Run this package's Arrow functions on executors in chunks of bounded size."""

from __future__ import annotations

import io
import math
import threading
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcast.storage.filesystem import TemporaryFolder, create_file
from starcast.storage.scratch import materialize_result, get_checkpoint_folder

# Bytes of text per chunk. A function's working arrays are a few dozen times as large.
CHUNK_BYTES = 2 << 20

# Session config overrides applied for the duration of `materialize_step`.
_STEP_CONFIG = {
    # Every query in a step is materialized to a table, after which its shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES),
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors, once per application. No-op if it was passed to spark-submit as a zip."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{TemporaryFolder(spark, get_checkpoint_folder(spark)).path}/starcast-modules.zip"
        create_file(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def materialize_step(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Eagerly materialize the result of `build`, cleaning up intermediate tables and shuffle files."""
    previous_conf = {key: spark.conf.get(key, None) for key in _STEP_CONFIG}
    try:
        for key, value in _STEP_CONFIG.items():
            spark.conf.set(key, value)
        return materialize_result(spark, build)
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size exceeds `limit` by at most their last item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    offsets = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(offsets))


def iter_chunks(
    batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole rows, each with about `limit` bytes in the given string or binary column."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
    return (batch[row_slice] for row_slice in slice_by_size(sizes, limit))


def map_chunks(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    column: str = "text",
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Split every partition with `iter_chunks` and apply `function` to each chunk."""
    ship_package(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (
            function(chunk)
            for batch in batches
            for chunk in iter_chunks(batch, column, limit)
        ),
        schema,
    )


def group_count(spark: SparkSession, total_size: float, max_group_size: int) -> int:
    """Return the number of hash groups needed to hold `total_size` with at most about `max_group_size` in each.

    Small inputs use smaller groups, down to a sixteenth of that size, to maintain parallelism across shuffle partitions.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        1,
        math.ceil(total_size / max_group_size),
        min(n_partitions, math.ceil(16 * total_size / max_group_size)),
    )
