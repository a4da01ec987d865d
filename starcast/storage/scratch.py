"""Scratch storage in the shared folder configured by `spark.checkpoint.dir`.

Data written here survives executor loss.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from starcast.storage.filesystem import TemporaryFolder

_application_scratch: dict[tuple[str, str], TemporaryFolder] = {}
_application_scratch_lock = threading.Lock()
_block_scratch: ContextVar[TemporaryFolder | None] = ContextVar(
    "block_scratch", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="starcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_job_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Return a job's output folder: `folder` if given, otherwise a new path under the checkpoint folder."""
    return folder or f"{get_checkpoint_folder(spark)}/starcast-job-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block on exit. Intended for long-running applications."""
    with TemporaryFolder(spark, get_checkpoint_folder(spark)) as folder:
        token = _block_scratch.set(folder)
        try:
            yield
        finally:
            _block_scratch.reset(token)


def _get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    if folder := _block_scratch.get():
        return folder
    checkpoint_folder = get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_folder)
    with _application_scratch_lock:
        if cache_key not in _application_scratch:
            _application_scratch[cache_key] = TemporaryFolder(spark, checkpoint_folder)
        return _application_scratch[cache_key]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path scoped to the enclosing `short_lived_scratch` block, or otherwise to the application."""
    return f"{_get_scratch_folder(spark).path}/{uuid.uuid4().hex}"


def _materialize_at(
    path: str, rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute `rows` once by writing it to a path from `new_scratch_path` and reading it back.

    Besides truncating the lineage, a Parquet table enables downstream column pruning and gives the
    planner accurate size statistics, so that it broadcasts the table only when it is small.
    """
    return _materialize_at(new_scratch_path(rows.sparkSession), rows, partition_by)


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_fn` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark)
    with short_lived_scratch(spark):
        return _materialize_at(path, build_fn())


def materialize_observed(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize `rows` and return the table with the global aggregates observed during the write."""
    observation = Observation()
    metrics = {f"figure_{i}": expr for i, expr in enumerate(aggregates)}
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, list(map(observation.get.get, metrics))


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the table with the row count observed during the write."""
    materialized_df, [n_rows] = materialize_observed(rows, count(lit(1)))
    return materialized_df, n_rows
