"""Check that hot keys are split across tasks and that no iteration or micro-batch reshuffles a large table.

The queries run on skewed tables in which one user, one business and one pair each account for a quarter
of the rows. Automatic broadcast joins are disabled and size thresholds are scaled down, so that small tables
are planned like large ones. The Spark session needs its own event log, so it runs in a subprocess.
"""

from __future__ import annotations

import json
import subprocess
import sys
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starcast.models.biases import BiasModel
from starcast.operators import ordering, sweeps
from starcast.plans import features, matrix, neighbourhood, scores, streams
from starcast.session import build_session
from starcast.settings import HybridSettings, NeighbourSettings, TreeSettings
from starcast.sources.tables import read_table

N_HOT_KEY_ROWS = 80_000
HOT_ROWS = N_HOT_KEY_ROWS // 4
BATCH_ROWS = 200


def bias_baseline(spark, data_dir):
    return BiasModel.fit(
        read_table(spark, data_dir, "ratings").filter("user_id <> 'same'"), sweeps=1
    ).businesses


def stream_hybrid_scoring(spark, data_dir):
    settings = HybridSettings(
        NeighbourSettings(similarity="constant"), TreeSettings(trees=1)
    )
    return streams.stream_hybrid_scoring(
        spark, f"{data_dir}/few_requests", settings=settings
    )


STREAMS = (
    streams.stream_user_rating_stats,
    streams.stream_prediction_error,
    stream_hybrid_scoring,
)
QUERIES = (
    bias_baseline,
    matrix.dense_rating_core,
    matrix.item_raters,
    features.feature_matrix,
    features.attach_user_stats,
    features.leave_one_out_stats,
    neighbourhood.weighted_rating,
    scores.align_predictions,
)
SCALED_DOWN_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.shuffle.compress": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # The plans must also handle skew with Spark's default value for this setting.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def write_skewed_tables(spark: SparkSession, data_dir: str) -> None:
    skewed_df = spark.range(N_HOT_KEY_ROWS, numPartitions=8).selectExpr(
        "id",
        "CASE id % 4 WHEN 0 THEN 'hot' WHEN 1 THEN 'u' || id WHEN 2 THEN 'same' ELSE 'u' || id % 1999 END AS user_id",
        "CASE id % 4 WHEN 0 THEN 'b' || id WHEN 1 THEN 'hot' WHEN 2 THEN 'same' ELSE 'b' || id % 97 END AS business_id",
        "1d + pmod(hash(id), 5) AS stars",
    )
    count_exprs = [
        f"1L AS {name}"
        for name in (
            "review_count",
            "useful",
            "fans",
            "compliment_note",
            "compliment_hot",
        )
    ]
    tables = {
        "ratings": skewed_df.drop("id"),
        "requests": skewed_df.withColumnRenamed("id", "request_no"),
        "prior_scores": skewed_df.selectExpr(
            "*", "id AS score_no", "'model' AS scorer", "stars AS prediction"
        ),
        "user_profiles": skewed_df.select("user_id")
        .distinct()
        .selectExpr("*", "3d AS average_stars", *count_exprs),
        "business_profiles": skewed_df.select("business_id")
        .distinct()
        .selectExpr("*", "3d AS stars"),
        "rating_feed": skewed_df.filter(f"id < {BATCH_ROWS}").selectExpr(
            "*",
            "id AS event_id",
            "timestamp_seconds(id) AS rated_at",
            "timestamp_seconds(id) AS received_at",
        ),
    }
    tables |= {
        f"few_requests/{name}": tables[name]
        for name in ("ratings", "user_profiles", "business_profiles")
    }
    tables["few_requests/requests"] = tables["requests"].filter(
        f"request_no < {BATCH_ROWS}"
    )
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")


def run_queries(work_dir: str) -> None:
    run_conf = {
        "spark.checkpoint.dir": f"{work_dir}/checkpoints",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": f"{work_dir}/events",
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    ordering.MAX_WINDOW_ROWS = sweeps.SHARD_CELLS = HOT_ROWS // 10
    spark = build_session("local[8]", SCALED_DOWN_SPARK_CONF | run_conf)
    write_skewed_tables(spark, f"{work_dir}/data")
    for query in QUERIES + STREAMS:
        spark.sparkContext.setLocalProperty("query", query.__name__)
        query(spark, f"{work_dir}/data").write.format("noop").mode("append").save()
    dense_ratings = spark.range(N_HOT_KEY_ROWS).selectExpr(
        "id % 400 AS user_id", "id DIV 400 AS business_id", "4d AS stars"
    )
    with sweeps.swept_matrix(dense_ratings) as partitioned_matrix:
        spark.sparkContext.setLocalProperty("query", "one sweep")
        for side, ids in partitioned_matrix.ids.items():
            partitioned_matrix.cells_with(side, ids).write.format("noop").mode(
                "append"
            ).save()
    spark.stop()


@pytest.fixture(scope="module")
def shuffle_reads(tmp_path_factory):
    """Return the shuffle records read per task, keyed by query name and whether the task ran in a micro-batch."""
    work_dir = tmp_path_factory.mktemp("skew")
    (work_dir / "events").mkdir()
    command = [sys.executable, "-m", "tests.test_skew", str(work_dir)]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=900)
    query_by_stage = {}
    reads_by_query = defaultdict(list)
    with next((work_dir / "events").glob("local-*")).open() as event_log:
        for event in map(json.loads, event_log):
            if event["Event"] == "SparkListenerStageSubmitted":
                properties = event["Properties"]
                is_micro_batch = "sql.streaming.queryId" in properties
                query_by_stage[event["Stage Info"]["Stage ID"]] = (
                    properties.get("query"),
                    is_micro_batch,
                )
            elif event["Event"] == "SparkListenerTaskEnd":
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                reads_by_query[query_by_stage[event["Stage ID"]]].append(records_read)
    return reads_by_query


@pytest.mark.parametrize("query", QUERIES)
def test_no_task_reads_all_rows_of_hot_key(shuffle_reads, query):
    assert max(shuffle_reads[query.__name__, False]) <= 0.6 * HOT_ROWS


@pytest.mark.parametrize("query", STREAMS)
def test_micro_batch_shuffle_is_proportional_to_batch_size(shuffle_reads, query):
    assert 0 < sum(shuffle_reads[query.__name__, True]) < 15 * BATCH_ROWS


def test_sweep_shuffles_ids_but_not_matrix(shuffle_reads):
    assert sum(shuffle_reads["one sweep", False]) == 400 + N_HOT_KEY_ROWS // 400


if __name__ == "__main__":
    run_queries(sys.argv[1])
