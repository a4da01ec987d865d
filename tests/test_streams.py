"""Batching, arrival order, stops and restarts change no result."""

from __future__ import annotations

import math
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from starcast.plans import sql_parts as sql
from starcast.plans import streams
from starcast.sources.tables import stream_table
from starcast.storage import versions
from starcast.storage.tables import BatchTable
from starcast.streaming.feed import start_rating_matrix_stream
from starcast.streaming.ingest import ingest_rating_files
from starcast.streaming.redeliveries import deduplicate_events
from starcast.streaming.runner import start
from tests.awkward_data import generate_edge_case_tables, write_table, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows, fetch_sql_rows


class TwoBatchSource:
    """A data folder in which one table arrives in two parts."""

    def __init__(self, folder, name):
        tables = generate_edge_case_tables()
        rows = tables.pop(name)
        in_first = [
            row[1] == "b.csv" if name == "rating_lines" else place % 2 == 0
            for place, row in enumerate(rows)
        ]
        self._parts = [
            [row for row, first in zip(rows, in_first) if first == wanted]
            for wanted in (True, False)
        ]
        self._name = name
        self._table = folder / "data" / f"{name}.parquet"
        self._table.mkdir(parents=True)
        self.data_dir = write_tables(folder / "data", tables)
        self.work_dir = str(folder / "work")

    def deliver(self):
        unfinished = self._table / "_unfinished"
        write_table(unfinished, self._name, self._parts.pop(0))
        unfinished.rename(self._table / f"{len(self._parts)}.parquet")


def crash_after_next_output_commit(run):
    """The worst moment for a stop: output is stored, but the stream has not yet recorded the batch."""

    def commit_and_crash(session, path):
        create_marker(session, path)
        if "/predictor/" not in path:
            raise OSError("machine lost")

    create_marker = versions.create_file
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine lost"
    ):
        patch.setattr(versions, "create_file", commit_and_crash)
        run()


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (streams.stream_ingest_ratings, "rating_lines"),
        (streams.stream_rating_matrix, "rating_feed"),
        (streams.stream_user_rating_stats, "rating_feed"),
        (streams.stream_business_daily_ratings, "rating_feed"),
        (streams.stream_prediction_error, "rating_feed"),
        (streams.stream_item_cf_scoring, "requests"),
    ],
)
def test_a_stream_resumes_with_nothing_lost_or_doubled(
    spark, configure, tmp_path, query, source
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    arriving = TwoBatchSource(tmp_path, source)

    def run():
        return query(spark, arriving.data_dir, arriving.work_dir)

    arriving.deliver()
    run()
    arriving.deliver()
    crash_after_next_output_commit(run)
    assert_matches_sql(
        run(), getattr(streams, f"{query.__name__.upper()}_SQL"), arriving.data_dir
    )
    if query is streams.stream_business_daily_ratings:
        late = f"WITH {sql.EVENTS} SELECT event_id FROM feed_events WHERE received_at - rated_at > INTERVAL 24 HOURS"
        side_output = spark.read.parquet(f"{arriving.work_dir}/late_events")
        assert_same_rows(
            side_output.select("event_id"), fetch_sql_rows(arriving.data_dir, late)
        )


def test_a_running_stream_follows_the_feed(spark, tmp_path):
    arriving = TwoBatchSource(tmp_path, "rating_feed")
    job = start_rating_matrix_stream(
        stream_table(spark, arriving.data_dir, "rating_feed"),
        arriving.work_dir,
        "1 second",
    )
    try:
        assert job.read().isEmpty()
        for _ in range(2):
            arriving.deliver()
            job.queries[0].processAllAvailable()
    finally:
        job.stop()
    assert_matches_sql(job.read(), streams.STREAM_RATING_MATRIX_SQL, arriving.data_dir)


def test_a_watermark_on_receipt_bounds_the_state_and_still_counts_each_event_once(
    spark, tmp_path
):
    def event(day):
        moment = datetime(2025, 3, day, tzinfo=UTC)
        return day, "u", "b", 4.0, moment, moment

    (tmp_path / "rating_feed.parquet").mkdir()
    for delivery, days in enumerate([range(1, 21), [1, 20, 21]]):
        write_table(
            tmp_path / "rating_feed.parquet" / f"{delivery}.parquet",
            "rating_feed",
            list(map(event, days)),
        )
        feed = stream_table(spark, str(tmp_path), "rating_feed").withWatermark(
            "received_at", "2 days"
        )
        job = start_rating_matrix_stream(feed, str(tmp_path / "job"))
        matrix = job.finish()
    assert_same_rows(matrix, [("u", "b", 4.0, 21, 21)])
    assert (
        max(state.numRowsTotal for state in job.queries[0].lastProgress.stateOperators)
        <= 3
    )


def test_redeliveries_are_dropped_with_one_row_of_state_for_thousands_of_ids(
    spark, configure, tmp_path
):
    # The first of these moments is in the hour that New York's clocks repeat.
    configure({"spark.sql.session.timeZone": "America/New_York"})
    moments = datetime(2025, 11, 2, 5, 30, 0, 1, UTC), datetime(9999, 1, 1, tzinfo=UTC)
    deliveries = [
        [*range(-5000, 20_000, 2), *[7] * 15_000, 2**63 - 1],
        [*range(15_000), -(2**63), 2**63 - 1, None],
    ]
    (tmp_path / "rating_feed.parquet").mkdir()
    for number, event_ids in enumerate(deliveries):
        events = [(event_id, "é", None, 4.5, *moments) for event_id in event_ids]
        write_table(
            tmp_path / "rating_feed.parquet" / f"{number}.parquet",
            "rating_feed",
            events,
        )
        writer = deduplicate_events(
            stream_table(spark, str(tmp_path), "rating_feed")
        ).writeStream.format("parquet")
        query = start(
            writer.option("path", f"{tmp_path}/once"),
            f"{tmp_path}/checkpoint",
            every=None,
        )
        query.awaitTermination()

    once, feed = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("once", "rating_feed.parquet")
    )
    expected = feed.filter("event_id IS NOT NULL").distinct()
    assert (
        once.exceptAll(expected).isEmpty() and once.count() == expected.count() > 20_000
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 9


def test_each_landed_file_is_loaded_once(spark, tmp_path):
    landing = tmp_path / "landing"
    folder = str(tmp_path / "job")
    landing.mkdir()
    # The bad line is made up for the test.
    for name, text in {
        "1.csv": "a,b,c\nu,x,4\na,b,c\nu,y,four\n",
        "2.csv": "head\nv,x,1.5\nv,x,1.5\n",
    }.items():
        (landing / name).write_text(text)
        ledger = ingest_rating_files(spark, str(landing), folder).finish()
    rows = [(row.file_name.rsplit("/", 1)[1], *row[1:]) for row in ledger.collect()]
    assert_same_rows(rows, [("1.csv", 2, 1, 1, 4.0), ("2.csv", 1, 2, 0, 3.0)])
    ratings, quarantine = (
        BatchTable(spark, f"{folder}/{name}").read()
        for name in ("ratings", "quarantine")
    )
    assert_same_rows(
        ratings.drop("line_id"), [("u", "x", 4.0), ("v", "x", 1.5), ("v", "x", 1.5)]
    )
    assert_same_rows(
        quarantine.select("reason", "line_text"), [("bad_stars", "u,y,four")]
    )
