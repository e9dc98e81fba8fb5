"""Tests for streaming restarts, crash recovery and late events."""

import os
import time
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from holdshort.curation.columns import standardise
from holdshort.errors import ValidationError
from holdshort.plans.live import monitor_feed, replay_feed
from holdshort.sources.tables import read_table, write_table
from holdshort.streaming import feed, queries, summaries
from holdshort.streaming.monitor import LiveMonitor
from holdshort.streaming.snapshots import PartialSums, SnapshotTable
from tests.building import with_flight_numbers, table, write_tables
from tests.comparing import assert_rows_equal


def at(hour):
    return datetime(2015, 7, 15, hour)


EVENTS = [
    *[
        {"batch_no": 1, "event_time": at(1), "is_delayed": int(n < 6)}
        for n in range(20)
    ],
    {"batch_no": 2, "event_time": at(9)},
    {"batch_no": 3, "event_time": at(10), "origin": None},
    {"batch_no": 4, "event_time": at(2), "is_delayed": 1},
    {"batch_no": 4, "event_time": None, "origin": "BBB", "is_delayed": None},
]


@pytest.fixture
def replay(spark, tmp_path):
    events_df = read_table(
        spark, write_tables(tmp_path, flight_feed=EVENTS), "flight_feed"
    )
    return feed.FeedReplay(events_df, str(tmp_path / "feed"))


def test_crash_between_write_and_commit_does_not_double_count(spark, tmp_path, replay):
    class CrashingMonitor(LiveMonitor):
        def apply(self, events, batch_id):
            super().apply(events, batch_id)
            if batch_id == 1:
                raise OSError("power cut")

    store = str(tmp_path / "store")
    checkpoint = str(tmp_path / "checkpoint")
    with pytest.raises(StreamingQueryException, match="power cut"):
        replay.play(partial(CrashingMonitor(spark, store).start, checkpoint=checkpoint))
    monitor = LiveMonitor(spark, store)
    replay.play(partial(monitor.start, checkpoint=checkpoint))
    assert_per_batch_views(monitor.tables)


def test_backlog_is_processed_one_batch_at_a_time(spark, tmp_path, replay):
    for batch_no in replay.pending():
        replay.deliver(batch_no)
    folders = (str(tmp_path / name) for name in ("checkpoint", "store"))
    assert_per_batch_views(
        monitor_feed(spark, replay.watched, *folders, drain=True).tables
    )


def test_monitor_counts_old_files_malformed_values_and_split_batches(spark, tmp_path):
    input_dir, *folders = (
        tmp_path / name for name in ("watched", "checkpoint", "store")
    )
    header = ",".join(StructType.fromDDL(feed.FEED_SCHEMA).names)
    input_dir.mkdir()

    def write_and_ingest(file_name, days_old, *events):
        lines = [
            f"{batch_no},AA,A,AAA,BBB,{hour},0,0,1,9,{event_time.isoformat()}"
            for batch_no, hour, event_time in events
        ]
        (input_dir / file_name).write_text("\n".join([header, *lines]))
        os.utime(input_dir / file_name, (time.time() - days_old * 86400,) * 2)
        return monitor_feed(
            spark, str(input_dir), *map(str, folders), drain=True
        ).tables

    # Synthetic events, two of which are deliberately malformed.
    write_and_ingest("new.csv", 0, (1, 8, at(9)), (2, 8, at(1)), (2, 8, at(20)))
    views = write_and_ingest("old.csv", 8, (2, "n/a", at(7)), ("?", 8, at(8)))

    assert_rows_equal(views["counters"].latest(), [("AAA", 5, 5, 100)])
    totals = views["totals"].history().select("batch_no", "batch_events", "events")
    assert_rows_equal(totals, [(1, 1, 1), (2, 4, 5)])
    lateness = views["lateness"].latest().select("events", "watermark", "late_events")
    assert_rows_equal(lateness, [(4, at(7), 2)])
    assert views["recent"].latest().count() == 4
    quarantined_df = (
        views["quarantine"]
        .history()
        .selectExpr(f"left({feed.MALFORMED_TEXT_COLUMN}, 18)")
    )
    assert_rows_equal(
        quarantined_df, [("2,AA,A,AAA,BBB,n/a",), ("?,AA,A,AAA,BBB,8,0",)]
    )


def test_partial_sums_are_compacted_without_data_loss(spark, tmp_path):
    sums = PartialSums(spark, tmp_path, "id bigint")
    for batch_id in range(7):
        batch = spark.range(batch_id, batch_id + 1)
        sums.update(
            batch_id, lambda old, new=batch: old.union(new).selectExpr("sum(id) AS id")
        )
    assert_rows_equal(sums.latest(), [(0 + 1 + 2 + 3,), (4 + 5,), (6,)])


def assert_per_batch_views(views):
    counters = views["counters"].latest().drop("delay_rate_pct")
    assert_rows_equal(counters, [("AAA", 22, 7), ("BBB", 1, 0), (None, 1, 0)])
    totals = views["totals"].history().select("batch_no", "events", "delayed")
    assert_rows_equal(totals, [(1, 20, 6), (2, 21, 6), (3, 22, 6), (4, 24, 7)])
    assert_rows_equal(
        views["alerts"].history().select("batch_no", "origin"), [(1, "AAA"), (4, "AAA")]
    )
    assert_rows_equal(
        views["recent"].latest().select("position", "event_time"),
        [(1, at(2)), (2, None)],
    )
    lateness = (
        views["lateness"]
        .latest()
        .select("watermark", "late_events", "max_late_minutes")
    )
    assert_rows_equal(lateness, [(at(8), 1, 360)])


def test_snapshot_table_rejects_stream_from_different_checkpoint(spark, tmp_path):
    snapshots = SnapshotTable(spark, tmp_path, "id bigint")
    assert snapshots.updated_at() is None
    assert snapshots.update(5, lambda _: spark.range(1))
    stored_at = snapshots.updated_at()
    assert not snapshots.update(5, lambda _: spark.range(2))
    assert snapshots.updated_at() == stored_at is not None
    with pytest.raises(ValidationError, match="different checkpoints"):
        snapshots.update(0, lambda _: spark.range(3))
    assert snapshots.latest().count() == 1


def test_finalized_window_is_written_once_and_drops_late_events(
    spark, tmp_path, replay
):
    windows = summaries.FinalizedWindowCounts(spark, str(tmp_path / "closed"))
    progress_reports = replay.play(windows.start)
    assert_rows_equal(windows.read(), [(at(0), at(3), "AAA", 20, 6)])
    assert summaries.dropped_as_late(progress_reports) == 1
    assert progress_reports[-1].stateOperators[0].numRowsTotal == 2


def test_progress_accounts_for_every_event(spark, small_dir):
    events_df = read_table(spark, small_dir, "flight_feed")
    batch_sizes = [
        row[1] for row in sorted(events_df.groupBy("batch_no").count().collect())
    ]
    progress = sorted(queries.stream_progress_report(spark, small_dir).collect())
    assert [batch.input_rows for batch in progress] == batch_sizes
    assert (
        progress[-1].state_rows == events_df.select("airline_code").distinct().count()
    )
    assert all(batch.duration_ms > 0 and batch.state_bytes > 0 for batch in progress)


def test_curated_flights_can_be_replayed_into_the_monitor(spark, tmp_path):
    rows = with_flight_numbers([{}, {"arrival_delay": 15, "day": 10}, {"cancelled": 1}])
    flights = standardise(table(spark, "flights", rows)).selectExpr(
        "*", "'Alpha' AS airline_name"
    )
    write_table(flights, tmp_path / "curated", "flights")
    folders = [str(tmp_path / name) for name in ("watched", "checkpoint", "store")]

    replay_feed(spark, str(tmp_path / "curated"), folders[0], seconds_apart=0)
    monitor_feed(spark, *folders, drain=True)
    views = monitor_feed(spark, *folders, drain=True).tables
    assert_rows_equal(views["counters"].latest(), [("AAA", 2, 1, 50)])
    assert_rows_equal(
        views["recent"].latest().select("event_time"), [(datetime(2015, 3, 10, 8),)]
    )
