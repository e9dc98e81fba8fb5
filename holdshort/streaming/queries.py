"""Streaming jobs, each run to completion on a replay of a data directory's recorded feed."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdshort.errors import require
from holdshort.operators.reshape import diff_rows
from holdshort.sources import files
from holdshort.sources.scratch import materialize, new_scratch_path
from holdshort.sources.tables import read_table
from holdshort.streaming import summaries
from holdshort.streaming.feed import FeedReplay
from holdshort.streaming.monitor import LiveMonitor
from holdshort.streaming.snapshots import SnapshotTable

log = logging.getLogger(__name__)


def live_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's per-airport counters after the last event."""
    return _run_monitor(spark, data_dir, "counters", "totals", "recent")[
        "counters"
    ].latest()


def live_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative event count and delay rate after each delivery."""
    return _run_monitor(spark, data_dir, "totals")["totals"].history()


def live_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports with an active alert after each delivery."""
    return _run_monitor(spark, data_dir, "counters", "alerts")["alerts"].history()


def live_recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent events of the latest delivery."""
    return _run_monitor(spark, data_dir, "recent")["recent"].latest()


def feed_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's late event count and maximum lateness relative to the watermark."""
    return (
        _run_monitor(spark, data_dir, "lateness")["lateness"]
        .history()
        .drop("newest_event")
    )


def stream_airline_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running airline summary and verify that it matches the batch aggregation."""
    summary = summaries.RunningAirlineSummary(
        spark, new_scratch_path(spark, "airline-stream")
    )
    _create_replay(spark, data_dir).play(summary.start, files_per_batch=1)
    batch_result = summaries.aggregate_by_airline(
        read_table(spark, data_dir, "flight_feed")
    )
    require(
        diff_rows(summary.read(), batch_result).isEmpty(),
        "stream and batch results differ",
    )
    return summary.read()


def stream_restart(
    spark: SparkSession, data_dir: str, stop_after: int = 4
) -> DataFrame:
    """Return the airline summary after a mid-stream stop and after resuming from the checkpoint."""
    replay = _create_replay(spark, data_dir)
    summary = summaries.RunningAirlineSummary(
        spark, new_scratch_path(spark, "airline-stream")
    )
    columns = ("airline_code", "flights", "delayed")

    replay.play(
        summary.start,
        [batch_no for batch_no in replay.pending() if batch_no <= stop_after],
    )
    stopped_counts = materialize(
        summary.read().selectExpr("'stopped' AS phase", *columns), "stopped"
    )

    rows_read = sum(progress.numInputRows for progress in replay.play(summary.start))
    expected_rows = (
        read_table(spark, data_dir, "flight_feed")
        .filter(f"batch_no > {stop_after}")
        .count()
    )
    require(
        rows_read == expected_rows,
        f"the resumed stream read {rows_read} events for {expected_rows} new ones",
    )
    return stopped_counts.union(summary.read().selectExpr("'resumed'", *columns))


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input rows, throughput and state size per micro-batch of the airline summary."""
    summary = summaries.RunningAirlineSummary(
        spark, new_scratch_path(spark, "airline-stream")
    )
    return summaries.build_progress_table(
        spark, _create_replay(spark, data_dir).play(summary.start)
    )


def stream_origin_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights and delays per origin and three-hour window, including all late events."""
    window_counts = summaries.OriginWindowCounts(
        spark, new_scratch_path(spark, "window-stream")
    )
    _create_replay(spark, data_dir).play(window_counts.start)
    return window_counts.read()


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-hour window counts per origin, each emitted once the watermark passes it."""
    window_counts = summaries.FinalizedWindowCounts(
        spark, new_scratch_path(spark, "window-stream")
    )
    progress_reports = _create_replay(spark, data_dir).play(window_counts.start)
    log.info(
        "%d late updates to closed windows were dropped",
        summaries.dropped_as_late(progress_reports),
    )
    return window_counts.read()


def _create_replay(spark: SparkSession, data_dir: str) -> FeedReplay:
    return FeedReplay(
        read_table(spark, data_dir, "flight_feed"), new_scratch_path(spark, "feed")
    )


def _run_monitor(
    spark: SparkSession, data_dir: str, *views: str
) -> dict[str, SnapshotTable]:
    scratch_dir = new_scratch_path(spark, "monitor")
    monitor = LiveMonitor(spark, files.child(scratch_dir, "store"), views)
    consumer = partial(monitor.start, checkpoint=files.child(scratch_dir, "checkpoint"))
    _create_replay(spark, data_dir).play(consumer)
    return monitor.tables
