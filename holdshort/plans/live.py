"""Long-running jobs that replay events into a watched directory and monitor incoming files."""

import logging
import time
from collections.abc import Sequence

from pyspark.sql import SparkSession

from holdshort.sources import files
from holdshort.sources.tables import has_table, read_table
from holdshort.streaming import feed
from holdshort.streaming.monitor import VIEWS, LiveMonitor

log = logging.getLogger(__name__)


def replay_feed(
    spark: SparkSession, data_dir: str, watched_dir: str, seconds_apart: float = 5.0
) -> None:
    """Replay historical events into a watched directory to test or backfill the monitor.

    Reads the `flight_feed` table in `data_dir`, falling back to the curated flights.
    """
    if has_table(spark, data_dir, "flight_feed"):
        events = read_table(spark, data_dir, "flight_feed")
    else:
        events = feed.to_feed_events(read_table(spark, data_dir, "flights"))

    with files.staging_folder(spark, watched_dir) as staging_dir:
        replay = feed.FeedReplay(events, staging_dir, watched_dir)
        for batch_no in replay.pending():
            replay.deliver(batch_no)
            log.info("delivery %d has arrived", batch_no)
            time.sleep(seconds_apart)


def monitor_feed(
    spark: SparkSession,
    watched_dir: str,
    checkpoint_dir: str,
    store_dir: str,
    views: Sequence[str] = VIEWS,
    drain: bool = False,
    archive_dir: str | None = None,
) -> LiveMonitor:
    """Stream CSV files from a watched directory into the monitor's store.

    Runs until stopped or, with `drain`, until all currently available files are processed.
    Restarting with the same checkpoint and store preserves exactly-once processing.
    Processed files are moved to `archive_dir` if it is set.
    """
    files.make_folder(spark, watched_dir)
    monitor = LiveMonitor(spark, store_dir, views)
    events = feed.read_feed(spark, watched_dir, archive_dir=archive_dir)
    monitor.start(events, checkpoint_dir, drain).awaitTermination()
    return monitor
