"""Read the flight feed as a CSV file stream and replay recorded deliveries into it."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from holdshort.session import session_setting
from holdshort.sources import files
from holdshort.sources.csv_files import READ_OPTIONS, WRITE_OPTIONS

FEED_SCHEMA = (
    "batch_no int, airline_code string, airline_name string, origin string, destination string,"
    " sched_dep_hour int, dep_delay int, arr_delay int, is_delayed int, distance int,"
    " event_time timestamp"
)
MALFORMED_TEXT_COLUMN = "malformed_text"

# Watermark delay: how late an event may arrive relative to its event time.
ALLOWED_LATENESS = "2 hours"

# Tasks pre-aggregate events before the shuffle, so state holds one row per airline, or per airport
# and open window, regardless of feed volume. Each extra partition costs one commit per batch.
_CORES_PER_STATE_PARTITION = 16


def to_feed_events(flights: DataFrame) -> DataFrame:
    """Convert completed curated flights to feed events, with one delivery per day."""
    departure_time = timestamp_seconds(
        expr("unix_date(flight_date) * 86400L + sched_dep_min * 60")
    )
    derived_columns = {
        "batch_no": expr("year * 10000 + month * 100 + day"),
        "event_time": departure_time,
    }
    events_df = flights.filter("status = 'completed'").withColumns(derived_columns)
    return events_df.select(*StructType.fromDDL(FEED_SCHEMA).names)


def read_feed(
    spark: SparkSession,
    watched_dir: str,
    files_per_batch: int | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Stream events from CSV files with headers under `watched_dir`; timestamps are UTC.

    Files are read regardless of age. Unparseable values become null, and the raw record is kept
    in `MALFORMED_TEXT_COLUMN`. If `archive_dir` is set, Spark moves processed files there, which
    keeps the listing of the watched directory short.
    """
    options = READ_OPTIONS | {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": MALFORMED_TEXT_COLUMN,
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
    }
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    if archive_dir:
        options |= {"cleanSource": "archive", "sourceArchiveDir": str(archive_dir)}
    reader = spark.readStream.schema(f"{FEED_SCHEMA}, {MALFORMED_TEXT_COLUMN} string")
    return reader.options(**options).csv(str(watched_dir))


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint if one exists."""
    num_partitions = max(
        2, spark.sparkContext.defaultParallelism // _CORES_PER_STATE_PARTITION
    )
    with session_setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)):
        return writer.option("checkpointLocation", str(checkpoint)).start()


class FeedReplay:
    """Replays a recorded feed into a watched directory, one delivery (`batch_no`) at a time."""

    def __init__(
        self, events_df: DataFrame, folder: str, watched_dir: str | None = None
    ):
        """Stage the deliveries as CSV under `folder`; large ones are split across several files."""
        self.spark = events_df.sparkSession
        self.watched = watched_dir or files.child(folder, "watched")
        self._waiting = files.child(folder, "waiting")
        (
            events_df.selectExpr(
                *StructType.fromDDL(FEED_SCHEMA).names, "batch_no AS delivery"
            )
            .hint("rebalance", col("delivery"))
            .write.options(**WRITE_OPTIONS)
            .partitionBy("delivery")
            .csv(self._waiting)
        )
        files.make_folder(self.spark, self.watched)

    def pending(self) -> list[int]:
        """Return the batch numbers of the pending deliveries in ascending order."""
        partition_dirs = files.list_folder(self.spark, self._waiting)
        return sorted(int(name.removeprefix("delivery=")) for name in partition_dirs)

    def deliver(self, batch_no: int) -> None:
        """Move a delivery into the watched directory; one rename exposes all its files at once."""
        pending_path = files.child(self._waiting, f"delivery={batch_no}")
        files.move(
            self.spark, pending_path, files.child(self.watched, f"delivery-{batch_no}")
        )

    def play(
        self,
        consumer: Callable[[DataFrame], StreamingQuery],
        deliveries: Iterable[int] | None = None,
        files_per_batch: int | None = None,
    ) -> list[StreamingQueryProgress]:
        """Start the consumer query, process the deliveries one at a time, then stop the query.

        Returns the progress reports of the executed micro-batches.
        """
        query = consumer(read_feed(self.spark, self.watched, files_per_batch))
        progress_by_batch = {}
        try:
            for batch_no in self.pending() if deliveries is None else deliveries:
                self.deliver(batch_no)
                query.processAllAvailable()
                batch_reports = (
                    report
                    for report in query.recentProgress
                    if "addBatch" in report.durationMs
                )
                progress_by_batch.update(
                    (report.batchId, report) for report in batch_reports
                )
        finally:
            query.stop()
        return list(progress_by_batch.values())
