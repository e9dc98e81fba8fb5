"""Streaming aggregations of the feed: running totals per airline and window counts per origin."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from holdshort.functions.bands import percent
from holdshort.sources import files
from holdshort.sources.tables import create_small_dataframe
from holdshort.streaming import feed
from holdshort.streaming.snapshots import PartialSums, SnapshotTable

WINDOW_DURATION = "3 hours"
WINDOW_MIN_FLIGHTS = 20

_COUNT_EXPRS = ("count(*) AS flights", "count_if(is_delayed = 1) AS delayed")
_WINDOW_COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, origin string, flights bigint, delayed bigint"


def aggregate_by_airline(events: DataFrame) -> DataFrame:
    """Aggregate flights and delays per airline from a streaming or batch DataFrame."""
    return (
        events.groupBy("airline_code")
        .agg(*map(expr, _COUNT_EXPRS), expr("avg(dep_delay) AS avg_dep_delay"))
        .withColumn("delay_rate_pct", percent("delayed", "flights"))
    )


def aggregate_by_origin_window(events: DataFrame) -> DataFrame:
    """Count flights and delays per origin and event-time window, excluding null event times."""
    return (
        events.groupBy(window("event_time", WINDOW_DURATION), "origin")
        .agg(*map(expr, _COUNT_EXPRS))
        .select("window.*", "origin", "flights", "delayed")
        .withColumnsRenamed({"start": "window_start", "end": "window_end"})
    )


class RunningAirlineSummary:
    """A running per-airline aggregation that can be read after every micro-batch."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.checkpoint = files.child(base_dir, "checkpoint")
        self.table = SnapshotTable(
            spark,
            files.child(base_dir, "airlines"),
            "airline_code string, flights bigint, delayed bigint, avg_dep_delay double,"
            " delay_rate_pct double",
        )

    def start(self, events: DataFrame) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists."""
        writer = (
            aggregate_by_airline(events)
            .writeStream.outputMode("complete")
            .foreachBatch(self._store)
        )
        return feed.start(self.spark, writer, self.checkpoint)

    def read(self) -> DataFrame:
        """Return the summary as of the last committed micro-batch."""
        return self.table.latest()

    def _store(self, summary: DataFrame, batch_id: int) -> None:
        if not self.table.update(batch_id, lambda _: summary):
            # Force evaluation: Spark commits a batch's state only if its result is computed.
            summary.write.format("noop").mode("append").save()


class OriginWindowCounts:
    """Window counts that include every event, regardless of lateness.

    Windows never close, so keeping them in the state store would cause unbounded growth. They are
    stored as partial sums instead and aggregated on read.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.checkpoint = files.child(base_dir, "checkpoint")
        self.table = PartialSums(
            spark, files.child(base_dir, "windows"), _WINDOW_COUNTS_SCHEMA
        )

    def start(self, events: DataFrame) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists."""
        return feed.start(
            self.spark, events.writeStream.foreachBatch(self._store), self.checkpoint
        )

    def read(self) -> DataFrame:
        """Return all windows so far, with their delay rate and a minimum sample size flag."""
        return (
            _sum_window_counts(self.table.latest())
            .withColumn("delay_rate_pct", percent("delayed", "flights"))
            .withColumn("meets_min_sample", expr(f"flights >= {WINDOW_MIN_FLIGHTS}"))
        )

    def _store(self, events: DataFrame, batch_id: int) -> None:
        self.table.update(
            batch_id,
            lambda sums: _sum_window_counts(
                sums.union(aggregate_by_origin_window(events))
            ),
        )


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = [expr(f"sum({name}) AS {name}") for name in ("flights", "delayed")]
    return counts.groupBy("window_start", "window_end", "origin").agg(*sum_exprs)


class FinalizedWindowCounts:
    """Window counts that are emitted once and evicted from state when the watermark passes them.

    State stays bounded, but late events for a finalized window are dropped.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.checkpoint = files.child(base_dir, "checkpoint")
        self.output = files.child(base_dir, "windows")

    def start(self, events: DataFrame) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists."""
        timestamped = events.filter("event_time IS NOT NULL")
        window_counts = aggregate_by_origin_window(
            timestamped.withWatermark("event_time", feed.ALLOWED_LATENESS)
        )
        writer = window_counts.writeStream.outputMode("append").format("parquet")
        return feed.start(
            self.spark, writer.option("path", self.output), self.checkpoint
        )

    def read(self) -> DataFrame:
        """Return the windows finalized so far."""
        return self.spark.read.schema(_WINDOW_COUNTS_SCHEMA).parquet(self.output)


def dropped_as_late(progress_reports: Sequence[StreamingQueryProgress]) -> int:
    """Count rows dropped by the watermark: per-batch (origin, window) aggregates, not events."""
    state_operators = (
        operator
        for progress in progress_reports
        for operator in progress.stateOperators
    )
    return sum(operator.numRowsDroppedByWatermark for operator in state_operators)


def build_progress_table(
    spark: SparkSession, progress_reports: Sequence[StreamingQueryProgress]
) -> DataFrame:
    """Build a DataFrame of input, throughput and state metrics with one row per micro-batch."""
    rows = [
        (
            progress.batchId,
            progress.numInputRows,
            progress.inputRowsPerSecond,
            progress.processedRowsPerSecond,
            progress.batchDuration,
            sum(operator.numRowsTotal for operator in progress.stateOperators),
            sum(operator.memoryUsedBytes for operator in progress.stateOperators),
            dropped_as_late([progress]),
        )
        for progress in progress_reports
    ]
    return create_small_dataframe(
        spark,
        rows,
        "batch_id bigint, input_rows bigint, input_rows_per_second double,"
        " processed_rows_per_second double, duration_ms bigint, state_rows bigint,"
        " state_bytes bigint, dropped_as_late bigint",
    )
