"""Live monitor that maintains operational views of the flight feed in snapshot tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, expr
from pyspark.sql.streaming import StreamingQuery

from holdshort.functions.bands import percent, tone
from holdshort.operators.ordering import top_n
from holdshort.session import run_in_parallel
from holdshort.sources import files
from holdshort.streaming import feed
from holdshort.streaming.snapshots import SnapshotTable

# An airport triggers an alert once it reaches both this delay rate and the minimum flight count.
ALERT_THRESHOLD_PCT = 30
ALERT_MIN_FLIGHTS = 20
MAX_RECENT_EVENTS = 15

VIEWS = ("counters", "alerts", "totals", "recent", "lateness", "quarantine")

_DELAY_RATE_FIELDS = "flights bigint, delayed bigint, delay_rate_pct double"
_VIEW_SCHEMAS = {
    "counters": f"origin string, {_DELAY_RATE_FIELDS}",
    "alerts": f"batch_no int, origin string, {_DELAY_RATE_FIELDS}",
    "totals": (
        "batch_no int, batch_events bigint, events bigint, delayed bigint, delay_rate_pct double,"
        " tone string"
    ),
    "recent": (
        "position int, batch_no int, event_time timestamp, airline_code string, origin string,"
        " destination string, sched_dep_hour int, dep_delay int, arr_delay int, is_delayed int"
    ),
    "lateness": (
        "batch_no int, events bigint, untimed_events bigint, watermark timestamp,"
        " late_events bigint, max_late_minutes bigint, newest_event timestamp"
    ),
    "quarantine": f"batch_no int, {feed.MALFORMED_TEXT_COLUMN} string",
}
# These views retain a snapshot per delivery; the others keep only the latest.
_HISTORY_VIEWS = ("alerts", "totals", "lateness", "quarantine")
_DELAYED_FLAG_SQL = "if(is_delayed = 1, 1L, 0L)"


def add_to_counters(
    counters: DataFrame, events: DataFrame, _batch_no: int
) -> DataFrame:
    """Add events to the per-airport counters, including late and duplicate events."""
    return (
        events.selectExpr("origin", "1L AS flights", f"{_DELAYED_FLAG_SQL} AS delayed")
        .union(counters.select("origin", "flights", "delayed"))
        .groupBy("origin")
        .agg(expr("sum(flights) AS flights"), expr("sum(delayed) AS delayed"))
        .withColumn("delay_rate_pct", percent("delayed", "flights"))
    )


def compute_alerts(counters: DataFrame, batch_no: int) -> DataFrame:
    """Return airports that meet the alert thresholds. `counters` must include this delivery."""
    return counters.filter(
        f"origin IS NOT NULL AND flights >= {ALERT_MIN_FLIGHTS}"
        f" AND 100 * delayed >= {ALERT_THRESHOLD_PCT} * flights"
    ).selectExpr(f"{batch_no} AS batch_no", "*")


def add_to_totals(totals: DataFrame, events: DataFrame, batch_no: int) -> DataFrame:
    """Add events to the running totals."""
    prior_batch_events_sql = f"if(batch_no = {batch_no}, batch_events, 0)"
    return (
        events.selectExpr(
            "1L AS new", "1L AS events", f"{_DELAYED_FLAG_SQL} AS delayed"
        )
        .union(totals.selectExpr(prior_batch_events_sql, "events", "delayed"))
        .selectExpr(
            f"{batch_no} AS batch_no",
            "sum(new) AS batch_events",
            "sum(events) AS events",
            "sum(delayed) AS delayed",
        )
        .withColumn("delay_rate_pct", percent("delayed", "events"))
        .withColumn("tone", tone("delay_rate_pct"))
    )


def most_recent(listed: DataFrame, events: DataFrame, batch_no: int) -> DataFrame:
    """Return this delivery's most recent events, replacing those of the previous delivery."""
    tiebreak_columns = (
        "airline_code",
        "origin",
        "destination",
        "sched_dep_hour",
        "dep_delay",
        "arr_delay",
        "is_delayed",
    )
    sort_order = [desc_nulls_last("event_time"), *map(asc_nulls_last, tiebreak_columns)]
    existing_events = listed.filter(f"batch_no = {batch_no}").drop("position")
    return top_n(
        existing_events.union(events.select(*existing_events.columns)),
        sort_order,
        MAX_RECENT_EVENTS,
    )


def measure_lateness(
    previous: DataFrame, events: DataFrame, batch_no: int
) -> DataFrame:
    """Compute late event count and maximum lateness against the watermark of earlier deliveries."""
    next_watermark_sql = f"newest_event - INTERVAL {feed.ALLOWED_LATENESS}"
    watermark_state = previous.selectExpr(
        f"struct(if(batch_no = {batch_no}, watermark, {next_watermark_sql}) AS watermark, newest_event)"
    )
    late_minutes_sql = (
        "(unix_micros(marks.watermark) - unix_micros(event_time)) DIV 6e7BD"
    )
    event_metrics = events.withColumn("marks", watermark_state.scalar()).selectExpr(
        "batch_no",
        "1L",
        "bigint(event_time IS NULL)",
        "marks.watermark",
        "if(event_time <= marks.watermark, 1L, 0L)",
        f"if(event_time <= marks.watermark, {late_minutes_sql}, NULL)",
        "greatest(event_time, marks.newest_event)",
    )
    sum_columns = ("events", "untimed_events", "late_events")
    agg_exprs = [
        f"{'sum' if name in sum_columns else 'max'}({name}) AS {name}"
        for name in previous.columns
    ]
    return (
        previous.filter(f"batch_no = {batch_no}")
        .union(event_metrics)
        .selectExpr(*agg_exprs)
    )


def set_aside(quarantined: DataFrame, events: DataFrame, batch_no: int) -> DataFrame:
    """Quarantine the raw text of this delivery's malformed events; other views still count them."""
    malformed = events.select(*quarantined.columns).dropna(
        subset=feed.MALFORMED_TEXT_COLUMN
    )
    return quarantined.filter(f"batch_no = {batch_no}").union(malformed)


_VIEW_UPDATERS = {
    "counters": add_to_counters,
    "totals": add_to_totals,
    "recent": most_recent,
    "lateness": measure_lateness,
    "quarantine": set_aside,
}


class LiveMonitor:
    """Maintains one snapshot table per view. The alerts view requires the counters view."""

    def __init__(
        self, spark: SparkSession, store_dir: str, views: Sequence[str] = VIEWS
    ):
        if "alerts" in views and "counters" not in views:
            raise ValueError("the alerts view needs the counters view")
        self.spark = spark
        self.tables = {
            view: SnapshotTable(
                spark,
                files.child(store_dir, view),
                _VIEW_SCHEMAS[view],
                view in _HISTORY_VIEWS,
            )
            for view in views
        }

    def start(
        self, events: DataFrame, checkpoint: str, available_now: bool = False
    ) -> StreamingQuery:
        """Start the streaming query; with `available_now`, process the backlog and then stop."""
        writer = events.writeStream.foreachBatch(self.apply)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return feed.start(self.spark, writer, checkpoint)

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to every view idempotently.

        Backlogged deliveries arrive in a single micro-batch and are applied sequentially, in order.
        Events with a missing or malformed delivery number are assigned to the latest delivery.
        """
        events.persist()
        try:
            deliveries = {
                row.batch_no for row in events.select("batch_no").distinct().collect()
            }
            last_committed = next(iter(self.tables.values())).delivery()
            latest_delivery = max(deliveries - {None}, default=last_committed or 0)
            filled_events = events.fillna({"batch_no": latest_delivery})
            for batch_no in sorted(
                {latest_delivery if number is None else number for number in deliveries}
            ):
                self._update_views(
                    filled_events.filter(f"batch_no = {batch_no}"), batch_id, batch_no
                )
        finally:
            events.unpersist()

    def _update_views(self, events: DataFrame, batch_id: int, batch_no: int) -> None:
        def update_view(view: str) -> None:
            self.tables[view].update(
                batch_id,
                lambda snapshot: _VIEW_UPDATERS[view](snapshot, events, batch_no),
                batch_no,
            )

        run_in_parallel(
            self.spark,
            [
                partial(update_view, view)
                for view in _VIEW_UPDATERS
                if view in self.tables
            ],
        )
        if "alerts" in self.tables:
            alerts = compute_alerts(self.tables["counters"].latest(), batch_no)
            self.tables["alerts"].update(batch_id, lambda _: alerts, batch_no)
