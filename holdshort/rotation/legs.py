"""Build rotations by sequencing flights per aircraft and day."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdshort.curation.columns import standardise
from holdshort.curation.flights import deduplicate
from holdshort.operators.sequences import SKEW_THRESHOLD_ROWS, Sequences
from holdshort.schema import FLIGHT_KEY
from holdshort.session import run_in_parallel

ROTATION_SEQUENCES = Sequences(
    keys=("aircraft", "year", "month", "day"),
    order=(
        "sched_dep_min",
        "airline_code",
        "flight_number",
        "origin",
        "scheduled_departure",
    ),
)
INBOUND_COLUMNS = (
    "leg_number",
    "prev_origin",
    "prev_arr_delay",
    "prev_status",
    "scheduled_turnaround",
    "has_inbound",
)

# Flight columns required by the rotation reports.
_LEG_COLUMNS = (
    *FLIGHT_KEY,
    "tail_number",
    "destination",
    "distance",
    "sched_dep_min",
    "sched_arr_min",
    "status",
    "dep_delay",
    "arr_delay",
    "is_delayed",
)
_LAG_COLUMNS = {
    "prev_origin": "origin",
    "prev_arr_delay": "arr_delay",
    "prev_status": "status",
    "prev_sched_arr_min": "sched_arr_min",
}


@dataclass(frozen=True)
class Rotations:
    """Deduplicated flights, sequenced per aircraft and day.

    Flights without a tail number or a valid departure time are not assigned to a rotation.
    """

    flights: DataFrame
    sequences: Sequences

    @classmethod
    def of(
        cls, flights: DataFrame, crowded_rows: int = SKEW_THRESHOLD_ROWS
    ) -> "Rotations":
        """Build rotations from standardised, deduplicated flights, such as the curated table."""
        legs = _with_aircraft(flights)
        return cls(legs, ROTATION_SEQUENCES.sized_on(legs, crowded_rows))

    @classmethod
    def of_raw(
        cls, raw_df: DataFrame, crowded_rows: int = SKEW_THRESHOLD_ROWS
    ) -> "Rotations":
        """Build rotations from raw rows, measuring skew before deduplication to save a shuffle."""
        jobs = [
            lambda: _with_aircraft(standardise(deduplicate(raw_df))),
            lambda: ROTATION_SEQUENCES.sized_on(
                _with_aircraft(standardise(raw_df)), crowded_rows
            ),
        ]
        return cls(*run_in_parallel(raw_df.sparkSession, jobs))

    def with_inbound(self, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Return every flight with its leg number and features of the previous (inbound) leg.

        The turnaround is a difference of clock times, so it is negative where the schedule
        overlaps or the inbound leg lands after midnight. Input columns other than the flight's
        key, schedule and outcome are dropped unless listed in `extra_columns`.
        """
        return (
            self.sequences.walk(
                self._legs(extra_columns), "leg_number", previous=_LAG_COLUMNS
            )
            .withColumns(
                {
                    "scheduled_turnaround": expr("sched_dep_min - prev_sched_arr_min"),
                    "has_inbound": expr("int(prev_arr_delay IS NOT NULL)"),
                }
            )
            .drop("aircraft", "prev_sched_arr_min")
        )

    def delay_chains(self, min_legs: int = 2) -> DataFrame:
        """Return each chain of consecutive delayed legs with its first leg and knock-on delay."""
        is_chain_break = expr("if(is_delayed = 1, 0, 1)")
        legs = (
            self._legs()
            .filter("aircraft IS NOT NULL")
            .withColumn("ends_run", is_chain_break)
        )
        # Gaps and islands: delayed legs in one chain share a running count of non-delayed legs.
        return (
            self.sequences.walk(legs, "leg_number", totals={"breaks": "ends_run"})
            .filter("is_delayed = 1")
            .groupBy(*self.sequences.keys, "breaks")
            .agg(
                expr(
                    "min(struct(leg_number, origin, airline_code, arr_delay)) AS root"
                ),
                expr("max_by(destination, leg_number) AS last_destination"),
                expr("int(count(*)) AS legs"),
                expr("sum(arr_delay) AS minutes"),
            )
            .filter(f"legs >= {min_legs}")
            .selectExpr(
                "aircraft AS tail_number",
                "year",
                "month",
                "day",
                "root.leg_number AS first_leg",
                "root.origin AS root_origin",
                "root.airline_code AS root_airline",
                "root.arr_delay AS root_delay",
                "legs",
                "minutes - root.arr_delay AS knock_on_minutes",
                "last_destination",
            )
        )

    def _legs(self, extra_columns: Sequence[str] = ()) -> DataFrame:
        return self.flights.selectExpr(
            "aircraft", *dict.fromkeys([*_LEG_COLUMNS, *extra_columns])
        )


def _with_aircraft(flights: DataFrame) -> DataFrame:
    return flights.withColumn(
        "aircraft", expr("if(sched_dep_min IS NULL, NULL, tail_number)")
    )
