"""Join flights to the hourly weather at their origin airport."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
)

from holdshort.functions import clock
from holdshort.schema import FLIGHT_KEY, PERIOD_COLUMNS
from holdshort.sources.scratch import materialize
from holdshort.sources.tables import create_small_dataframe
from holdshort.weather.reports import WEATHER_COLUMNS

# IANA zone names that Java can resolve but omits from its list of available zone IDs.
_FIXED_OFFSET_ZONES = ("EST", "MST", "HST")

# Maximum airport-hour rows per broadcast: one month of data for about 375 airports.
MAX_BROADCAST_WEATHER_ROWS = 300_000


def with_weather(
    flights: DataFrame,
    hourly_weather: DataFrame,
    date_col: str = "flight_date",
    hour_col: str = "sched_dep_hour",
) -> DataFrame:
    """Left join weather on origin, date and hour; the columns are null where no report matches.

    By default the local scheduled time is matched to UTC report hours without time zone conversion.
    Use `with_local_weather` to correct for the offset.
    """
    weather = hourly_weather.selectExpr(
        "airport_code AS origin",
        f"obs_date AS {date_col}",
        "obs_hour AS _slot",
        *WEATHER_COLUMNS,
    )
    # Flights with a null date or hour never match. Salt them with negative hours to avoid hub skew.
    key_columns = [name for name in FLIGHT_KEY if name in flights.columns]
    salt = -1 - pmod(F.hash(*key_columns), 1 << 20)
    hour_key = when(isnotnull(date_col) & isnotnull(hour_col), col(hour_col)).otherwise(
        salt
    )
    joined = flights.withColumn("_slot", hour_key).join(
        weather, ["origin", date_col, "_slot"], "left"
    )
    return joined.selectExpr(*flights.columns, *WEATHER_COLUMNS)


def with_local_weather(
    flights: DataFrame, hourly_weather: DataFrame, airport_zones: DataFrame
) -> DataFrame:
    """Add `utc_hour`, the scheduled hour converted to UTC, and the origin's weather at that time.

    Both are null for flights whose origin has no known time zone.
    """
    valid_zones = airport_zones.join(
        _get_supported_time_zones(airport_zones.sparkSession), "time_zone", "left_semi"
    )
    departure_utc = clock.local_hour_in_utc(
        "flight_date", "sched_dep_hour", "time_zone"
    )
    flights_utc = (
        flights.join(
            valid_zones.selectExpr("iata_code AS origin", "time_zone"), "origin", "left"
        )
        .withColumn("utc_hour", departure_utc)
        .withColumns(
            {"_date": clock.utc_date("utc_hour"), "_hour": clock.utc_hour("utc_hour")}
        )
    )
    return with_weather(flights_utc, hourly_weather, "_date", "_hour").drop(
        "time_zone", "_date", "_hour"
    )


def build_monthly_batches(
    flights: DataFrame, hourly_weather: DataFrame
) -> dict[int | None, list[tuple[DataFrame, DataFrame]]]:
    """Split each month's flights into batches of years, paired with the weather they can join to.

    A month's weather is bounded by airports times hours, regardless of flight volume. It is
    broadcast to avoid shuffling the wide flight rows, unless a single month exceeds
    `MAX_BROADCAST_WEATHER_ROWS`.
    """
    # After time zone conversion, a flight may match weather from the previous or next day.
    candidate_months_sql = (
        "array_distinct(array(trunc(obs_date - 1, 'MM'), trunc(obs_date + 1, 'MM')))"
    )
    weather_by_period = hourly_weather.selectExpr(
        "*", f"explode({candidate_months_sql}) AS _first"
    ).selectExpr(
        *hourly_weather.columns, "month(_first) AS month", "year(_first) AS year"
    )
    weather = materialize(
        weather_by_period.hint("rebalance", *PERIOD_COLUMNS),
        "hourly-weather",
        PERIOD_COLUMNS,
    )
    weather_counts = weather.groupBy(*PERIOD_COLUMNS).count()
    periods = (
        flights.select(*PERIOD_COLUMNS)
        .distinct()
        .join(weather_counts, list(PERIOD_COLUMNS), "left")
    )

    batches_by_month = {}
    for month, year, row_count in periods.fillna(0, "count").collect():
        batches = batches_by_month.setdefault(month, [])
        if (
            not batches
            or sum(batches[-1].values()) + row_count > MAX_BROADCAST_WEATHER_ROWS
        ):
            batches.append({})
        batches[-1][year] = row_count

    def get_join_inputs(
        month: int | None, counts_by_year: dict[int | None, int]
    ) -> tuple[DataFrame, DataFrame]:
        year_filter = col("year").isin(*counts_by_year) | (
            isnull("year") & lit(None in counts_by_year)
        )
        batch_filter = col("month").eqNullSafe(month) & year_filter
        batch_weather = weather.filter(batch_filter)
        can_broadcast = sum(counts_by_year.values()) <= MAX_BROADCAST_WEATHER_ROWS
        return flights.filter(batch_filter), (
            broadcast(batch_weather) if can_broadcast else batch_weather
        )

    return {
        month: [get_join_inputs(month, batch) for batch in batches]
        for month, batches in batches_by_month.items()
    }


def _get_supported_time_zones(spark: SparkSession) -> DataFrame:
    """Return the IANA zone names that Spark can resolve; any other would fail the conversion."""
    zone_ids_expr = expr("java_method('java.time.ZoneId', 'getAvailableZoneIds')")
    zone_names = (
        spark.range(1, numPartitions=1)
        .select(zone_ids_expr)
        .first()[0]
        .strip("[]")
        .split(", ")
    )
    iana_names = [name for name in zone_names if not name.startswith("SystemV/")]
    return create_small_dataframe(
        spark,
        [(name,) for name in (*iana_names, *_FIXED_OFFSET_ZONES)],
        "time_zone string",
    )
