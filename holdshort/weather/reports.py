"""Parse station reports into measurements and weather flags, and aggregate them by hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, when

from holdshort.functions import clock
from holdshort.functions.expressions import aliased_columns
from holdshort.functions.text import has_code_ending, has_word, parse_numeric_field
from holdshort.operators.reshape import with_columns_once
from holdshort.operators.sampling import draw
from holdshort.sources import drifting_csv, files
from holdshort.sources.tables import has_table, read_table, read_tables
from holdshort.weather.stations import match_stations

ROUTINE_REPORT_FILTER = "report_type = 'FM-15'"
VALID_REPORT_FILTER = "plausible AND obs_ts IS NOT NULL"

# Maps raw station file headers to `observations` column names.
FILE_COLUMNS = {
    "STATION": "station",
    "DATE": "observed_at",
    "REPORT_TYPE": "report_type",
    "WND": "wnd",
    "CIG": "cig",
    "VIS": "vis",
    "TMP": "tmp",
    "DEW": "dew",
    "SLP": "slp",
    "AA1": "aa1",
    "REM": "rem",
}

# Maps each measurement to (source column, field position, missing-value sentinel, divisor).
PACKED_FIELDS = {
    "wind_dir": ("wnd", 1, 999, 1),
    "temp_c": ("tmp", 1, 9999, 10),
    "dewpoint_c": ("dew", 1, 9999, 10),
    "wind_speed": ("wnd", 4, 9999, 10),
    "visibility_m": ("vis", 1, 999999, 1),
    "ceiling_m": ("cig", 1, 99999, 1),
    "precip_mm": ("aa1", 2, 9999, 10),
}

# Matches physically implausible readings.
_OUT_OF_RANGE_FILTER = "temp_c > 100 OR temp_c < -90 OR wind_speed > 120 OR visibility_m > 200000 OR precip_mm > 500"

# The METAR codes of each phenomenon. Qualified forms such as SHRA, BLSN and VCTS set no flag.
PHENOMENA = {
    "wx_thunderstorm": (has_word, "TS", "TSRA", "TSSN", "TSGR"),
    "wx_snow": (has_code_ending, "SN"),
    "wx_rain": (has_code_ending, "RA"),
    "wx_fog": (has_word, "FG", "BR"),
    "wx_freezing": (has_word, "FZRA", "FZDZ", "FZFG"),
    "wx_haze_smoke": (has_word, "HZ", "FU"),
}

# Hourly aggregates: averages, the worst case where extremes cause delays, and any reported
# phenomenon. Averages use whole tenths so the result does not depend on summation order.
_HOURLY_AGGREGATES = {
    **{
        name: f"avg(rint({name} * 10)) / 10"
        for name in ("temp_c", "dewpoint_c", "wind_speed")
    },
    "visibility_m": "min(visibility_m)",
    "ceiling_m": "min(ceiling_m)",
    "precip_mm": "max(precip_mm)",
    **{flag: f"max({flag})" for flag in PHENOMENA},
}
WEATHER_COLUMNS = tuple(_HOURLY_AGGREGATES)


def read_observations(spark: SparkSession, weather_dir: str) -> DataFrame:
    """Read the `observations` table, falling back to the CSV files in `station_files`."""
    if has_table(spark, weather_dir, "observations"):
        return read_table(spark, weather_dir, "observations")
    lines = drifting_csv.read_lines(spark, files.child(weather_dir, "station_files"))
    return drifting_csv.parse_lines_by_header(lines, FILE_COLUMNS).drop("file_name")


def read_station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport-to-station mapping from the tables in `data_dir`."""
    return match_stations(*read_tables(spark, data_dir, "airports", "stations"))


def read_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly weather for the airports in `data_dir`."""
    return hourly_weather(
        read_observations(spark, data_dir), read_station_map(spark, data_dir)
    )


def filter_routine_reports(observations: DataFrame) -> DataFrame:
    """Keep routine hourly reports; special and summary reports would overweight bad weather."""
    return observations.filter(ROUTINE_REPORT_FILTER)


def with_measurements(observations: DataFrame) -> DataFrame:
    """Add `obs_ts`, the parsed measurements and the `plausible` range-check flag."""
    column_exprs = {
        name: parse_numeric_field(column, position, sentinel) / divisor
        for name, (column, position, sentinel, divisor) in PACKED_FIELDS.items()
    }
    # Stations omit the precipitation field when there was no precipitation.
    column_exprs["precip_mm"] = when(isnull("aa1"), 0.0).otherwise(
        column_exprs["precip_mm"]
    )
    column_exprs["obs_ts"] = clock.utc_timestamp("observed_at")
    parsed = with_columns_once(observations, column_exprs)
    return parsed.withColumn("plausible", expr(f"({_OUT_OF_RANGE_FILTER}) IS NOT TRUE"))


def with_phenomena(observations: DataFrame, text: str = "rem") -> DataFrame:
    """Add a flag for each phenomenon by matching its METAR codes anywhere in the `text` column."""
    return observations.withColumns(
        {flag: matcher(text, *codes) for flag, (matcher, *codes) in PHENOMENA.items()}
    )


def get_rejected_reports(observations: DataFrame) -> DataFrame:
    """Return the raw routine reports rejected from the hourly weather, with a `reason` column."""
    reason_sql = "if(obs_ts IS NULL, 'untimed', 'implausible') AS reason"
    rejected = with_measurements(filter_routine_reports(observations)).filter(
        f"NOT ({VALID_REPORT_FILTER})"
    )
    return rejected.selectExpr(*observations.columns, reason_sql)


def hourly_weather(observations: DataFrame, station_map: DataFrame) -> DataFrame:
    """Aggregate reports into one weather row per airport and UTC hour.

    Reports are aggregated per station first so a station shared by several airports is parsed once.
    """
    airport_stations = station_map.selectExpr("airport_code", "station_id AS station")
    matched_reports = filter_routine_reports(observations).join(
        airport_stations, "station", "left_semi"
    )
    return (
        with_phenomena(with_measurements(matched_reports).filter(VALID_REPORT_FILTER))
        .groupBy(
            "station",
            clock.utc_date("obs_ts").alias("obs_date"),
            clock.utc_hour("obs_ts").alias("obs_hour"),
        )
        .agg(*aliased_columns(reports="count(*)", **_HOURLY_AGGREGATES))
        .join(airport_stations, "station")
        .selectExpr("airport_code", "obs_date", "obs_hour", "reports", *WEATHER_COLUMNS)
    )


def summarize_station_quality(observations: DataFrame) -> DataFrame:
    """Summarize report counts, missing or implausible values, and extreme readings per station."""
    count_conditions = {
        "routine_reports": "true",
        "untimed": "obs_ts IS NULL",
        "implausible": "NOT plausible",
        "missing_temp": "temp_c IS NULL",
        "missing_wind": "wind_speed IS NULL",
        "missing_visibility": "visibility_m IS NULL",
    }
    extremes = (("min", "temp_c"), ("max", "temp_c"), ("max", "wind_speed"))
    return (
        with_measurements(observations)
        .groupBy("station")
        .agg(
            expr("count(*) AS reports"),
            expr("count_if(contains(rem, 'METAR')) AS with_metar_text"),
            *[
                expr(f"count_if({ROUTINE_REPORT_FILTER} AND {condition}) AS {name}")
                for name, condition in count_conditions.items()
            ],
            *[
                expr(
                    f"{agg_func}({column}) FILTER (WHERE {ROUTINE_REPORT_FILTER} AND plausible) AS {agg_func}_{column}"
                )
                for agg_func, column in extremes
            ],
        )
    )


def sample_metar_texts(
    observations: DataFrame, sample_size: int = 500, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of the raw METAR texts that the flags are extracted from."""
    texts = (
        filter_routine_reports(observations)
        .filter("contains(rem, 'METAR')")
        .selectExpr("station AS station_id", "observed_at", "rem AS metar_text")
    )
    return texts.orderBy(draw(texts.columns, seed, "metar"), *texts.columns).limit(
        sample_size
    )
