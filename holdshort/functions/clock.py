"""Column functions for dates, HHMM times and derived calendar dimensions.

Invalid input returns null instead of raising, and no function depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from holdshort.functions.bands import band

TIME_OF_DAY_EDGES = (6, 12, 18)
TIMES_OF_DAY = ("night", "morning", "afternoon", "evening")


def is_clock_time(hhmm: str) -> Column:
    """Check whether an HHMM integer is a valid time of day; 2400 is accepted as midnight."""
    return expr(_valid_hhmm_sql(hhmm))


def minute_of_day(hhmm: str) -> Column:
    """Convert an HHMM time to minutes since midnight (0 to 1439)."""
    return expr(
        f"if({_valid_hhmm_sql(hhmm)}, int({hhmm} DIV 100 % 24 * 60 + {hhmm} % 100), NULL)"
    )


def hour_of_day(hhmm: str) -> Column:
    """Extract the hour (0 to 23) from an HHMM time."""
    return expr(f"if({_valid_hhmm_sql(hhmm)}, int({hhmm} DIV 100 % 24), NULL)")


def is_real_date(year: str, month: str, day: str) -> Column:
    """Check whether year, month and day form a valid date in the years 1 to 9999."""
    is_leap_year = f"{year} % 4 = 0 AND ({year} % 100 != 0 OR {year} % 400 = 0)"
    days_in_month = f"if({month} = 2, if({is_leap_year}, 29, 28), if({month} IN (4, 6, 9, 11), 30, 31))"
    return expr(
        f"{year} > 0 AND {year} <= 9999 AND {month} > 0 AND {month} <= 12"
        f" AND {day} > 0 AND {day} <= {days_in_month}"
    )


def calendar_date(year: str, month: str, day: str) -> Column:
    """Build a date from year, month and day, returning null if it is invalid."""
    return when(
        is_real_date(year, month, day), expr(f"make_date({year}, {month}, {day})")
    )


def time_of_day(hour: str) -> Column:
    """Bucket an hour into night, morning, afternoon or evening."""
    return band(hour, TIME_OF_DAY_EDGES, TIMES_OF_DAY)


def season(month: str) -> Column:
    """Return the Northern Hemisphere meteorological season for a month."""
    return expr(
        f"""CASE WHEN {month} IN (12, 1, 2) THEN 'winter' WHEN {month} IN (3, 4, 5) THEN 'spring'
                 WHEN {month} IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END"""
    )


def is_weekend(day_of_week: str) -> Column:
    """Check whether the day is Saturday or Sunday, with Monday as day 1."""
    return expr(f"{day_of_week} IN (6, 7)")


def utc_timestamp(text: str) -> Column:
    """The instant written exactly like 2015-03-09T14:52:00, read as UTC."""
    pattern = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"
    return expr(
        f"if({text} RLIKE r'{pattern}', try_cast({text} || 'Z' AS timestamp), NULL)"
    )


def utc_date(timestamp: str) -> Column:
    """Extract the UTC date from a timestamp."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_hour(timestamp: str) -> Column:
    """Extract the UTC hour (0 to 23) from a timestamp."""
    return expr(f"int(pmod(unix_seconds({timestamp}), 86400) DIV 3600)")


def local_hour_in_utc(date: str, hour: str, timezone: str) -> Column:
    """Convert a local date and hour to a timestamp truncated to the UTC hour.

    `timezone` must be null or a valid time zone name. An ambiguous hour resolves to its first
    occurrence. An hour skipped by daylight saving time uses the offset before the transition.
    """
    hour_start = f"make_timestamp(year({date}), month({date}), day({date}), {hour}, 0, 0, {timezone})"
    return expr(f"timestamp_seconds(floor(unix_seconds({hour_start}) / 3600) * 3600)")


def _valid_hhmm_sql(hhmm: str) -> str:
    return f"({hhmm} >= 0 AND {hhmm} <= 2400 AND {hhmm} % 100 < 60)"
