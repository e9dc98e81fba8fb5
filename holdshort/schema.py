"""Column names, keys and codes shared by the flight tables."""

# The source has no flight id, so these columns form the composite key.
SOURCE_KEY = (
    "year",
    "month",
    "day",
    "airline",
    "flight_number",
    "origin_airport",
    "scheduled_departure",
)

# Maps source column names to their curated names.
COLUMN_RENAMES = {
    "airline": "airline_code",
    "origin_airport": "origin",
    "destination_airport": "destination",
    "scheduled_time": "sched_duration",
    "elapsed_time": "actual_duration",
    "departure_delay": "dep_delay",
    "arrival_delay": "arr_delay",
}

FLIGHT_KEY = tuple(COLUMN_RENAMES.get(column, column) for column in SOURCE_KEY)

# Select expressions that alias the curated key columns back to their source names.
SOURCE_KEY_ALIASES = tuple(
    f"{COLUMN_RENAMES.get(column, column)} AS {column}" for column in SOURCE_KEY
)

# Stored flights are partitioned by these columns, so each month can be overwritten independently.
PERIOD_COLUMNS = ("month", "year")

# A flight counts as delayed when it is at least this many minutes late.
DELAY_THRESHOLD_MINUTES = 15

# Arrival delay buckets; each edge, in minutes, is the inclusive lower bound of the next bucket.
DELAY_BUCKET_EDGES = (0, 15, 30, 60, 120)
DELAY_BUCKETS = ("early", "on_time", "15-30 min", "30-60 min", "1-2 hours", "2+ hours")

# Cancellation reason codes reported by carriers.
CANCELLATION_REASONS = {
    "A": "Carrier",
    "B": "Weather",
    "C": "National Air System",
    "D": "Security",
}

# Maps each delay cause to the source column that holds its delay minutes.
DELAY_CAUSES = {
    "carrier": "airline_delay",
    "weather": "weather_delay",
    "nas": "air_system_delay",
    "security": "security_delay",
    "late_aircraft": "late_aircraft_delay",
}


def get_source_column_name(column: str) -> str:
    """Return the source name of a curated column."""
    return next((old for old, new in COLUMN_RENAMES.items() if new == column), column)
