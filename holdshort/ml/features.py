"""Feature definitions and target leakage checks for the delay models."""

from collections.abc import Iterable, Mapping

from holdshort.curation.columns import CAUSE_COLUMNS
from holdshort.errors import require
from holdshort.schema import DELAY_CAUSES
from holdshort.weather.reports import WEATHER_COLUMNS

LABEL_COLUMN = "is_delayed"

CATEGORICAL_FEATURES = ("airline_code", "time_of_day", "season")
SCHEDULE_FEATURES = (
    "month",
    "day_of_week",
    "sched_dep_hour",
    "is_weekend",
    "distance",
    "sched_duration",
)
RATE_FEATURES = (
    "origin_delay_rate",
    "dest_delay_rate",
    "airline_delay_rate",
    "route_delay_rate",
)
INTERACTION_RATE_FEATURES = ("origin_hour_delay_rate", "airline_origin_delay_rate")

# Defaults for flights with no known inbound leg: no inbound delay, ample turnaround time and the
# first leg of the day.
ROTATION_FILL_VALUES = {
    "prev_arr_delay": 0,
    "scheduled_turnaround": 120,
    "leg_number": 1,
    "has_inbound": 0,
}

BASE_FEATURES = (*CATEGORICAL_FEATURES, *SCHEDULE_FEATURES, *RATE_FEATURES)
BASE_AND_WEATHER_FEATURES = (*BASE_FEATURES, *WEATHER_COLUMNS)
PLANNING_FEATURES = (*BASE_AND_WEATHER_FEATURES, *INTERACTION_RATE_FEATURES)
DAY_OF_FEATURES = (*PLANNING_FEATURES, *ROTATION_FILL_VALUES)

FEATURE_GROUPS = {
    "schedule": (*CATEGORICAL_FEATURES, *SCHEDULE_FEATURES),
    "history": (*RATE_FEATURES, *INTERACTION_RATE_FEATURES),
    "weather": WEATHER_COLUMNS,
    "rotation": tuple(ROTATION_FILL_VALUES),
}

# Factors used to explain a flight's delay risk. Unlisted features fall under "timing".
FEATURES_BY_FACTOR = {
    "airline": ("airline_code", "airline_delay_rate", "airline_origin_delay_rate"),
    "origin": ("origin_delay_rate", "origin_hour_delay_rate"),
    "route": ("dest_delay_rate", "route_delay_rate", "distance", "sched_duration"),
    "weather": WEATHER_COLUMNS,
    "timing": (),
}

# Source and curated columns that are known only after departure or cancellation.
POST_DEPARTURE_COLUMNS = frozenset(
    {
        "departure_time",
        "wheels_off",
        "wheels_on",
        "arrival_time",
        "actual_dep_min",
        "actual_arr_min",
        "taxi_out",
        "air_time",
        "taxi_in",
        "elapsed_time",
        "actual_duration",
        "departure_delay",
        "dep_delay",
        "arrival_delay",
        "arr_delay",
        "is_delayed",
        "is_delayed_dep",
        "delay_category",
        "cancelled",
        "diverted",
        "status",
        "cancellation_reason",
        "cancelled_after_pushback",
        *DELAY_CAUSES.values(),
        *CAUSE_COLUMNS,
    }
)


def get_feature_factor(feature: str) -> str:
    """Return the feature's factor from `FEATURES_BY_FACTOR`, defaulting to "timing"."""
    return next(
        (factor for factor, names in FEATURES_BY_FACTOR.items() if feature in names),
        "timing",
    )


def sum_importances_by_group(importances: Mapping[str, float]) -> dict[str, float]:
    """Return the total feature importance of each feature group."""
    return {
        group: sum(importances.get(name, 0.0) for name in names)
        for group, names in FEATURE_GROUPS.items()
    }


def check_no_target_leakage(features: Iterable[str]) -> None:
    """Raise if any feature is a post-departure column that would leak the flight's outcome."""
    leaking = sorted({name.lower() for name in features} & POST_DEPARTURE_COLUMNS)
    require(
        not leaking,
        f"known only after departure, so not a feature: {', '.join(leaking)}",
    )
