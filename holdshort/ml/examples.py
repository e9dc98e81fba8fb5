"""Labelled flight examples for model training, and their train/test splits."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from holdshort.analytics.measures import LABELLED
from holdshort.curation.columns import standardise
from holdshort.curation.flights import deduplicate
from holdshort.errors import require
from holdshort.functions.expressions import aliased_columns
from holdshort.ml.features import (
    CATEGORICAL_FEATURES,
    LABEL_COLUMN,
    ROTATION_FILL_VALUES,
    SCHEDULE_FEATURES,
)
from holdshort.operators.sampling import draw
from holdshort.rotation.legs import Rotations
from holdshort.schema import FLIGHT_KEY
from holdshort.session import run_in_parallel
from holdshort.sources.scratch import materialize
from holdshort.sources.tables import read_table, write_table
from holdshort.weather.joins import with_weather
from holdshort.weather.reports import WEATHER_COLUMNS, read_hourly_weather

log = logging.getLogger(__name__)

RANDOM_SEED = 42
TRAIN_FRACTION = 0.8
LAST_TRAINING_MONTH = 9

TRAIN_FILTER = "split = 'train'"
TEST_FILTER = "split = 'test'"


def read_examples(
    spark: SparkSession, data_dir: str, weather: bool = False, rotation: bool = False
) -> DataFrame:
    """Materialize one row per labelled flight, with the label as its only outcome column.

    `data_dir` contains either the source tables or the curated or enriched `flights` table.
    """
    return materialize(_build_examples(spark, data_dir, weather, rotation), "examples")


def write_split_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist the examples with weather and their `random_split`, so the split is computed once.

    If `output_dir` is given, they are written there as the `examples` table.
    """
    split_df = random_split(
        _build_examples(spark, data_dir, weather=True, rotation=False)
    )
    return (
        write_table(split_df, output_dir, "examples")
        if output_dir
        else materialize(split_df, "examples")
    )


def _build_examples(
    spark: SparkSession, data_dir: str, weather: bool, rotation: bool
) -> DataFrame:
    flights = read_table(spark, data_dir, "flights")
    schedule_columns = [
        *FLIGHT_KEY,
        "flight_date",
        "destination",
        *CATEGORICAL_FEATURES,
        *SCHEDULE_FEATURES,
    ]
    columns = [*dict.fromkeys(schedule_columns), LABEL_COLUMN]
    if not weather:
        return _select_labelled_flights(flights, columns, rotation)
    if set(WEATHER_COLUMNS) <= set(flights.columns):
        return _select_labelled_flights(flights, [*columns, *WEATHER_COLUMNS], rotation)
    loaders = [
        lambda: _select_labelled_flights(flights, columns, rotation),
        lambda: materialize(read_hourly_weather(spark, data_dir), "hourly-weather"),
    ]
    return with_weather(*run_in_parallel(spark, loaders))


def _select_labelled_flights(
    flights: DataFrame, columns: list[str], rotation: bool
) -> DataFrame:
    is_raw = LABEL_COLUMN not in flights.columns
    if rotation:
        rotations = Rotations.of_raw(flights) if is_raw else Rotations.of(flights)
        flights = rotations.with_inbound(columns)
        columns = [*columns, *ROTATION_FILL_VALUES]
    elif is_raw:
        flights = standardise(deduplicate(flights))
    return flights.filter(LABELLED).selectExpr(*columns)


def random_split(
    examples: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = RANDOM_SEED,
    salt: str = "split",
) -> DataFrame:
    """Add a train/test `split` column by sampling deterministically on the flight key.

    The sampling probability is the same for both classes, which preserves the class balance. A
    flight's assignment never depends on other rows, row order or its own label.
    """
    is_train = draw(FLIGHT_KEY, seed, salt) < train_fraction
    return examples.withColumn("split", when(is_train, "train").otherwise("test"))


def temporal_split(
    examples: DataFrame, last_train_month: int = LAST_TRAINING_MONTH
) -> DataFrame:
    """Add a `split` column: train on months through `last_train_month`, test on later ones."""
    return examples.withColumn(
        "split", expr(f"if(month <= {last_train_month}, 'train', 'test')")
    )


def validate_split(
    examples: DataFrame, mean_columns: Sequence[str] = ()
) -> dict[str, dict[str, float]]:
    """Return each split's row count, delay rate and means. Raise if a row is in neither split."""
    aggregations = aliased_columns(rows="count(*)", late_share=f"avg({LABEL_COLUMN})")
    aggregations += aliased_columns(
        **{name: f"avg(double({name}))" for name in mean_columns}
    )
    report = {
        row.split: row.asDict()
        for row in examples.groupBy("split").agg(*aggregations).collect()
    }
    all_assigned = report.keys() <= {"train", "test"}
    require(all_assigned, "training and test rows do not add up to all labelled rows")
    for split, stats in report.items():
        log.info(
            "%s: %d rows, %.2f%% late", split, stats["rows"], 100 * stats["late_share"]
        )
    return report
