"""Queries for model inputs, individual models and evaluation over a directory of source tables."""

import logging

from pyspark.ml.classification import Classifier
from pyspark.sql import DataFrame, SparkSession

from holdshort.analytics.airports import compute_operating_metrics
from holdshort.curation.columns import read_flights
from holdshort.ml import drift, evaluation, features
from holdshort.ml.examples import (
    TRAIN_FILTER,
    validate_split,
    random_split,
    read_examples,
    temporal_split,
)
from holdshort.schema import SOURCE_KEY_ALIASES, get_source_column_name
from holdshort.sources.scratch import new_scratch_path
from holdshort.sources.tables import read_table, create_small_dataframe
from holdshort.weather.reports import WEATHER_COLUMNS

log = logging.getLogger(__name__)

FLIGHT_SPLIT_COLUMNS = (*SOURCE_KEY_ALIASES, features.LABEL_COLUMN, "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled flights 80/20, preserving the class balance."""
    examples = random_split(read_examples(spark, data_dir))
    validate_split(examples)
    return examples.selectExpr(*FLIGHT_SPLIT_COLUMNS)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model in `model_scores` at 13 decision thresholds."""
    return evaluation.threshold_sweep(
        read_table(spark, data_dir, "model_scores"), "model_step"
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact ROC-AUC for each model in `model_scores` and its gain over the previous one."""
    return evaluation.leaderboard(
        read_table(spark, data_dir, "model_scores"), "model_step"
    )
