"""Rotation feature and report queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from holdshort.rotation import propagation
from holdshort.rotation.legs import INBOUND_COLUMNS, Rotations
from holdshort.schema import SOURCE_KEY_ALIASES
from holdshort.sources.tables import read_table


def rotation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every flight with its turnaround and its inbound leg's delay, origin and status."""
    legs = _read_rotations(spark, data_dir).with_inbound()
    return legs.selectExpr(*SOURCE_KEY_ALIASES, "tail_number", *INBOUND_COLUMNS)


def rotation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise inbound leg coverage and the correlation between inbound and arrival delay."""
    return propagation.summary(_read_rotations(spark, data_dir).with_inbound())


def propagation_by_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate for each inbound delay bucket."""
    return propagation.by_inbound_delay(_read_rotations(spark, data_dir).with_inbound())


def propagation_by_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate for each scheduled turnaround bucket."""
    return propagation.by_turnaround(_read_rotations(spark, data_dir).with_inbound())


def propagation_by_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate by leg number within the daily rotation."""
    return propagation.by_leg(_read_rotations(spark, data_dir).with_inbound())


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per chain of consecutive delayed legs."""
    return _read_rotations(spark, data_dir).delay_chains()


def _read_rotations(spark: SparkSession, data_dir: str) -> Rotations:
    return Rotations.of_raw(read_table(spark, data_dir, "flights"))
