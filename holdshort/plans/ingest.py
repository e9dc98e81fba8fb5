"""Ingest source CSV files into raw Parquet without dropping or altering any data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegralType, LongType, StringType

from holdshort.functions.expressions import aliased_columns, sql_string_literal
from holdshort.schema import PERIOD_COLUMNS
from holdshort.session import MAX_FILE_WRITERS_SETTING, run_in_parallel, session_setting
from holdshort.sources import csv_files, files
from holdshort.sources.tables import write_table

SOURCE_TABLES = ("flights", "airlines", "airports")

# Type overrides for schema inference: codes must stay strings even if they are all digits.
_COLUMN_TYPES = {
    **dict.fromkeys(("iata_code", "airport", "city", "state", "country"), StringType()),
    **dict.fromkeys(("airline", "tail_number", "cancellation_reason"), StringType()),
    **dict.fromkeys(("origin_airport", "destination_airport"), StringType()),
    **dict.fromkeys(("latitude", "longitude"), DoubleType()),
    "flight_number": LongType(),
}


def ingest(spark: SparkSession, source_dir: str, raw_dir: str) -> dict[str, DataFrame]:
    """Load `flights.csv`, `airlines.csv` and `airports.csv`, each a file or a directory of files.

    The first run infers the flights schema and saves it to `flights_schema.json`. Later runs
    skip inference and fail if the source no longer matches the saved schema.
    """
    load_tasks = [
        partial(_ingest_table, spark, source_dir, raw_dir, name)
        for name in SOURCE_TABLES
    ]
    with session_setting(spark, *MAX_FILE_WRITERS_SETTING):
        return dict(zip(SOURCE_TABLES, run_in_parallel(spark, load_tasks), strict=True))


def _ingest_table(
    spark: SparkSession, source_dir: str, raw_dir: str, name: str
) -> DataFrame:
    source = csv_files.CsvSource.at(spark, files.child(source_dir, f"{name}.csv"))
    schema_path = files.child(raw_dir, f"{name}_schema.json")
    if not files.exists(spark, schema_path):
        csv_files.freeze_schema(spark, source.infer_schema(_COLUMN_TYPES), schema_path)
    df = source.read(csv_files.frozen_schema(spark, schema_path))
    return write_table(
        df, raw_dir, name, partition_by=PERIOD_COLUMNS if name == "flights" else ()
    )


def compute_control_totals(name: str, df: DataFrame) -> DataFrame:
    """Compute control totals by month (0 for lookups) to reconcile a load with its source."""
    string_columns = [
        field.name for field in df.schema if field.dataType == StringType()
    ]
    integer_columns = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    normalized_exprs = [
        f"nullif({column}, '')" if column in string_columns else column
        for column in df.columns
    ]
    terms_by_total = {
        "null_cells": [f"count_if({expr} IS NULL)" for expr in normalized_exprs],
        "text_chars": [f"sum(length({column}))" for column in string_columns],
        "int_sum": [
            f"sum({column})" for column in integer_columns if column != "flight_number"
        ],
    }
    total_exprs = {
        total: " + ".join(["0L", *(f"ifnull({term}, 0)" for term in terms)])
        for total, terms in terms_by_total.items()
    }
    group_keys = ["month"] if "month" in df.columns else []
    labels = aliased_columns(
        source=sql_string_literal(name), month="month" if group_keys else "0"
    )
    totals = df.groupBy(*group_keys).agg(
        *aliased_columns(row_count="count(*)", **total_exprs)
    )
    return totals.select(*labels, "row_count", *total_exprs)
