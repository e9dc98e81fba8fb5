"""Helpers for comparing Spark results with expected rows from DuckDB or a test."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "**" / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with naive UTC timestamps regardless of the system time zone."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_strip_timezone, row)) for row in zip(*columns, strict=True)]


def format_column_types(df: DataFrame) -> str:
    """Return the column types in schema order as a space-separated string."""
    return " ".join(dtype for _, dtype in df.dtypes)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a 1e-9 float tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that `df` has the same column names, column order and rows as the SQL result."""
    result = connection.execute(sql)
    assert df.columns == [column[0] for column in result.description]
    assert_rows_equal(df, result.fetchall())


def held_out_auc(scored: pd.DataFrame, score_col: str) -> float:
    """Compute ROC-AUC on the test split by comparing all pairs of delayed and on-time flights."""
    test = scored[scored.split == "test"]
    delayed, on_time = (
        test[score_col][test.is_delayed == label].to_numpy() for label in (1, 0)
    )
    return ((delayed[:, None] > on_time) + (delayed[:, None] == on_time) / 2).mean()


def hour_baseline_auc(scored: pd.DataFrame) -> float:
    """Compute `held_out_auc` using the training delay rate per scheduled hour as the score."""
    hour = scored.scheduled_departure // 100 % 24
    is_train = scored.split == "train"
    delay_rates = scored.is_delayed[is_train].groupby(hour).mean()
    return held_out_auc(scored.assign(share=hour.map(delay_rates).fillna(0)), "share")


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _values_match(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, float | int):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second


def _sort_key(row: Sequence) -> tuple:
    """Build a null-safe sort key, rounding numbers so floating-point noise does not reorder rows."""

    def value_key(value: object) -> tuple:
        if isinstance(value, float | int):
            return (1, round(value, 6))
        return (0, 0) if value is None else (2, str(value))

    return tuple(map(value_key, row))
