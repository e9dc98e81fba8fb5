"""Helpers for reshaping and comparing DataFrames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, isnotnull, lit, struct

from holdshort.functions.expressions import sql_string_literal


def aggregate_rows(
    df: DataFrame, label_column: str, metrics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compute a small table of SQL aggregates in one pass.

    `metrics` maps each value of `label_column` to that row's `{column: aggregate}`. Every row is
    returned, even when the input is empty.
    """
    row_structs = [
        f"struct({sql_string_literal(label)} AS {label_column}, "
        + ", ".join(
            f"{aggregate} AS {column}" for column, aggregate in aggregates.items()
        )
        + ")"
        for label, aggregates in metrics.items()
    ]
    return df.agg(expr(f"array({', '.join(row_structs)}) AS cells")).selectExpr(
        "inline(cells)"
    )


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With `withColumns`, predicate pushdown would copy their expressions into downstream filters.
    """
    record = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(record)))


def flag_lookup_matches(
    df: DataFrame, column: str, lookup: DataFrame, lookup_key: str, flag_column: str
) -> DataFrame:
    """Add `flag_column`, true where `column` matches `lookup_key`. Lookup keys must be unique."""
    lookup_keys_df = lookup.selectExpr(f"{lookup_key} AS _listed")
    return (
        df.join(lookup_keys_df, expr(f"{column} = _listed"), "left")
        .withColumn(flag_column, isnotnull("_listed"))
        .drop("_listed")
    )


def compare_row_counts(first: DataFrame, second: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in the two inputs, as `firsts` and `seconds`."""
    return (
        first.withColumn("_first", lit(True))
        .unionByName(second.withColumn("_first", lit(False)))
        .groupBy(*first.columns)
        .agg(
            expr("count_if(_first) AS firsts"), expr("count_if(NOT _first) AS seconds")
        )
    )


def diff_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return rows whose counts differ; `surplus` is the count in `first` minus that in `second`."""
    mismatches = compare_row_counts(first, second).filter("firsts != seconds")
    return mismatches.select(*first.columns, expr("firsts - seconds AS surplus"))
