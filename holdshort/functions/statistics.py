"""Aggregates that need more care than the built-in ones take."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# 2**14 registers give a standard error of 0.8% in about 8 KB.
_SKETCH_BITS = 14


def correlation(first: str, second: str) -> Column:
    """Pearson's correlation over the rows with both values; null if either is constant there."""
    a = f"if({second} IS NULL, NULL, {first})"
    b = f"if({first} IS NULL, NULL, {second})"
    return expr(
        f"""if(min({a}) < max({a}) AND min({b}) < max({b}),
               try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b})), NULL)"""
    )


def distinct_sketch(*columns: str) -> Column:
    """A HyperLogLog sketch of the value combinations, skipping rows with a null among them."""
    known = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    value = f"if({known}, xxhash64({', '.join(columns)}), NULL)"
    return expr(f"hll_sketch_agg({value}, {_SKETCH_BITS})")


def distinct_estimate(sketch: str) -> Column:
    """The distinct count that a sketch estimates, whatever order its rows came in.

    A sketch that was never merged estimates from its history of updates. Uniting it with itself
    makes it use its registers, which depend on the set of values alone.
    """
    return expr(f"hll_sketch_estimate(hll_union({sketch}, {sketch}))")
