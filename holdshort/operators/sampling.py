"""Deterministic hash-based sampling, reproducible across runs, clusters and retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_HASH_BUCKETS = 2**40
_COPIES_PER_CHUNK = 4096


def draw(columns: Sequence[str], seed: int, salt: str) -> Column:
    """Hash the column values to a deterministic pseudorandom number in [0, 1).

    Different `salt` values produce independent results.
    """
    hash_expr = f"xxhash64({', '.join(columns)}, '{salt}', {seed})"
    return expr(f"pmod({hash_expr}, {_HASH_BUCKETS}) / {_HASH_BUCKETS}")


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row with probability `fraction`, regardless of storage, order or partitioning.

    Each row is hashed on its values and its index among identical rows, so duplicates are sampled
    independently. Duplicates are counted before the shuffle, and heavily duplicated rows are
    exploded again in chunks across tasks to avoid skew.
    """
    chunk_starts = f"explode(sequence(0, _copies - 1, {_COPIES_PER_CHUNK})) AS _first"
    copy_indices = f"explode(sequence(_first, least(_first + {_COPIES_PER_CHUNK}, _copies) - 1)) AS _copy"
    row_counts = df.groupBy(*df.columns).agg(expr("count(*) AS _copies"))
    chunks = row_counts.selectExpr("*", chunk_starts)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rebalanced = chunks.filter("_first = 0").union(
        chunks.filter("_first > 0").repartition(num_partitions, "_first")
    )
    is_sampled = draw([*df.columns, "_copy"], seed, "sample") < fraction
    return (
        rebalanced.selectExpr("*", copy_indices).filter(is_sampled).select(*df.columns)
    )
