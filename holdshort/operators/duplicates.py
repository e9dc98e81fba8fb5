"""Duplicate key detection and deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    expr,
    isnotnull,
    lit,
    row_number,
    xxhash64,
)

from holdshort.operators.ordering import (
    dealt_by,
    needs_more_partitions_than_cores,
    get_partition_count,
)
from holdshort.sources.scratch import materialize

# Maximum number of duplicate key hashes to broadcast.
BROADCAST_HASHES = 2_000_000

# Sample size for hot key detection; a hot key is expected to appear at least twice in the sample.
_SAMPLED_ROWS = 100_000

# Keys with more rows than this are first deduplicated within salted buckets of about this size.
_PART_COPIES = 20_000


def first_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per key, ordered by the other columns from left to right, nulls last.

    Spark also applies the one-row limit map-side, so even a key with billions of duplicates
    shuffles only one row per task.
    """
    order = [asc_nulls_last(name) for name in df.columns if name not in key]
    # Spark's sort compares a prefix of the first column before full rows. Leading with a hash
    # makes that prefix selective.
    window = Window.partitionBy(xxhash64(*key), *key).orderBy(*order or [lit(0)])
    return (
        df.withColumn("_copy", row_number().over(window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count (`copies`) and distinct row count (`versions`).

    Only key hashes are shuffled to find candidates, and only candidate rows are compared in full.
    """
    return (
        filter_by_key_hash(df, key, find_duplicate_key_hashes(df, key))
        .groupBy(*df.columns)
        .agg(expr("count(*) AS _rows"))
        .groupBy(*key)
        .agg(expr("sum(_rows) AS copies"), expr("count(*) AS versions"))
        .filter("copies > 1")
    )


def find_duplicate_key_hashes(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Materialize each duplicated `key_hash` (`xxhash64` of the key) with its count, `key_rows`.

    Nearly all keys are unique, so the aggregation holds about one entry per input row in each task.
    Large tables are therefore repartitioned by hash first. Keys that repeat within a sample skip
    the full count, which stops hot keys from overloading one task. Their `key_rows` is an estimate,
    but the set of returned hashes never depends on the sample.
    """
    hashes = df.select(xxhash64(*key).alias("key_hash"))
    num_rows = df.count()
    if not needs_more_partitions_than_cores(df.sparkSession, num_rows):
        return materialize(_repeated(hashes), "repeated-keys")
    fraction = min(1.0, _SAMPLED_ROWS / num_rows)
    hot_keys = materialize(
        _repeated(hashes.sample(fraction, seed=0), fraction), "flooded-keys"
    )
    other_hashes = dealt_by(
        hashes.join(broadcast(hot_keys), "key_hash", "left_anti"),
        ["key_hash"],
        num_rows,
    )
    return materialize(_repeated(other_hashes).union(hot_keys), "repeated-keys")


def flag_duplicate_candidates(
    df: DataFrame, key: Sequence[str], hashes: DataFrame
) -> DataFrame:
    """Add a `contested` flag that is false only if the row's key is guaranteed to be unique.

    `hashes` must list each duplicated `key_hash` once. No rows are sorted or shuffled, and only
    flagged rows need `first_per_key`. If `hashes` is too large to broadcast, all rows are flagged.
    """
    if hashes.count() > BROADCAST_HASHES:
        return df.withColumn("contested", lit(True))
    broadcast_hashes = broadcast(hashes.select("key_hash"))
    joined_df = df.join(broadcast_hashes, xxhash64(*key) == col("key_hash"), "left")
    return joined_df.select(*df.columns, isnotnull("key_hash").alias("contested"))


def repartition_duplicate_candidates(
    candidates: DataFrame, key: Sequence[str], hashes: DataFrame
) -> DataFrame:
    """Repartition candidates by key so that each `first_per_key` task sorts about `TASK_ROWS` rows.

    Otherwise a task would sort its entire input split. The `key_rows` counts per `key_hash` in
    `hashes` only affect the execution plan. Rows that cannot be first for their key may be dropped.
    """
    num_keys, num_rows, max_key_rows = hashes.selectExpr(
        "count(*)", "sum(key_rows)", "max(key_rows)"
    ).first()
    num_partitions = get_partition_count(
        candidates.count() if num_keys > BROADCAST_HASHES else num_rows or 0
    )
    if num_partitions <= 1:
        return candidates
    if max_key_rows > _PART_COPIES:
        candidates = _pre_deduplicate_hot_keys(
            candidates, key, hashes.filter(f"key_rows > {_PART_COPIES}"), num_partitions
        )
    return candidates.repartition(num_partitions, *key)


def filter_by_key_hash(
    df: DataFrame, key: Sequence[str], hashes: DataFrame
) -> DataFrame:
    """Return the rows where the `xxhash64` of the key matches a `key_hash` in `hashes`."""
    return df.join(hashes, xxhash64(*key) == col("key_hash"), "left_semi")


def _pre_deduplicate_hot_keys(
    df: DataFrame, key: Sequence[str], hot_keys: DataFrame, num_partitions: int
) -> DataFrame:
    """Salt the rows of each hot key and keep the first row per key and salt."""
    broadcast_hashes = broadcast(hot_keys)
    join_condition = xxhash64(*key) == col("key_hash")
    salt = f"pmod(xxhash64(monotonically_increasing_id()), ceil(key_rows / {_PART_COPIES}))"
    salted_df = df.join(broadcast_hashes, join_condition).select(
        *df.columns, expr(salt).alias("_part")
    )
    # Identical rows can only be salted by position. Materialize so salts are stable on task retry.
    repartitioned_df = materialize(salted_df, "flooded-rows").repartition(
        num_partitions, *key, "_part"
    )
    deduplicated_df = first_per_key(repartitioned_df, [*key, "_part"]).drop("_part")
    return df.join(broadcast_hashes, join_condition, "left_anti").union(deduplicated_df)


def _repeated(hashes: DataFrame, fraction: float = 1.0) -> DataFrame:
    duplicates = hashes.groupBy("key_hash").count().filter("count > 1")
    return duplicates.select(
        "key_hash", ceil(col("count") / fraction).alias("key_rows")
    )
