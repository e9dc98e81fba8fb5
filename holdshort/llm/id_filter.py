"""Bloom filter for selecting a few rows of a wide table by id without shuffling the whole table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

# Maximum filter size in 64-bit words, regardless of the number of ids, so it can be broadcast.
_BITSET_WORDS = 1 << 22


def with_bloom_filter_flag(df: DataFrame, ids: DataFrame, flag_col: str) -> DataFrame:
    """Add `flag_col`, which is true for every row whose id is in the single column of `ids`.

    Uses a single-hash Bloom filter, so an exact join must follow. The false positive rate is a few
    percent for up to ten million ids, and close to 100% for a billion or more.
    """
    (key,) = ids.columns
    word_index = expr(f"pmod(xxhash64({key}) >> 6, {_BITSET_WORDS})")
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitset = ids.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    joined = df.join(broadcast(bitset), word_index == col("_word"), "left")
    return joined.select(
        *df.columns,
        col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask).alias(flag_col),
    )
