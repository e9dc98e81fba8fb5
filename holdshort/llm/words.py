"""Word tokenisation and n-gram hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from holdshort.llm import runs

# A word is any sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
# 2**64 divided by the golden ratio: an odd multiplier that spreads consecutive values evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Tokenised texts, dictionary-encoded as `codes` so each distinct word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into `WORD` tokens. A null text yields no tokens."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        non_empty = codes != pc.index(encoded.dictionary, "").as_py()
        counts = runs.sums(non_empty, tokens.value_lengths().to_numpy())
        return cls(encoded.dictionary, codes[non_empty], counts)

    def respelled(self, replacements: pa.Array) -> "Words":
        """Return a copy with each vocabulary word mapped to its entry in `replacements`."""
        encoded = replacements.dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.counts
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of every word in every text, as a flat array."""
        return string_hashes(self.vocabulary)[self.codes]

    def total(self, word_values: pa.Array) -> np.ndarray:
        """Sum `word_values`, given per vocabulary entry, over the words of each text."""
        return runs.sums(
            word_values.cast(pa.int64()).to_numpy()[self.codes], self.counts
        )


def word_count(text: Column | str) -> Column:
    """Count the `WORD` tokens in a text column, returning 0 for nulls."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function so that any output bits can be used for bucketing."""
    mixed = values.astype(np.uint64) + _HASH_MULTIPLIER
    for _ in range(2):
        mixed *= _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(32)
    return mixed


def ngram_hashes(
    hashes: np.ndarray, lengths: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every n-gram within each sequence, and the n-gram count per sequence."""
    counts = np.maximum(lengths - n + 1, 0)
    num_windows = max(len(hashes) - n + 1, 0)
    rolling_hashes = np.full(num_windows, n, np.uint64)
    for offset in range(n):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += hashes[offset : offset + num_windows]
    return mix64(rolling_hashes[runs.ranges(runs.starts(lengths), counts)]), counts
