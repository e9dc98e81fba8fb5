"""Represent texts as sets of hashed word shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdshort.llm import runs
from holdshort.llm.words import Words, ngram_hashes, mix64


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct 64-bit shingle hashes of each text, stored as a ragged array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Build shingles of `shingle_size` words after lowercasing ASCII letters.

        A shorter text yields one shingle; a null text or one without words yields none.
        """
        words = Words.of(pc.ascii_lower(texts))
        # Pad short texts to one full shingle with a sentinel hash.
        padding = np.where(
            words.counts > 0, np.maximum(shingle_size - words.counts, 0), 0
        )
        padded = np.insert(
            words.hashes(), np.repeat(np.cumsum(words.counts), padding), 0
        )
        return cls(
            *runs.distinct(*ngram_hashes(padded, words.counts + padding, shingle_size))
        )

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each set."""
        return runs.sums(self.hashes, self.sizes).view(np.int64)

    def checksums(self) -> np.ndarray:
        """Return a second, independent hash per set; sets matching on both are treated as equal."""
        return runs.sums(mix64(self.hashes), self.sizes).view(np.int64)

    def count_vectors(self, n_buckets: int) -> np.ndarray:
        """Count each set's shingles per hash bucket."""
        flat_indices = (
            runs.owners(self.sizes) * n_buckets + self.hashes.view(np.int64) % n_buckets
        )
        counts = np.bincount(flat_indices, minlength=len(self.sizes) * n_buckets)
        return counts.astype(np.int32).reshape(-1, n_buckets)
