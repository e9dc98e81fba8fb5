"""Per-document word, line, symbol and repetition counts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from holdshort.llm import runs
from holdshort.llm.words import WORD, Words, ngram_hashes, mix64
from holdshort.llm.workers import map_texts

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 3
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letterless_words",
)


def text_counts(text: Column | str) -> Column:
    """Return a struct column with the `COUNTS` fields; all are 0 for a null or empty text.

    `word_chars` counts code points in words and `n_symbols` counts `SYMBOLS` matches. `n_lines`
    counts lines containing a word, and `n_dup_lines` those that duplicate an earlier line.
    `n_repeat_words` counts words covered by a repeated trigram, including its first occurrence.
    """
    return map_texts(
        text, count_texts, f"struct<{', '.join(f'{name}: long' for name in COUNTS)}>"
    )


def count_texts(texts: pa.Array) -> pa.StructArray:
    """Compute `text_counts` for an in-memory Arrow array."""
    words = Words.of(texts)
    n_lines, n_distinct_lines = _line_counts(texts)
    counts = [
        words.counts,
        words.total(pc.utf8_length(words.vocabulary)),
        words.total(pc.count_substring_regex(words.vocabulary, SYMBOLS)),
        n_lines - n_distinct_lines,
        _repeated_words(words),
        n_lines,
        words.total(pc.utf8_is_upper(words.vocabulary)),
        words.counts - words.total(pc.match_substring_regex(words.vocabulary, r"\pL")),
    ]
    return pa.StructArray.from_arrays(counts, names=COUNTS)


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total and distinct line counts, ignoring lines without words."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.match_substring_regex(lines, WORD).to_numpy(zero_copy_only=False)
    counts = runs.sums(has_word, lines_by_text.value_lengths().to_numpy())
    return (
        counts,
        runs.distinct(lines.dictionary_encode().indices.to_numpy()[has_word], counts)[
            1
        ],
    )


def _repeated_words(words: Words) -> np.ndarray:
    doc_word_hashes = mix64((runs.owners(words.counts) << 32) + words.codes)
    ngrams, counts = ngram_hashes(doc_word_hashes, words.counts, REPEAT_WINDOW)
    order = np.argsort(ngrams)
    is_dup = ~runs.change_mask(ngrams[order])
    dup_starts = runs.ranges(runs.starts(words.counts), counts)[
        order[is_dup | np.roll(is_dup, -1)]
    ]
    covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[dup_starts + offset] = True
    return runs.sums(covered, words.counts)
