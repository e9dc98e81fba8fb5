"""Synthetic test documents and pure-Python reference implementations for the corpus operators."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdshort.sources.tables import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Covers nulls, blank strings, unusual whitespace, combining marks and a 20,000-character word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "no\xa0break\u2003em\x1cfile\x85next",
    "ÉTÉ e\u0301 \u0301x ΟΔΟΣ İ 😀 it's <|endoftext|>\x00",
    "x" * 20_000,
]
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """score predicted held_out size draw key count copies target whole component_id copy
    n_shingles others given row rank length offset sequence_id start ids counts x group kept id
    n_words digest host path rule verdict _slice _value""".split()
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]


def prose(chance: random.Random, words: int) -> str:
    """Generate random pseudo-words grouped into sentences and lines."""
    tokens = (
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 3)))
        for _ in range(words)
    )
    separators = chance.choices([" ", ". ", ".\n"], [20, 2, 1], k=words)
    return "".join(
        token + sep for token, sep in zip(tokens, separators, strict=True)
    ).strip()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create one document per text, with sequential IDs starting at 0."""
    return make_documents(spark, enumerate(texts))


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame from `(doc_id, text)` or `(doc_id, text, lang, source)`."""
    return create_small_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names may collide with an operator's internal columns."""
    return df.withColumns(
        {name: lit("mine") for name in _CONFLICTING_COLUMNS if name not in df.columns}
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
