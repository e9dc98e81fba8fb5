"""Column functions for bucketing numeric values and mapping codes to labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from holdshort.functions.expressions import sql_string_literal

# Delay rate thresholds in percent: "good" below the first, "bad" at or above the second.
SEVERITY_EDGES = (15, 22)
SEVERITY_LABELS = ("good", "warn", "bad")


def band(
    value: str, edges: Sequence[float], labels: Sequence[str] | None = None
) -> Column:
    """Bucket a value, treating each edge as the inclusive lower bound of the next bucket.

    Nulls are preserved. Without `labels`, buckets are numbered from 1.
    """
    bucket_labels = (
        [sql_string_literal(label) for label in labels]
        if labels
        else range(1, len(edges) + 2)
    )
    *lower_labels, top_label = bucket_labels
    when_clauses = " ".join(
        f"WHEN ({value}) < {edge} THEN {label}"
        for edge, label in zip(edges, lower_labels, strict=True)
    )
    return expr(f"CASE {when_clauses} WHEN ({value}) IS NOT NULL THEN {top_label} END")


def decode(code: str, labels: Mapping[str, str] | Mapping[int, str]) -> Column:
    """Map a code to its label, returning null for unmapped codes."""
    when_clauses = " ".join(
        f"WHEN {sql_string_literal(key) if isinstance(key, str) else key} THEN {sql_string_literal(label)}"
        for key, label in labels.items()
    )
    return expr(f"CASE {code} {when_clauses} END")


def tone(delay_rate: str) -> Column:
    """Return the severity label (good, warn or bad) for a delay rate."""
    return band(delay_rate, SEVERITY_EDGES, SEVERITY_LABELS)


def percent(numerator: str, denominator: str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is zero."""
    return expr(f"try_divide(100d * ({numerator}), {denominator})")
