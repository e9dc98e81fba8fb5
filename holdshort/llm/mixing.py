"""Weighted mixing of data sources, with a cap on document repetition.

The budget is allocated by water-filling: each source is capped at `max_epochs` times its size, and
any excess is redistributed to the other sources in proportion to their weights. Each source's target
is then met with full epochs plus one seeded partial epoch.

Only aggregates are collected to the driver, so any number of sources is supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from holdshort.llm.groups import with_running_total
from holdshort.llm.words import word_count
from holdshort.sources.scratch import materialize

# Epoch counts this close below an integer are rounded up to absorb floating-point error.
_ROUNDING_TOLERANCE = 1e-12
_WITHIN_DRAW_CUTOFF = "draw <= last_draw OR (size <= small AND draw <= last_small_draw)"


def document_sizes(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words (0 for null text) and seeded `draw`."""
    return materialize(docs.select("doc_id", "source", *_size_and_draw(seed)), "sizes")


def cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern`, in code point order with nulls last."""
    sources = sizes.select("source").distinct()
    ranked = with_running_total(
        sources, [], [asc_nulls_last("source")], lit(1), "place"
    )
    weights = lit([float(weight) for weight in pattern])
    return ranked.select("source", weights[col("place") % len(pattern)].alias("weight"))


def allocate_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate `budget` times the corpus size, returning each `source`, `source_size` and `target`.

    Null is treated as a regular source. Sources without a positive weight get a zero target, and
    weights of repeated sources are summed. If every weighted source reaches its cap, the remaining
    budget is left unallocated.
    """
    source_weights = (
        _with_source_key(weights)
        .groupBy("key")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        _with_source_key(sizes)
        .groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights.filter("weight > 0 AND NOT isnan(weight)"), "key", "left")
        .fillna({"weight": 0.0}),
        "sources",
    )
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)

    # `level` is the word allocation per unit of weight. Raise it until no more sources hit the cap.
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget * total_size - max_epochs * capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level * (1 + _ROUNDING_TOLERANCE):
            break
        level = next_level
    return sources.select(
        "key.source", "source_size", least(cap, weight * level).alias("target")
    )


def plan_epochs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add a sampling plan to each target, for use by `with_copies`.

    Every document is included `whole` times. The partial epoch then adds documents in draw order
    while they fit, up to `last_draw`. Since a long document can end it early, it continues up to
    `last_small_draw` with documents of at most `small` words. Finally, the document that best closes
    the gap is chosen as `filler`, if any reduces it, so a target is missed by at most half a
    document. Rows with the same id and text share a draw and count as one document here.
    """
    epochs = coalesce(try_divide("target", "source_size"), lit(0.0))
    full_epochs = _with_source_key(targets).withColumn(
        "whole", floor(epochs + _ROUNDING_TOLERANCE)
    )
    documents = (
        _with_source_key(sizes).groupBy("key", "draw").agg(F.sum("size").alias("size"))
    )

    plan = full_epochs.selectExpr("*", "target - whole * source_size AS gap")
    plan = _fill_gap_in_draw_order(documents, plan, "gap > 0", "last_draw").withColumn(
        "small", col("gap")
    )
    is_small_and_unselected = (
        "small > 0 AND size <= small AND (draw <= last_draw) IS NOT TRUE"
    )
    plan = _fill_gap_in_draw_order(
        documents, plan, is_small_and_unselected, "last_small_draw"
    )
    fillers = (
        documents.join(plan, "key")
        .filter(f"({_WITHIN_DRAW_CUTOFF}) IS NOT TRUE AND abs(gap - size) < gap")
        .groupBy("key")
        .agg(expr("min_by(draw, struct(abs(gap - size), draw)) AS filler"))
    )
    return materialize(plan.join(fillers, "key", "left").drop("key", "gap"), "passes")


def with_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Add `source_size`, `target`, each row's `copies` in the mix and their word count, `taken`."""
    copies = expr(
        f"whole + int(({_WITHIN_DRAW_CUTOFF} OR draw = filler) IS TRUE) AS copies"
    )
    return (
        _with_source_key(sizes)
        .join(_with_source_key(plan).drop("source"), "key")
        .select(*sizes.columns, "source_size", "target", copies)
        .withColumn("taken", col("copies") * col("size"))
    )


def repeat_documents(docs: DataFrame, plan: DataFrame, seed: int = 7) -> DataFrame:
    """Build the mixed dataset by repeating each row according to `plan`, preserving all columns.

    `seed` must match the one passed to `document_sizes` for this plan. Rows without words follow
    their source's epoch plan, and empty input produces empty output.
    """
    rows = docs.select("source", *_size_and_draw(seed), struct("*").alias("given"))
    rows_with_copies = with_copies(rows, plan)
    return rows_with_copies.selectExpr(
        "given", "explode(array_repeat(0, int(copies)))"
    ).select("given.*")


def _fill_gap_in_draw_order(
    documents: DataFrame, plan: DataFrame, predicate: str, cutoff_col: str
) -> DataFrame:
    """Fill each source's `gap` with documents matching `predicate`, in draw order while they fit.

    The last selected draw is stored in `cutoff_col`.
    """
    candidates = (
        documents.join(plan, "key")
        .filter(predicate)
        .select("key", "gap", "draw", "size")
    )
    cutoffs = (
        with_running_total(candidates, ["key"], ["draw"], col("size"), "before")
        .filter("before + size <= gap")
        .groupBy("key")
        .agg(F.max("draw").alias(cutoff_col), F.sum("size").alias("words"))
    )
    updated_plan = plan.join(cutoffs, "key", "left").withColumn(
        "gap", expr("gap - ifnull(words, 0)")
    )
    return materialize(updated_plan.drop("words"), "passes")


def _size_and_draw(seed: int) -> list[Column]:
    draw = xxhash64(lit(seed), "doc_id", "text")
    return [word_count("text").alias("size"), draw.alias("draw")]


def _with_source_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join `key` for the `source` column."""
    return df.withColumn("key", struct("source"))
