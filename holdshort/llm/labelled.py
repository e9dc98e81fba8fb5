"""Holdout split and sampling of labelled documents for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

FOLDS = 5


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Return whether a document is in the 20% evaluation holdout. Null ids are never held out."""
    column = col(doc_id) if isinstance(doc_id, str) else doc_id
    return (crc32(column.cast("string").cast("binary")) % FOLDS).eqNullSafe(0)


def training_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    max_bytes: int,
    seed: int,
) -> tuple[pa.Array, np.ndarray]:
    """Return a seeded sample of full texts and their 0/1 labels, excluding the holdout set.

    The sample is capped at `max_documents` documents and `max_bytes` of text, so it fits in memory
    at any corpus size. Documents with null or conflicting labels are excluded. Null texts are
    treated as empty, and identical (text, label) pairs are deduplicated.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & ~held_out())
        .select("doc_id", col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .select("doc_id", "label", xxhash64(lit(seed), "doc_id").alias("draw"))
        .orderBy("draw", "doc_id")
        .limit(max_documents)
    )
    texts = docs.select(
        "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    texts = texts.withColumn("digest", xxhash64("text"))
    # Both broadcast tables and the unpartitioned window are bounded by `max_documents` rows.
    sort_columns = ["draw", "digest"]
    within_budget = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("digest", "label", octet_length("text").alias("bytes"))
        .agg(F.min("draw").alias("draw"), F.min("doc_id").alias("doc_id"))
        .filter(col("bytes") <= max_bytes)
        .orderBy(*sort_columns)
        .limit(max_documents)
        .withColumn("spent", F.sum("bytes").over(Window.orderBy(*sort_columns)))
        .filter(col("spent") <= max_bytes)
    )
    sample = texts.join(broadcast(within_budget), ["doc_id", "digest"])
    table = sample.select(*sort_columns, "text", "label").distinct().toArrow()
    table = table.sort_by([(column, "ascending") for column in sort_columns])
    return table["text"].combine_chunks().cast(pa.string()), table["label"].to_numpy()


def with_prediction(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Return each row's `doc_id`, `held_out` flag, `score` and `predicted` label."""
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
