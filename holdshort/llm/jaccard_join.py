"""Near-duplicate document clustering by exact Jaccard similarity of word shingles.

1. A prefilter discards sets with too many unique shingles to match any other set. The remaining
   sets are deduplicated.
2. Prefix filtering assigns each set to the cells of its rarest shingles, using enough of them that
   any similar set shares a cell. Passages common to many documents are not rare, so create no cells.
3. Within each cell, an R-tree over the sets' count vectors generates candidate pairs; see
   `count_tree`. Candidates are then verified against their shingles.
4. Matching pairs are merged into connected components.

To avoid generating every pair in a large cluster of near-duplicates, members of a large cell are
first compared with its most representative set, and the tree skips pairs that are already connected.
No step loses connectivity. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    md5,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
)

from holdshort.llm import count_tree, runs
from holdshort.llm.components import connected_components, with_component
from holdshort.llm.groups import shuffle_partitions
from holdshort.llm.id_filter import with_bloom_filter_flag
from holdshort.llm.shingles import ShingleSets
from holdshort.llm.workers import Batches, map_batches, map_groups, text_slices
from holdshort.sources.scratch import materialize

# The prefilter hashes shingles into buckets small enough to count in memory.
_SHINGLES_PER_BUCKET = 4_000_000
_BUCKETS_PER_TASK = 2
# Sentinel: as a key, any shingle known to be shared; as a fingerprint, multiple sets.
_SHARED = 0
_SET_KEYS = ["fingerprint", "checksum"]


@dataclass(frozen=True)
class JaccardSettings:
    """Jaccard join settings. Texts match at `percent` similarity of their `width`-word shingles.

    `groups` is the count vector dimension; higher values prune better but use more space.
    """

    width: int = 5
    percent: int = 80
    groups: int = 64


def near_duplicate_groups(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (lowest id in the component).

    Null texts and texts without words match nothing. Rows with a null id match nothing and have a
    null component. Rows sharing an id are all returned and belong to the same component.
    Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    summaries = materialize(_summarise_shingle_sets(texts, settings), "summaries")
    components = connected_components(_links(texts, summaries, settings))
    return with_component(
        summaries.select("doc_id", "n_shingles"), "doc_id", components, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the document with the lowest id in each group, preserving all columns.

    Rows with the same id and text are deduplicated. See `near_duplicate_groups` for matching rules.
    """
    duplicates = (
        near_duplicate_groups(docs, settings)
        .groupBy("doc_id", "component_id")
        .count()
        .filter("doc_id != component_id OR count > 1")
    )
    duplicates = materialize(duplicates, "surplus")
    rows = docs.select("doc_id", struct("*").alias("given"))
    rows = with_bloom_filter_flag(rows, duplicates.select("doc_id"), "doubtful")
    dedup_window = Window.partitionBy("doc_id", "given.text").orderBy(
        md5(to_json("given"))
    )
    deduplicated = (
        rows.filter("doubtful")
        .join(duplicates.filter("doc_id != component_id"), "doc_id", "anti")
        .withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
    )
    return (
        rows.filter("NOT doubtful")
        .select("given.*")
        .union(deduplicated.select("given.*"))
    )


def _links(
    texts: DataFrame, summaries: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return enough document id pairs to connect each component of the similarity graph."""
    valid_summaries = summaries.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = materialize(
        _prefilter_sets(texts, valid_summaries, settings), "sets"
    )
    exact_matches = valid_summaries.join(
        distinct_sets.filter("copies > 1"), _SET_KEYS
    ).select("doc_id", "first_id")

    candidate_ids = distinct_sets.filter("suspect").select(
        col("first_id").alias("doc_id")
    )
    filtered_texts = with_bloom_filter_flag(texts, candidate_ids, "listed").filter(
        "listed"
    )
    sets = _build_points(filtered_texts.join(candidate_ids, "doc_id", "semi"), settings)
    sets = materialize(sets.withColumn("id", monotonically_increasing_id()), "points")
    points = materialize(
        _assign_cells(sets, settings).join(sets.drop("shingles"), "id"), "cells"
    )
    max_cell_size = points.agg(F.max("members")).first()[0] or 0

    clusters = connected_components(
        _verify_pairs(_pair_with_centres(points, settings), sets, settings)
    )
    members = clusters.selectExpr(
        "stack(2, node, root) AS doc_id", "root AS component"
    ).distinct()
    points = points.join(members, "doc_id", "left")
    pairs = count_tree.find_candidate_pairs(
        points, max_cell_size, settings.groups, settings.percent
    )
    return exact_matches.union(clusters).union(_verify_pairs(pairs, sets, settings))


def _shingle_batches(
    batches: Batches, settings: JaccardSettings
) -> Iterator[tuple[pa.Array, ShingleSets]]:
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            yield batch["doc_id"][chunk], ShingleSets.of(
                batch["text"][chunk], settings.width
            )


def _summarise_shingle_sets(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    def summarise(batches: Batches) -> Batches:
        for ids, sets in _shingle_batches(batches, settings):
            sampled_counts = runs.sums(_prefilter_mask(sets), sets.sizes)
            columns = [
                ids,
                sets.sizes,
                sampled_counts,
                sets.fingerprints(),
                sets.checksums(),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "n_shingles", "n_screened", *_SET_KEYS]
            )

    schema = (
        "doc_id long, n_shingles long, n_screened long, fingerprint long, checksum long"
    )
    return map_batches(texts, summarise, schema)


def _build_points(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    def vectorise(batches: Batches) -> Batches:
        for ids, sets in _shingle_batches(batches, settings):
            counts = runs.rows_as_lists(sets.count_vectors(settings.groups))
            columns = [
                ids,
                sets.sizes,
                counts,
                runs.as_lists(sets.hashes.view("i8"), sets.sizes),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "size", "counts", "shingles"]
            )

    schema = "doc_id long, size long, counts array<int>, shingles array<long>"
    return map_batches(texts, vectorise, schema)


def _prefilter_sets(
    texts: DataFrame, summaries: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return distinct sets, by `first_id`, with multiple `copies` or a possible match (`suspect`)."""
    total_shingles = summaries.agg(F.sum("n_shingles")).first()[0] or 0
    num_buckets = max(
        _BUCKETS_PER_TASK * shuffle_partitions(texts),
        total_shingles // _SHINGLES_PER_BUCKET,
    )

    def emit_postings(batches: Batches) -> Batches:
        for _, sets in _shingle_batches(batches, settings):
            yield _build_postings(sets, num_buckets)

    postings = map_batches(
        texts, emit_postings, "bucket long, keys binary, holders binary"
    )
    shared_postings = map_groups(
        postings, ["bucket"], _shared_shingle_fingerprints, "fingerprint long"
    )
    max_overlap = "n_shingles - n_screened + coalesce(count, 0)"
    return (
        summaries.groupBy(*_SET_KEYS, "n_shingles", "n_screened")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .join(shared_postings.groupBy("fingerprint").count(), "fingerprint", "left")
        .withColumn(
            "suspect", expr(f"100 * ({max_overlap}) >= {settings.percent} * n_shingles")
        )
        .filter("suspect OR copies > 1")
    )


def _prefilter_mask(sets: ShingleSets) -> np.ndarray:
    """Sample half the shingles. The rest are assumed shared, as an upper bound is sufficient."""
    return sets.hashes % 2 == 0


def _build_postings(sets: ShingleSets, num_buckets: int) -> pa.RecordBatch:
    """Build one row per bucket, with 32-bit shingle keys and the fingerprints of their sets.

    A shingle shared by several of these sets is emitted once, so frequent shingles do not skew a
    bucket. The fingerprints of its sets go to an arbitrary bucket under the `_SHARED` sentinel key.
    """
    is_sampled = _prefilter_mask(sets)
    hashes, fingerprints = (
        sets.hashes[is_sampled],
        np.repeat(sets.fingerprints(), sets.sizes)[is_sampled],
    )
    is_first, is_shared = _shared_key_masks(hashes, fingerprints)
    keys = np.concatenate(
        [np.uint32(hashes[is_first] >> 1), np.full(is_shared.sum(), _SHARED, "u4")]
    )
    bucket_hashes = (
        np.concatenate([hashes[is_first], np.full(is_shared.sum(), hashes.sum())]) >> 33
    )
    fingerprints = np.concatenate(
        [np.where(is_shared, _SHARED, fingerprints)[is_first], fingerprints[is_shared]]
    )

    # Keep each set's shingles contiguous within a bucket so its fingerprint compresses well.
    sort_keys = (bucket_hashes.view(np.int64) % num_buckets << 32) + np.arange(
        len(keys)
    )
    bucket, order = np.divmod(np.sort(sort_keys), 1 << 32)
    bucket_ids, lengths = np.unique(bucket, return_counts=True)
    packed = (runs.as_binary(values[order], lengths) for values in (keys, fingerprints))
    return pa.record_batch([bucket_ids, *packed], names=["bucket", "keys", "holders"])


def _shared_shingle_fingerprints(bucket: pa.Table) -> pa.Table:
    """Return a set's fingerprint once per shared shingle. Key collisions also count as shared."""
    keys, fingerprints = (
        np.frombuffer(b"".join(bucket[name].to_pylist()), dtype)
        for name, dtype in (("keys", np.uint32), ("holders", np.int64))
    )
    is_shared = _shared_key_masks(keys, fingerprints)[1] | (keys == _SHARED)
    return pa.table(
        {"fingerprint": fingerprints[is_shared & (fingerprints != _SHARED)]}
    )


def _shared_key_masks(
    keys: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one entry per distinct key, and all entries of keys in multiple sets."""
    order = np.argsort(keys)
    starts = np.flatnonzero(runs.change_mask(keys[order]))
    fingerprints = fingerprints[order]
    in_multiple_sets = np.minimum.reduceat(fingerprints, starts) < np.maximum.reduceat(
        fingerprints, starts
    )
    is_first, is_shared = np.zeros((2, len(keys)), bool)
    is_first[order[starts]] = True
    is_shared[order] = np.repeat(in_multiple_sets, np.diff(starts, append=len(keys)))
    return is_first, is_shared


def _assign_cells(sets: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return `cell`, `members`, `id` and `rest` for each set in each cell with at least two sets.

    With shingles ordered from rarest to most frequent, the overlap of two sets is bounded by `rest`,
    the suffix length starting at their first shared shingle. A shingle therefore creates a cell only
    if its `rest` is large enough to meet the similarity threshold.
    """
    postings = sets.selectExpr("id", "size", "explode(shingles) AS shingle")
    shingle_counts = postings.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("id").orderBy(desc("count"), "shingle")
    prefixes = materialize(
        postings.join(materialize(shingle_counts, "holders"), "shingle")
        .withColumn("rest", row_number().over(frequency_window))
        .filter(f"100L * rest >= {settings.percent} * size")
        .select("shingle", "id", "rest"),
        "prefixes",
    )
    # Near-duplicates share many rare shingles, so deduplicate cells with identical members.
    cells = (
        prefixes.groupBy("shingle")
        .agg(expr("bit_xor(xxhash64(id)) AS cell"), count("*").alias("members"))
        .filter("members > 1")
    )
    return (
        prefixes.join(materialize(cells, "memberships"), "shingle")
        .groupBy("cell", "members", "id")
        .agg(F.max("rest").alias("rest"))
    )


def _pair_with_centres(points: DataFrame, settings: JaccardSettings) -> DataFrame:
    """In cells larger than one leaf, pair each set with the centre (highest `rest / size`)."""
    large_cells = points.filter(col("members") > count_tree.FANOUT).selectExpr(
        "cell", "struct(rest / size AS typical, id, size, rest, counts) AS box"
    )
    centres = materialize(
        large_cells.groupBy("cell").agg(F.max("box").alias("centre")), "centres"
    )
    return (
        large_cells.join(centres, "cell")
        .filter(count_tree.may_match_sql("box", "centre", settings.percent))
        .selectExpr("box.id AS a", "centre.id AS b")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the document ids of the candidate set pairs (`a`, `b`) that meet the threshold."""
    for side in "ab":
        side_sets = sets.selectExpr(
            f"id AS {side}", f"doc_id AS doc_{side}", f"shingles AS of_{side}"
        )
        pairs = pairs.join(side_sets, side)
    overlap = "size(array_intersect(of_a, of_b))"
    total_size = "size(of_a) + size(of_b)"
    matches = pairs.filter(
        count_tree.meets_threshold_sql(overlap, total_size, settings.percent)
    )
    return matches.select("doc_a", "doc_b")
