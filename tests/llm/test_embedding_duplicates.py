"""Tests for near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from holdshort.expected import expected_sql
from holdshort.llm import queries
from holdshort.llm.embedding_duplicates import CosineSettings, embedding_groups
from holdshort.sources.tables import create_small_dataframe
from tests.comparing import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.llm.corpus import find_connected_components, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.near_duplicate_embeddings(spark, medium_dir)
    assert_matches_sql(
        result, connect_duckdb(medium_dir), expected_sql("near_duplicate_embeddings")
    )


@pytest.mark.parametrize(("length", "tile_rows"), [(64, 2048), (64, 40), (13, 40)])
def test_groups_match_brute_force_for_any_tile_size(
    spark, spread_out, length, tile_rows
):
    rng = np.random.default_rng(length)
    # One cluster holds a third of the rows, and within-cluster similarities are near the threshold.
    centroids = rng.normal(size=(60, length))[np.maximum(rng.integers(-30, 60, 600), 0)]
    vectors = (centroids + rng.normal(0, 0.15, centroids.shape)) * rng.uniform(
        0.1, 9, (600, 1)
    )
    vectors[-50:], labels = vectors[0], rng.choice([0, 0, 0, 1], 600)

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    roots = find_connected_components(range(600), np.argwhere(adjacency).tolist())
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]

    rows = zip(range(600), vectors.tolist(), labels.tolist(), strict=True)
    embeddings_df = create_small_dataframe(spark, rows, EMBEDDING_SCHEMA).repartition(3)
    assert_rows_equal(
        embedding_groups(embeddings_df, CosineSettings(tile_rows=tile_rows)), expected
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 0)]
    unmatched = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [(30, [1e300, 0.0], 0), (31, [1e-300, 0.0], 0), (31, [1e-300, 0.0], 0)]
    rows += [(None, [1.0, 0.0], 0)]
    groups = embedding_groups(
        with_conflicting_columns(create_small_dataframe(spark, rows, EMBEDDING_SCHEMA))
    )
    matched = [(30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)]
    assert_rows_equal(groups, [*unmatched, *matched, (None, 0, None, True)])


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [4.0, 3.0], 0), (3, [4.0, -3.000001], 0)]
    groups = embedding_groups(
        create_small_dataframe(spark, rows, EMBEDDING_SCHEMA),
        CosineSettings(cosine=0.8),
    )
    assert_rows_equal(groups, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(
        create_small_dataframe(spark, [], EMBEDDING_SCHEMA)
    ).isEmpty()
