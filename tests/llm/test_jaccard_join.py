"""Tests for near-duplicate document detection against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np

from holdshort.expected import expected_sql
from holdshort.llm import count_tree, queries
from holdshort.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from holdshort.sources.tables import create_small_dataframe
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    prose,
    find_connected_components,
    with_conflicting_columns,
    split_words,
)


def brute_force_components(texts):
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets.append(
            {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {()}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    components = find_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingles), components[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def make_word_range(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.near_duplicate_documents(spark, medium_dir)
    assert_matches_sql(
        result, connect_duckdb(medium_dir), expected_sql("near_duplicate_documents")
    )


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    long_text = prose(random.Random(0), 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A\nB",
        "b a",
        "É",
        "é",
        long_text,
        f"{long_text} more",
    ]
    # Sharing 80 of 100 shingles meets the Jaccard threshold; sharing 79 of 100 does not.
    texts += [
        make_word_range(0, 104),
        make_word_range(0, 84),
        make_word_range(1000, 1104),
        make_word_range(1000, 1083),
    ]
    expected = brute_force_components(texts)
    assert [row[0] - row[2] for row in expected[-4:]] == [0, 1, 0, 0]
    assert_rows_equal(near_duplicate_groups(documents(spark, texts)), expected)


def test_dense_clusters_chains_and_shared_passages_match_brute_force(spark, spread_out):
    rng = random.Random(1)
    original = prose(rng, 120)
    passage = prose(rng, 100)
    texts = [apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(400)]
    texts += [f"{passage} {prose(rng, rng.randint(8, 40))}" for _ in range(150)]
    texts += [make_word_range(8 * step, 8 * step + 100) for step in range(40)]
    rng.shuffle(texts)
    assert_rows_equal(
        near_duplicate_groups(documents(spark, texts)), brute_force_components(texts)
    )


def test_count_tree_finds_exactly_the_pairs_meeting_overlap_bound(spark, spread_out):
    rng = np.random.default_rng(2)
    cell_sizes = {1: 300, 2: 17, 3: 2}
    cells = [cell for cell, size in cell_sizes.items() for _ in range(size)]
    vectors = rng.integers(1, 12, (len(cells), 4)).tolist()
    points = [
        (
            cell,
            cell_sizes[cell],
            n,
            [None, 5, 6][n % 3],
            sum(counts),
            sum(counts),
            counts,
        )
        for n, (cell, counts) in enumerate(zip(cells, vectors, strict=True))
    ]
    expected = [
        (a, b)
        for (cell_a, _, a, group_a, size_a, _, counts_a), (
            cell_b,
            _,
            b,
            group_b,
            size_b,
            _,
            counts_b,
        ) in combinations(points, 2)
        if cell_a == cell_b and (group_a is None or group_a != group_b)
        if 180 * sum(map(min, counts_a, counts_b)) >= 80 * (size_a + size_b)
    ]
    point_schema = "id long, component long, size long, rest int, counts array<int>"
    points_df = create_small_dataframe(
        spark, points, f"cell int, members int, {point_schema}"
    )
    assert_rows_equal(
        count_tree.find_candidate_pairs(points_df, 300, groups=4, percent=80), expected
    )


def test_handles_null_and_duplicate_ids(spark):
    text_a = make_word_range(0, 50)
    text_b = make_word_range(100, 150)
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (9, f"{text_b} end"),
        (2, text_a),
    ]
    groups = near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, rows))
    )
    assert_rows_equal(
        groups, [(None, 46, None), *[(5, 46, 2)] * 3, (9, 47, 2), (2, 46, 2)]
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = make_word_range(0, 50)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} end"),
        (3, "other"),
        (4, None),
        (5, None),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    assert_rows_equal(
        drop_near_duplicates(docs), collect_rows(docs.filter("doc_id != 2").distinct())
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
