"""Tests for source mixing: allocation against hand-computed targets, and sampling accuracy."""

import random

import pytest

from holdshort.llm import mixing, queries
from holdshort.sources.tables import create_small_dataframe
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    with_conflicting_columns,
)

WEIGHT_SCHEMA = "source string, weight double"


def make_document_sizes(spark, source_word_counts):
    rows = [
        (n, "w " * num_words, "en", source)
        for n, (source, num_words) in enumerate(source_word_counts)
    ]
    return mixing.document_sizes(make_documents(spark, rows))


def test_weights_cycle_in_code_point_order_with_nulls_last(spark, spread_out):
    sizes = make_document_sizes(
        spark, [(source, 1) for source in (None, "a", "B", "é", "", "a")]
    )
    expected = [("", 5), ("B", 2), ("a", 1), ("é", 5), (None, 2)]
    assert_rows_equal(mixing.cyclic_weights(sizes, (5, 2, 1)), expected)


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (0.1, [12.5, 5, 2.5, 0]),
        (0.5, [20, 160 / 3, 80 / 3, 0]),
        (1, [20, 80, 100, 0]),
        (9, [20, 80, 200, 0]),
    ],
    ids=["none full", "one full", "the excess fills another", "all full"],
)
def test_redistributes_excess_from_capped_sources_by_weight(spark, budget, targets):
    source_sizes = {"a": 10, "b": 40, None: 100, "unweighted": 50}
    weights = create_small_dataframe(
        spark, [("a", 5.0), ("b", 2.0), (None, 1.0), ("absent", 9.0)], WEIGHT_SCHEMA
    )
    allocations = mixing.allocate_targets(
        make_document_sizes(spark, source_sizes.items()), weights, budget, max_epochs=2
    )
    assert_rows_equal(
        allocations, zip(source_sizes, source_sizes.values(), targets, strict=True)
    )


def test_mix_approximates_targets_and_repeats_documents_evenly(spark, medium_dir):
    mix = queries.source_mix(spark, medium_dir).toPandas()
    assert (mix.taken == mix.copies * mix["size"]).all() and mix.copies.between(
        0, 2
    ).all()
    assert mix.groupby("source").target.max().sum() == pytest.approx(
        1.5 * mix["size"].sum()
    )
    for _, docs in mix.groupby("source"):
        assert docs.taken.sum() == pytest.approx(docs.target.iloc[0], rel=0.02)
        assert docs.copies.max() - docs.copies.min() <= 1


def test_mix_depends_on_seed_but_not_partitioning(spark, spread_out):
    rng = random.Random(0)
    rows = [
        (n, "w " * rng.randint(1, 50), "en", rng.choice("aabc")) for n in range(300)
    ]
    docs = make_documents(spark, rows)

    def collect_mix(df, seed):
        sizes = mixing.document_sizes(df, seed)
        return sorted(
            collect_rows(
                mixing.with_copies(sizes, queries.mix_plan(sizes)).drop("draw")
            )
        )

    assert (
        collect_mix(docs.repartition(11, "text"), 1)
        == collect_mix(docs, 1)
        != collect_mix(docs, 2)
    )


def test_repeats_edge_case_rows_unchanged_according_to_plan(spark):
    texts = [*EDGE_CASE_TEXTS, "w " * 100_000, *["a tie"] * 9]
    rows = [(n, text, None, [None, "a", "b"][n % 3]) for n, text in enumerate(texts)]
    rows += [rows[-1], (None, "no id", None, "a"), (99, "", None, "wordless")]
    docs = with_conflicting_columns(make_documents(spark, rows))
    sizes = mixing.document_sizes(docs)
    plan = queries.mix_plan(sizes)

    copies_by_id = dict(
        mixing.with_copies(sizes, plan).select("doc_id", "copies").collect()
    )
    expected = [row for row in collect_rows(docs) for _ in range(copies_by_id[row[0]])]
    assert_rows_equal(mixing.repeat_documents(docs, plan), expected)
    assert max(copies_by_id.values()) == 2 and copies_by_id[99] == 0


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert mixing.repeat_documents(
        docs, queries.mix_plan(mixing.document_sizes(docs))
    ).isEmpty()
