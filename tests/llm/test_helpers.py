"""Tests for helpers shared by the corpus operators."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from holdshort.llm.components import connected_components
from holdshort.llm.groups import with_running_total
from holdshort.llm.words import Words, word_count
from holdshort.llm.workers import text_slices
from holdshort.sources.tables import create_small_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    split_words,
)


def test_arrow_and_spark_word_splitting_match(spark):
    words = Words.of(pa.array(EDGE_CASE_TEXTS))
    expected = [split_words(text) for text in EDGE_CASE_TEXTS]
    assert words.vocabulary.take(words.codes).to_pylist() == sum(expected, [])
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    counts_df = documents(spark, EDGE_CASE_TEXTS).select("doc_id", word_count("text"))
    assert_rows_equal(counts_df, enumerate(map(len, expected)))


def test_text_slices_never_split_a_text():
    texts = pa.array(["ab", None, "cd", "e" * 50, "", "f"])
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in text_slices(texts, limit=4)
    ]
    assert batches == [["ab", None, "cd"], ["e" * 50], ["", "f"]]


def test_running_totals_continue_across_partitions(spark, spread_out):
    rng = random.Random(0)
    totals = Counter()
    expected = []
    for position in range(600):
        key = rng.choice(["hot", "hot", None, str(position % 40)])
        value = rng.randint(0, 9)
        expected.append((key, position, value, totals[key]))
        totals[key] += value
    df = create_small_dataframe(
        spark, [row[:3] for row in expected], "key string, place int, value int"
    )
    assert_rows_equal(
        with_running_total(df, ["key"], ["place"], col("value"), "before"), expected
    )


@pytest.mark.parametrize("shape", ["path", "hub", "random", "none"])
def test_connected_components_match_reference(spark, spread_out, shape):
    rng = random.Random(1)
    ids = rng.sample(range(-500, 500), 400)
    edges = {
        "path": list(zip(ids, ids[1:], strict=False)),
        "hub": [(max(ids), node) for node in ids],
        "random": [tuple(rng.choices(ids, k=2)) for _ in range(250)] * 2,
        "none": [],
    }[shape]
    edges_df = create_small_dataframe(
        spark, [*edges, (7, None)], "a long, b long"
    ).repartition(7)
    roots = find_connected_components(ids, edges)
    expected = [(node, root) for node, root in roots.items() if node > root]
    assert_rows_equal(connected_components(edges_df), expected)
