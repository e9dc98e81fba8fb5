"""Test text metrics against a Python reference and robust estimates against injected outliers."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from holdshort.llm import queries
from holdshort.llm.quality_rules import evaluate_quality
from holdshort.llm.robust_covariance import (
    McdSettings,
    best_start,
    chi_square_quantile,
    fit_mcd,
)
from holdshort.sources.tables import read_table, create_small_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    prose,
    with_conflicting_columns,
    split_words,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def make_distinct_words(count):
    return " ".join(f"w{i}" for i in range(count))


def test_base_counts_and_thresholds_handle_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \n \na\na \na\r\na",
        "a a a a",
        "a b c A b c",
        "<b>#1 & $2|*%",
    ]
    texts += [
        make_distinct_words(49),
        make_distinct_words(50),
        prose(random.Random(0), 80_000),
    ]
    texts += ["x " * 30 + make_distinct_words(30), "x " * 31 + make_distinct_words(30)]
    rows = [*enumerate(texts), (0, texts[-2]), (None, texts[-2])]
    result_df = evaluate_quality(with_conflicting_columns(make_documents(spark, rows)))
    expected = [
        (doc_id, *base_counts(text), not base_counts(text)[-1]) for doc_id, text in rows
    ]
    assert_rows_equal(result_df.select("doc_id", *BASE_COLUMNS, "kept"), expected)


def test_quality_verdicts_keep_high_quality_and_reject_low_quality_documents(
    spark, medium_dir
):
    verdicts_pdf = queries.quality_verdicts(spark, medium_dir).toPandas()
    docs_pdf = verdicts_pdf.merge(read_table(spark, medium_dir, "documents").toPandas())
    assert list(docs_pdf[list(BASE_COLUMNS)].itertuples(index=False)) == [
        *map(base_counts, docs_pdf.text)
    ]
    labelled_pdf = verdicts_pdf[~verdicts_pdf.base_failed].merge(
        read_table(spark, medium_dir, "labels").toPandas()
    )
    keep_rates = labelled_pdf.groupby("quality").kept.mean()
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_outliers_are_detected_per_language_and_source(spark, spread_out):
    rng = random.Random(1)

    def make_rows(count, transform, lang, source, expected_kept):
        return [
            (transform(prose(rng, 100)), lang, source, expected_kept)
            for _ in range(count)
        ]

    rows = make_rows(150, str, "en", "books", True) + make_rows(
        50, str.upper, "en", "books", False
    )
    rows += make_rows(60, str.upper, None, None, True) + make_rows(
        3, str, None, None, False
    )
    # Groups too small for their own estimates fall back to language- or corpus-level estimates.
    rows += make_rows(2, str.upper, None, "rare", True) + make_rows(
        2, str.upper, "en", "rare", False
    )
    rows += make_rows(100, str, "fr", None, True) + make_rows(
        1, str.upper, "xx", "rare", False
    )
    result_df = evaluate_quality(
        make_documents(spark, [(i, *row[:3]) for i, row in enumerate(rows)])
    )
    assert_rows_equal(
        result_df.select("doc_id", "kept"), [(i, row[3]) for i, row in enumerate(rows)]
    )


def test_best_start_finds_minimum_covariance_determinant_subset():
    points = np.random.default_rng(2).standard_cauchy((12, 2))
    subsets = (points[list(indices)] for indices in combinations(range(12), 9))
    best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    centre, covariance = best_start(
        points, McdSettings(floors=(1e-6, 1e-6), support=0.75)
    )
    assert centre == pytest.approx(best_subset.mean(axis=0))
    assert covariance == pytest.approx(np.cov(best_subset.T, bias=True))


def test_fit_mcd_recovers_uncontaminated_distribution(spark, spread_out):
    rng = np.random.default_rng(3)
    true_covariance = np.array([[4, 1.5], [1.5, 1]])
    points = rng.multivariate_normal([5, -5], true_covariance, 30_000)
    rows = [("all", i, point) for i, point in enumerate(points.tolist())]
    rows += [("spoiled", i, [50.0, 50.0] if i % 3 == 0 else x) for _, i, x in rows]
    points_df = create_small_dataframe(
        spark, rows, "group string, draw long, x array<double>"
    )
    settings = McdSettings(floors=(1e-3, 1e-3), start_rows=30, tolerance=1e-4)
    clean_fit, contaminated_fit = sorted(fit_mcd(points_df, settings).collect())

    whitening = np.reshape(clean_fit.whitening, (2, 2))
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
        true_covariance, rel=0.1
    )
    assert clean_fit.centre + contaminated_fit.centre == pytest.approx(
        [5, -5] * 2, abs=0.1
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
