"""Tests for the toxicity and quality classifiers and their shared training data sampling."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from holdshort.llm import queries
from holdshort.llm.labelled import held_out, training_sample, with_prediction
from holdshort.llm.quality_classifier import (
    QualitySettings,
    drop_low_quality,
    dual_coordinate_descent,
    fit_quality,
    train_quality,
)
from holdshort.llm.recurrent import AttentionGru
from holdshort.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    train_toxicity,
)
from holdshort.sources.tables import read_table, create_small_dataframe
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
# Synthetic placeholders for real insults.
INSULTS = ["zorblat", "zorblats", "zorblatish", "zorblatty", "wexhyx"]


def insulting(chance, words):
    tokens = prose(chance, words).split(" ")
    for _ in range(3):
        tokens.insert(chance.randrange(len(tokens)), chance.choice(INSULTS))
    return " ".join(tokens)


def junk(chance, words):
    """Generate low-quality text: either all caps with exclamation marks, or repeated words."""
    tokens = prose(chance, words).split()
    return (
        "!! ".join(tokens).upper()
        if chance.random() < 0.5
        else " ".join(sorted(tokens[:5] * 9))
    )


def fit_classifier(fit, settings, make_positive, make_negative):
    rng = random.Random(0)
    labels = np.array([1, 0, 0] * 100)
    text_factories = [make_positive if label else make_negative for label in labels]
    texts = [make_text(rng, rng.randint(5, 200)) for make_text in text_factories]
    return fit(pa.array(texts), labels, settings)


@pytest.fixture(scope="module")
def toxicity_model():
    return fit_classifier(fit_toxicity, ToxicitySettings(), insulting, prose)


@pytest.fixture(scope="module")
def quality_model():
    return fit_classifier(fit_quality, QualitySettings(), prose, junk)


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_high_balanced_accuracy_on_held_out_documents(
    spark, medium_dir, query, label, threshold
):
    scores = query(spark, medium_dir).toPandas()
    assert len(scores) == read_table(spark, medium_dir, "documents").count()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= threshold)).all()
    holdout = scores[scores.held_out].merge(
        read_table(spark, medium_dir, "labels").toPandas()
    )
    recalls = (holdout.predicted == holdout[label]).groupby(holdout[label]).mean()
    assert len(recalls) == 2 and recalls.mean() > 0.9


def test_training_sample_excludes_held_out_documents_and_missing_or_conflicting_labels(
    spark,
):
    docs = documents(spark, [f"text {doc_id}" for doc_id in range(40)])
    a, b, c, d, *rest = (
        row.doc_id for row in docs.where(~held_out()).orderBy("doc_id").collect()
    )
    labels = [(doc_id, 1, 0) for doc_id in range(40) if doc_id not in (a, b)]
    labels = create_small_dataframe(
        spark, [*labels, (b, None, 0), (c, 0, 0), (d, 1, 0), (None, 1, 0)], LABEL_SCHEMA
    )

    texts, _ = training_sample(docs.union(docs), labels, "quality", 100, 10_000, seed=1)
    assert sorted(texts.to_pylist()) == sorted(
        f"text {doc_id}" for doc_id in (d, *rest)
    )
    assert training_sample(docs, labels, "quality", 5, 10_000, seed=1)[0] == texts[:5]
    assert training_sample(docs, labels, "quality", 100, 21, seed=1)[0] == texts[:3]


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = AttentionGru.random(3, 2, rng).weights
    network = AttentionGru(
        {name: rng.normal(size=array.shape) for name, array in initial_weights.items()}
    )
    inputs = rng.normal(size=(4, 3, 2))
    logit_grads = np.array([0.7, -1.2])
    mask = np.arange(4)[:, None] < [4, 2]
    weight_grads, input_grads = network.backward(
        network.forward(inputs, mask), logit_grads
    )

    weights_and_grads = [
        (network.weights[name], gradient) for name, gradient in weight_grads.items()
    ]
    for array, gradient in [(inputs, input_grads), *weights_and_grads]:
        for index in np.ndindex(array.shape):
            baseline = logit_grads @ network.forward(inputs, mask).logits
            array[index] += 1e-7
            delta = logit_grads @ network.forward(inputs, mask).logits - baseline
            array[index] -= 1e-7
            assert gradient[index] == pytest.approx(delta / 1e-7, abs=1e-5)


@pytest.mark.parametrize("place", [0, 23, 24, 31, 32, 25_000, 49_999])
def test_detects_insult_at_any_position_in_long_text(toxicity_model, place):
    words = prose(random.Random(1), 50_000).split()
    clean_text = " ".join(words)
    words[place] = "Zorblat!"
    scores = toxicity_model.score_texts(pa.array([clean_text, " ".join(words)]))
    assert scores[0] < 0.5 < scores[1]


def test_detects_unseen_insult_variant(toxicity_model):
    text = f"{prose(random.Random(2), 40)} zorblatified"
    assert toxicity_model.score_texts(pa.array([text]))[0] > 0.5


def test_quality_model_generalizes_to_unseen_words_and_lengths(quality_model):
    rng = random.Random(3)
    texts = [prose(rng, 60), prose(rng, 50_000), "qwy " * 80, "QWY!! XZ!! " * 30_000]
    assert (quality_model.score_texts(pa.array(texts)) > 0.5).tolist() == [
        True,
        True,
        False,
        False,
    ]


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 3))
    labels = np.sign(points @ [1, -2, 0] + rng.normal(size=60))
    settings = QualitySettings(max_epochs=5000, tolerance=1e-7)
    rows = [(np.arange(3), point) for point in points]
    solution = np.append(*dual_coordinate_descent(rows, labels, 3, settings))

    def loss(weights):
        return (
            weights @ weights / 2
            + np.maximum(1 - labels * (points @ weights[:3] + weights[3]), 0).sum()
        )

    assert all(
        loss(solution) <= loss(solution + step) + 1e-6
        for step in rng.normal(0, 0.01, (500, 4))
    )


@pytest.mark.parametrize("name", ["toxicity_model", "quality_model"])
def test_scores_edge_case_and_duplicate_rows(spark, request, name):
    model = request.getfixturevalue(name)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (None, EDGE_CASE_TEXTS[3]),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    scored = with_prediction(docs, model.score(), 0.5).toPandas()
    assert len(scored) == len(rows) and scored.score.between(0, 1).all()
    assert scored.score[scored.doc_id <= 2].nunique() == 1
    assert np.ptp(scored.score[scored.doc_id.fillna(3) == 3]) < 1e-6
    assert with_prediction(docs.limit(0), model.score(), 0.5).isEmpty()


def test_score_at_threshold_predicts_positive(spark):
    assert (
        with_prediction(documents(spark, ["a"]), lit(0.3), 0.3).first().predicted == 1
    )


def test_filters_keep_passing_rows_unchanged(spark, toxicity_model, quality_model):
    rng = random.Random(4)
    clean_text = prose(rng, 80)
    rows = [
        (0, clean_text),
        (0, clean_text),
        (1, insulting(rng, 80)),
        (2, junk(rng, 80)),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    filtered_docs = drop_low_quality(drop_toxic(docs, toxicity_model), quality_model)
    assert_rows_equal(filtered_docs, collect_rows(docs.where("doc_id = 0")))


@pytest.mark.parametrize(
    "texts", [[], ["all", "are", "good", None]], ids=["empty", "one class"]
)
def test_models_trained_without_both_classes_drop_no_rows(spark, texts):
    docs = documents(spark, texts)
    labels = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    unseen_docs = documents(spark, EDGE_CASE_TEXTS)
    assert drop_toxic(unseen_docs, train_toxicity(docs, labels)).count() == len(
        EDGE_CASE_TEXTS
    )
    assert drop_low_quality(unseen_docs, train_quality(docs, labels)).count() == len(
        EDGE_CASE_TEXTS
    )


def test_training_on_two_examples_gives_finite_scores():
    texts = pa.array(["a b c", "zorblat"])
    labels = np.array([0, 1])
    for fit, settings in (
        (fit_toxicity, ToxicitySettings()),
        (fit_quality, QualitySettings()),
    ):
        assert np.isfinite(fit(texts, labels, settings).score_texts(texts)).all()
