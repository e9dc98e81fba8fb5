"""Text quality classifier: an SVM on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams, scaled by their log-count ratios between high-
and low-quality texts. A linear hinge-loss model is fitted by dual coordinate descent (Hsieh et al.,
2008), and its output is calibrated to a probability using out-of-fold margins.

Features include word unigrams and bigrams, plus n-grams of word shapes: case, surrounding
punctuation and whether a word repeats the previous one. Shape features generalize to low-quality
text made of out-of-vocabulary words.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from holdshort.llm import runs
from holdshort.llm.descent import sigmoid
from holdshort.llm.labelled import training_sample
from holdshort.llm.words import Words, ngram_hashes, mix64
from holdshort.llm.workers import map_texts, release_memory, text_slices

THRESHOLD = 0.3
_WORD_ORDERS, _SHAPE_ORDERS = (1, 2), (1, 2, 3, 4)
_PUNCTUATION_AND_DIGITS = pa.array(list(string.punctuation + string.digits))


@dataclass(frozen=True)
class QualitySettings:
    """Feature hashing and training hyperparameters.

    The training sample is capped at `max_documents` labelled documents and `max_bytes` of text.
    `min_documents` is the minimum document frequency for an n-gram to be used as a feature.
    """

    bucket_bits: int = 22
    min_documents: int = 3
    smoothing: float = 1.0
    cost: float = 1.0
    max_epochs: int = 30
    tolerance: float = 0.05
    calibration_folds: int = 3
    max_documents: int = 6000
    max_bytes: int = 12 << 20
    seed: int = 7


@dataclass(frozen=True)
class Indicators:
    """Sparse binary features: a flat array of n-gram hash buckets and the bucket count per text."""

    buckets: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bits: int) -> "Indicators":
        """Hash all n-grams of each text, without truncation, into `2**bits` buckets."""
        batches = (
            _ngram_buckets(Words.of(texts[span]), bits) for span in text_slices(texts)
        )
        return cls(*map(np.concatenate, zip(*batches, strict=True)))

    def rows(self, mask: np.ndarray) -> "Indicators":
        """Select the rows where `mask` is true."""
        return Indicators(
            self.buckets[np.repeat(mask, self.lengths)], self.lengths[mask]
        )


@dataclass(frozen=True)
class Hyperplane:
    """Linear SVM parameters: sorted feature buckets, their log-count ratios and fitted weights."""

    bits: int
    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def margins(self, texts: Indicators) -> np.ndarray:
        """Return the signed margin of each text; positive values indicate high quality."""
        columns, values, lengths = _normalised_features(
            texts, self.buckets, self.ratios, self.bits
        )
        return runs.sums(values * self.weights[columns], lengths) + self.intercept


@dataclass(frozen=True)
class QualityModel:
    """A linear SVM with the Platt scaling parameters that convert its margins to log-odds."""

    plane: Hyperplane
    slope: float
    shift: float

    def score(self, text_col: Column | str = "text") -> Column:
        """Return the probability that each text is high quality.

        Texts with no known n-grams, including null and empty ones, are scored by the intercept.
        """
        return map_texts(
            text_col, lambda texts: pa.array(self.score_texts(texts)), "double"
        )

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Compute `score` for an in-memory array of texts."""
        margins = self.plane.margins(Indicators.of(texts, self.plane.bits))
        return sigmoid(self.slope * margins + self.shift)


def train_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train on a bounded sample of labelled documents, excluding the holdout set.

    See `labelled.training_sample` for null and duplicate handling. Unless the sample has both
    classes, the model predicts a constant: the smoothed positive rate, or 0.5 for an empty sample.
    """
    sample_args = settings.max_documents, settings.max_bytes, settings.seed
    model = fit_quality(
        *training_sample(docs_df, labels_df, label_col, *sample_args), settings
    )
    release_memory()
    return model


def drop_low_quality(
    df: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose `text` scores at least `threshold`, preserving duplicates and all columns."""
    return df.filter(model.score() >= threshold)


def fit_quality(
    texts: pa.Array, good: np.ndarray, settings: QualitySettings
) -> QualityModel:
    """Fit and calibrate a quality model on in-memory texts."""
    indicators = Indicators.of(texts, settings.bucket_bits)
    good = good.astype(bool)
    release_memory()
    plane = _fit_hyperplane(indicators, good, settings)
    if good.all() or not good.any():
        return QualityModel(
            plane, 0.0, float(np.log((good.sum() + 1) / ((~good).sum() + 1)))
        )

    # Stratify the folds by assigning the rows of each class round-robin.
    fold_ids = np.argsort(np.argsort(good, kind="stable")) % settings.calibration_folds
    margins = np.zeros(len(good))
    for holdout_mask in (
        fold_ids == fold for fold in range(settings.calibration_folds)
    ):
        fold_model = _fit_hyperplane(
            indicators.rows(~holdout_mask), good[~holdout_mask], settings
        )
        margins[holdout_mask] = fold_model.margins(indicators.rows(holdout_mask))
    return QualityModel(plane, *_calibrate(margins, good))


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    num_features: int,
    settings: QualitySettings,
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept minimizing `0.5 * ||w||**2 + cost * sum(hinge losses)`.

    Each row is a sparse (distinct column indices, values) pair, and labels are +1 or -1. The
    intercept is modelled as a constant feature of 1.
    """
    weights = np.zeros(num_features)
    intercept = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [values @ values + 1 for _, values in rows]
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.max_epochs):
        max_update = 0.0
        for i in rng.permutation(len(rows)).tolist():
            columns, values = rows[i]
            gradient = labels[i] * (weights[columns] @ values + intercept) - 1
            delta = (
                min(max(duals[i] - gradient / hessian_diag[i], 0), settings.cost)
                - duals[i]
            )
            if delta:
                duals[i] += delta
                weights[columns] += delta * labels[i] * values
                intercept += delta * labels[i]
                max_update = max(max_update, abs(delta) * hessian_diag[i])
        if max_update < settings.tolerance:
            break
    return weights, float(intercept)


def _fit_hyperplane(
    texts: Indicators, good: np.ndarray, settings: QualitySettings
) -> Hyperplane:
    num_buckets = 1 << settings.bucket_bits
    doc_freq = np.bincount(texts.buckets, minlength=num_buckets)
    buckets = np.flatnonzero(doc_freq >= settings.min_documents)
    neg_doc_freq = np.bincount(texts.rows(~good).buckets, minlength=num_buckets)[
        buckets
    ]
    p = doc_freq[buckets] - neg_doc_freq + settings.smoothing
    q = neg_doc_freq + settings.smoothing
    ratios = np.log(p * q.sum() / (q * p.sum()))

    columns, values, lengths = _normalised_features(
        texts, buckets, ratios, settings.bucket_bits
    )
    spans = map(slice, runs.starts(lengths), np.cumsum(lengths))
    rows = [(columns[span], values[span]) for span in spans]
    params = dual_coordinate_descent(
        rows, np.where(good, 1.0, -1.0), len(buckets), settings
    )
    return Hyperplane(settings.bucket_bits, buckets, ratios, *params)


def _normalised_features(
    texts: Indicators, buckets: np.ndarray, ratios: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (columns, values, row lengths), L2-normalised to remove text length bias."""
    bucket_to_column = np.full(1 << bits, -1, np.int32)
    bucket_to_column[buckets] = np.arange(len(buckets))
    columns = bucket_to_column[texts.buckets]
    columns, lengths = columns[columns >= 0], runs.sums(columns >= 0, texts.lengths)
    values = ratios[columns]
    norms = np.sqrt(runs.sums(values**2, lengths) + 1)
    return columns, values / np.repeat(norms, lengths), lengths


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, clipping Newton steps for stability."""
    targets = np.where(
        good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2)
    )
    design = np.stack([margins, np.ones(len(good))])
    params = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(params @ design)
        hessian = design * probs * (1 - probs) @ design.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design @ (targets - probs))
        params += step / max(1.0, np.abs(step).max())
    return float(params[0]), float(params[1])


def _ngram_buckets(words: Words, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hash buckets, flattened, and the bucket count per text."""
    lowered = Words(pc.utf8_lower(words.vocabulary), words.codes, words.counts)
    keys = []
    for unigrams, orders in (
        (lowered.hashes(), _WORD_ORDERS),
        (_word_shape_hashes(words), _SHAPE_ORDERS),
    ):
        for n in orders:
            hashes, counts = ngram_hashes(unigrams, words.counts, n)
            keys.append(
                (runs.owners(counts) << bits)
                | (hashes.view(np.int64) & ((1 << bits) - 1))
            )
    sorted_keys = np.sort(np.concatenate(keys))
    sorted_keys = sorted_keys[runs.change_mask(sorted_keys)]
    lengths = np.bincount(sorted_keys >> bits, minlength=len(words.counts))
    return (sorted_keys & ((1 << bits) - 1)).astype(np.int32), lengths


def _word_shape_hashes(words: Words) -> np.ndarray:
    """Hash each word's case, leading/trailing punctuation or digit, and consecutive-repeat flag."""
    vocabulary = words.vocabulary
    shape = np.zeros(len(vocabulary), np.int64)
    for case_predicate in (pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_title):
        shape = 2 * shape + case_predicate(vocabulary).to_numpy(zero_copy_only=False)
    for start, stop in ((0, 1), (-1, None)):
        character = pc.utf8_slice_codeunits(vocabulary, start, stop)
        shape = (
            64 * shape
            + pc.index_in(character, _PUNCTUATION_AND_DIGITS).fill_null(63).to_numpy()
        )
    is_repeat = ~runs.change_mask(words.codes)
    is_repeat[runs.starts(words.counts)[words.counts > 0]] = False
    return mix64(2 * shape[words.codes] + is_repeat)
