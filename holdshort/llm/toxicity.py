"""Document toxicity scoring with a recurrent network over overlapping word windows.

Each word's input is its word embedding concatenated with the sum of its character n-gram
embeddings, so unseen inflections of a known insult are still recognised. A document's score is the
maximum over its windows. Labels are per document, so each epoch trains on each document's
top-scoring window: the likely toxic span of a toxic one, or the hardest negative of a clean one.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from holdshort.llm import runs
from holdshort.llm.descent import Adam, sigmoid
from holdshort.llm.labelled import training_sample
from holdshort.llm.recurrent import AttentionGru
from holdshort.llm.words import Words, ngram_hashes, mix64, string_hashes
from holdshort.llm.workers import map_texts, release_memory, text_slices

THRESHOLD = 0.5
_CHARACTER_GRAM = 5
_BYTE_HASHES = mix64(np.arange(256))
_WINDOWS_PER_BATCH = 256
# Embedding initialisation: the log-likelihood ratio at which a word's frequency in toxic texts is
# significant among thousands of words, and the initial value for a definite toxicity indicator.
_SURPRISING, _SURE_EVIDENCE = 12.0, 3.0
_MIN_FREQUENCY = 3


@dataclass(frozen=True)
class ToxicitySettings:
    """Network, windowing and training hyperparameters.

    The training sample is capped at `max_documents` labelled documents and `max_bytes` of text.
    """

    window: int = 32
    stride: int = 24
    buckets: int = 1 << 19
    embedding: int = 4
    hidden: int = 12
    epochs: int = 3
    steps_per_epoch: int = 120
    batch: int = 64
    network_rate: float = 0.02
    embedding_rate: float = 0.3
    word_dropout: float = 0.2
    input_noise: float = 0.1
    max_documents: int = 8000
    max_bytes: int = 16 << 20
    seed: int = 7


@dataclass(frozen=True)
class _Windows:
    """Sliding windows of word codes; windows of short texts are padded with -1."""

    vocabulary: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, words: Words, settings: ToxicitySettings) -> "_Windows":
        max_start = np.maximum(words.counts - settings.window, 0)
        counts = -(-max_start // settings.stride) + (words.counts > 0)
        text_idx = runs.owners(counts)
        window_idx = runs.ranges(np.zeros_like(counts), counts)
        # Shift the last window back to align it with the end of the text.
        offsets = np.minimum(window_idx * settings.stride, max_start[text_idx])
        offsets = offsets + np.arange(settings.window)[:, None]
        codes = words.codes.take(
            runs.starts(words.counts)[text_idx] + offsets, mode="clip"
        )
        return cls(
            words.vocabulary,
            np.where(offsets < words.counts[text_idx], codes, -1),
            counts,
        )


@dataclass(frozen=True)
class _Spellings:
    """The word hash and character n-gram hashes of each word in a vocabulary."""

    words: np.ndarray
    grams: np.ndarray
    grams_per_word: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> "_Spellings":
        # Pad with spaces to mark word boundaries and give short words at least one n-gram.
        padded = pc.binary_join_element_wise("  ", vocabulary, "  ", "")
        lengths = pc.binary_length(padded).to_numpy()
        word_bytes = np.frombuffer(padded.buffers()[2] or b"", np.uint8, lengths.sum())
        ngrams = ngram_hashes(_BYTE_HASHES[word_bytes], lengths, _CHARACTER_GRAM)
        return cls(string_hashes(vocabulary), *ngrams)


@dataclass(frozen=True)
class _Embeddings:
    """A hashed embedding table with one vector per column; the last is for out-of-vocabulary keys.

    Each slot stores its full hash, so a bucket collision cannot give a clean word a toxic vector.
    """

    owners: np.ndarray
    vectors: np.ndarray

    @classmethod
    def starting(
        cls, hashes: np.ndarray, counts: np.ndarray, settings: ToxicitySettings
    ) -> "_Embeddings":
        """Initialise embeddings from `counts` in clean and toxic texts, skipping rare hashes.

        With random initialisation, the model overfits a few dozen toxic examples through their rare
        words. So a vector starts near 0 unless it is significantly overrepresented in toxic texts.
        """
        encoded = pa.array(hashes).dictionary_encode()
        hashes = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        counts = (
            np.stack([np.bincount(indices, label_counts) for label_counts in counts])
            + 1e-6
        )
        total = counts.sum(axis=0)
        prior = counts.sum(axis=1, keepdims=True) / max(counts.sum(), 1)
        log_likelihood_ratio = (counts * np.log(counts / total / prior)).sum(axis=0)
        excess = np.maximum(counts[1] / total - prior[1], 0) / prior[0]
        evidence = sigmoid(log_likelihood_ratio - _SURPRISING) * excess**4

        # Slot collisions are last-write-wins, so sort by evidence and break ties by frequency.
        order = np.lexsort((total, evidence.round(2)))
        order = order[total[order] >= _MIN_FREQUENCY]
        slots = hashes[order] % np.uint64(settings.buckets)
        slot_hashes = np.zeros(settings.buckets, np.uint64)
        vectors = np.zeros((settings.embedding, settings.buckets + 1), np.float32)
        slot_hashes[slots], vectors[0, slots] = (
            hashes[order],
            _SURE_EVIDENCE * evidence[order],
        )
        return cls(slot_hashes, vectors)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes % np.uint64(len(self.owners))).view(np.int64)
        return np.where(self.owners[slots] == hashes, slots, len(self.owners))


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier that feeds word and character n-gram embeddings to an attention GRU."""

    settings: ToxicitySettings
    words: _Embeddings
    grams: _Embeddings
    network: AttentionGru

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, or 0 if it is null or has no words."""
        return map_texts(
            text, lambda texts: pa.array(self.score_texts(texts)), "double"
        )

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Compute `score` for an in-memory Arrow array."""
        windows = _Windows.of(_normalise_words(texts), self.settings)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(
            max_logits, runs.owners(windows.per_text), self.window_logits(windows)
        )
        return sigmoid(max_logits)

    def window_logits(self, windows: _Windows) -> np.ndarray:
        """Return the toxicity logit of each window."""
        vectors = self.embed(_Spellings.of(windows.vocabulary))
        logits = np.empty(windows.codes.shape[1])
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            codes = windows.codes[:, batch]
            logits[batch] = self.network.forward(
                vectors.take(codes, axis=0).mT, codes >= 0
            ).logits
        return logits

    def embed(self, features: _Spellings) -> np.ndarray:
        """Return the network's input vector for each word."""
        word_vectors = self.words.vectors[:, self.words.slots(features.words)]
        slots = self.grams.slots(features.grams)
        ngram_sums = [
            runs.sums(row[slots], features.grams_per_word) for row in self.grams.vectors
        ]
        return np.tanh(np.stack([*word_vectors, *ngram_sums], axis=1))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a model on a bounded sample of labelled documents, excluding the holdout set.

    See `labelled.training_sample` for null and duplicate handling. Unless the sample has both a
    toxic and a clean text with words, the model scores every text as nearly 0.
    """
    sample_args = settings.max_documents, settings.max_bytes, settings.seed
    model = fit_toxicity(*training_sample(docs, labels, label, *sample_args), settings)
    release_memory()
    return model


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows whose `text` scores below `threshold`, keeping duplicates and all columns."""
    return docs.filter(model.score() < threshold)


def fit_toxicity(
    texts: pa.Array, toxic: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    """Train a model on in-memory texts."""
    rng = np.random.default_rng(settings.seed)
    network = AttentionGru.random(2 * settings.embedding, settings.hidden, rng)
    chunks = [_normalise_words(texts[row_slice]) for row_slice in text_slices(texts)]
    model = ToxicityModel(
        settings, *_init_embeddings(*_uses(chunks, toxic), settings), network
    )
    release_memory()
    targets = toxic[np.concatenate([words.counts for words in chunks]) > 0]
    if len(set(targets)) < 2:
        network.weights["intercept"][:] = -20
        return model

    window_chunks = [_Windows.of(words, settings) for words in chunks]
    optimizer = Adam(network.weights)
    n_steps = settings.epochs * settings.steps_per_epoch
    class_indices = [np.flatnonzero(targets == target) for target in (0, 1)]
    for step in range(n_steps):
        if step % settings.steps_per_epoch == 0:
            top_windows = _top_scoring_windows(model, window_chunks, trained=step > 0)
        batch = np.concatenate(
            [rng.choice(idx, settings.batch // 2) for idx in class_indices]
        )
        _train_step(
            model,
            optimizer,
            top_windows,
            batch,
            targets[batch],
            1 - step / n_steps,
            rng,
        )
    # Training batches were class-balanced, so correct the intercept for the sample's class prior.
    network.weights["intercept"] += np.log(
        len(class_indices[1]) / len(class_indices[0])
    )
    return model


def _normalise_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words with surrounding punctuation stripped."""
    words = Words.of(texts.cast(pa.string()))
    return words.respelled(
        pc.ascii_trim(pc.utf8_lower(words.vocabulary), string.punctuation)
    )


def _uses(chunks: list[Words], toxic: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the merged vocabulary and each word's counts in clean and toxic texts.

    A word counts once per distinct preceding word, so duplicate lines and documents do not inflate
    the counts.
    """
    vocabulary = pa.concat_arrays([words.vocabulary for words in chunks])
    starts = runs.starts(np.array([len(words.vocabulary) for words in chunks]))
    codes = np.concatenate(
        [words.codes + start for words, start in zip(chunks, starts, strict=True)]
    )
    counts = np.concatenate([words.counts for words in chunks])
    words = Words(vocabulary, codes, counts).respelled(vocabulary)
    n_vocab, freqs = len(words.vocabulary), []
    for label in (0, 1):
        codes = words.codes[np.repeat(toxic == label, counts)]
        bigrams = np.roll(codes, 1) * np.int64(n_vocab) + codes
        bigrams.sort()
        freqs.append(
            np.bincount(bigrams[runs.change_mask(bigrams)] % n_vocab, minlength=n_vocab)
        )
    return words.vocabulary, np.array(freqs, np.int32)


def _init_embeddings(
    vocabulary: pa.Array, word_counts: np.ndarray, settings: ToxicitySettings
) -> tuple[_Embeddings, _Embeddings]:
    release_memory()
    features = _Spellings.of(vocabulary)
    ngram_counts = np.repeat(word_counts, features.grams_per_word, axis=1)
    word_embeddings = _Embeddings.starting(features.words, word_counts, settings)
    return word_embeddings, _Embeddings.starting(features.grams, ngram_counts, settings)


def _top_scoring_windows(
    model: ToxicityModel, chunks: list[_Windows], trained: bool
) -> _Windows:
    """Select each text's top-scoring window, ranking by the initial embeddings if untrained."""
    selected, vocab_offset = [], 0
    for windows in chunks:
        if trained:
            scores = model.window_logits(windows)
        else:
            evidence = model.embed(_Spellings.of(windows.vocabulary))
            scores = np.append(evidence.sum(axis=1), 0)[windows.codes].max(axis=0)
        ranked = np.lexsort((-scores, runs.owners(windows.per_text)))
        codes = windows.codes[
            :, ranked[runs.starts(windows.per_text)[windows.per_text > 0]]
        ]
        selected.append(np.where(codes < 0, -1, codes + vocab_offset))
        vocab_offset += len(windows.vocabulary)
    codes = np.concatenate(selected, axis=1)
    vocabulary = pa.concat_arrays([windows.vocabulary for windows in chunks])
    return _Windows(vocabulary, codes, np.ones(codes.shape[1], np.int64))


def _train_step(
    model: ToxicityModel,
    optimizer: Adam,
    windows: _Windows,
    batch: np.ndarray,
    targets: np.ndarray,
    lr_scale: float,
    rng: np.random.Generator,
) -> None:
    """Update the network and both embedding tables by one gradient step on the logistic loss."""
    settings = model.settings
    codes = windows.codes[:, batch]
    unique_codes, local_codes = np.unique(np.maximum(codes, 0), return_inverse=True)
    features = _Spellings.of(windows.vocabulary.take(unique_codes))
    # Word dropout: treat some words as unknown so the network learns to use their n-grams alone.
    dropout_mask = rng.random(len(unique_codes)) < settings.word_dropout
    features = replace(
        features, words=np.where(dropout_mask, ~features.words, features.words)
    )
    vectors = model.embed(features)
    inputs = vectors[local_codes].mT
    noise = settings.input_noise * rng.standard_normal(inputs.shape, np.float32)
    trace = model.network.forward(inputs + noise, codes >= 0)
    d_logits = ((sigmoid(trace.logits) - targets) / len(batch)).astype(np.float32)
    gradients, d_inputs = model.network.backward(trace, d_logits)
    optimizer.step(gradients, lr_scale * settings.network_rate)

    d_vectors = np.zeros((len(unique_codes), 2 * settings.embedding), np.float32)
    np.add.at(d_vectors, local_codes, d_inputs.mT)
    d_vectors *= 1 - vectors**2
    word_delta, subword_delta = np.split(
        -lr_scale * settings.embedding_rate * d_vectors, 2, axis=1
    )
    per_ngram_delta = np.repeat(subword_delta, features.grams_per_word, axis=0)
    np.add.at(model.words.vectors.T, model.words.slots(features.words), word_delta)
    np.add.at(model.grams.vectors.T, model.grams.slots(features.grams), per_ngram_delta)
    # Zero the out-of-vocabulary n-gram vector so an unseen suffix cannot outweigh a known stem.
    model.grams.vectors[:, -1] = 0
