"""Main text extraction from web pages, using a graphical model over the DOM tree.

Each node is classified as an article wrapper, article content or boilerplate. Local features alone
are ambiguous: a two-word paragraph resembles a menu item, and a reader's comment resembles prose.
Message passing up and down the tree adds context from the rest of the page; see `tree_model`.
"""

import functools
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, octet_length, xxhash64

from holdshort.llm import dom
from holdshort.llm.page_parts import PARTS
from holdshort.llm.tree_model import Forest, fit_weights, pair_marginals
from holdshort.llm.workers import map_texts

WRAPPER, CONTENT, BOILERPLATE = STATES = range(3)
_BUCKETS = 1 << 14
_PAGES_PER_STEP = 100
_SLICE_BYTES = 1 << 20
# Splits a class or id such as `sideBar-left_2` into its words.
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(frozen=True)
class ExtractionModel:
    """Main text extraction model with a table of potentials for each hashed feature."""

    weights: np.ndarray

    def main_text(self, html: Column | str = "html") -> Column:
        """Return the text blocks with content probability above 0.5, one per line in page order."""

        def extract(pages: pa.Array) -> pa.Array:
            return pa.array(self.main_texts(pages.to_pylist()), pa.string())

        return map_texts(html, extract, "string", _SLICE_BYTES)

    def main_texts(self, pages: Sequence[str]) -> list[str]:
        """Extract the main text of in-memory pages; see `main_text`."""
        return [
            "\n".join(text for text, prob in blocks if prob > 0.5)
            for blocks in self.block_marginals(pages)
        ]

    def block_marginals(self, pages: Sequence[str]) -> list[list[tuple[str, float]]]:
        """Return each page's text blocks with their content probabilities. Needs at least one page."""
        trees = [dom.parse(html) for html in pages]
        joint = pair_marginals(_build_forest(trees, _features), self.weights)
        content_probs = iter(joint[:, :, CONTENT].sum(axis=1).tolist())
        return [
            [
                (node.text, prob)
                for node, prob in zip(nodes, content_probs, strict=False)
                if node.text
            ]
            for nodes in trees
        ]


def extract_main_text(pages: DataFrame, model: ExtractionModel) -> DataFrame:
    """Add the main `text` extracted from the full `html`, and its code point count as `n_chars`.

    Null, empty and boilerplate-only pages produce empty text. All rows are preserved, and existing
    columns with the same names are overwritten.
    """
    extracted = pages.withColumn("text", model.main_text("html"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def train_extraction(
    labelled: DataFrame, max_pages: int = 2000, max_bytes: int = 32 << 20, seed: int = 7
) -> ExtractionModel:
    """Train a model on rows of `html` and the expected main `text`, with one block per line.

    Uses a seeded sample capped at `max_pages` pages and `max_bytes`. Rows with a null in either
    column are ignored. A model trained on no pages classifies nothing as content.
    """
    sample_key = xxhash64(lit(seed), "html", "text")
    cumulative_bytes = F.sum(octet_length("html") + octet_length("text")).over(
        Window.orderBy(sample_key)
    )
    sample = (
        labelled.select("html", "text").dropna().orderBy(sample_key).limit(max_pages)
    )
    sample = (
        sample.withColumn("spent", cumulative_bytes)
        .filter(col("spent") <= max_bytes)
        .drop("spent")
    )
    return fit_extraction(sample.collect())


def fit_extraction(examples: Sequence[tuple[str, str]]) -> ExtractionModel:
    """Train a model on in-memory (HTML, main text) pairs."""
    batches = []
    for start in range(0, len(examples), _PAGES_PER_STEP):
        batch_examples = examples[start : start + _PAGES_PER_STEP]
        pages = [(dom.parse(html), text) for html, text in batch_examples]
        states = np.concatenate([_label_nodes(nodes, text) for nodes, text in pages])
        trees = [nodes for nodes, _ in pages]
        # Include each page twice so the model also learns to classify from tags and names alone.
        batches += [
            (_build_forest(trees, feature_fn), states)
            for feature_fn in (_markup_features, _features)
        ]
    return ExtractionModel(fit_weights(batches, (_BUCKETS, len(STATES), len(STATES))))


def _label_nodes(nodes: list[dom.Node], text: str) -> list[int]:
    """Label each node as wrapper, content or boilerplate.

    The article root is the innermost element containing all blocks that match a line of `text`.
    """
    leaves = [index for index, node in enumerate(nodes) if node.text]
    blocks = [nodes[index].text for index in leaves]
    match_counts = [0] * len(nodes)
    for match in SequenceMatcher(
        None, blocks, text.split("\n"), False
    ).get_matching_blocks():
        for index in leaves[match.a : match.a + match.size]:
            match_counts[index] = 1
    match_counts = _subtree_sums(nodes, match_counts)
    if not match_counts[0]:
        return [WRAPPER] + [BOILERPLATE] * (len(nodes) - 1)
    article_root = max(
        i
        for i, node in enumerate(nodes)
        if match_counts[i] == match_counts[0] and not node.text
    )
    return [
        (WRAPPER if index < article_root else CONTENT) if count else BOILERPLATE
        for index, count in enumerate(match_counts)
    ]


def _build_forest(
    trees: list[list[dom.Node]], feature_fn: Callable[[list[dom.Node]], list]
) -> Forest:
    parents, depths, features = [], [], []
    for nodes in trees:
        offset = len(parents)
        parents += [-1, *(offset + node.parent for node in nodes[1:])]
        depths += [node.depth for node in nodes]
        features += feature_fn(nodes)
    flat_features = np.fromiter(chain.from_iterable(features), np.int64)
    return Forest(
        np.array(parents),
        np.array(depths),
        flat_features,
        np.array([*map(len, features)]),
    )


def _markup_features(nodes: list[dom.Node]) -> list[tuple[int, ...]]:
    """Return only the tag and class/id name features of each node."""
    return [
        _tag_features(node.tag, size="unknown") + _name_features(node.names)
        for node in nodes
    ]


def _features(nodes: list[dom.Node]) -> list[tuple[int, ...]]:
    """Return each node's tag and name features, plus text and link statistics for its subtree."""
    text_lengths = _subtree_sums(nodes, [len(node.text) for node in nodes])
    prose_lengths = _subtree_sums(
        nodes, [len(node.text) - node.linked for node in nodes]
    )
    h1_counts = _subtree_sums(nodes, [node.tag == "h1" for node in nodes])
    child_counts = Counter(node.parent for node in nodes)
    features = []
    h1_position = "later" if h1_counts[0] else "nowhere"
    for node, text_len, prose_len, h1_count in zip(
        nodes, text_lengths, prose_lengths, h1_counts, strict=True
    ):
        tag_features = _tag_features(
            node.tag,
            size=text_len and min(max(text_len.bit_length() // 2, 2), 6),
            link_share=4 * (text_len - prose_len) // max(text_len, 1),
            page_share=5 * prose_len // (prose_lengths[0] + 1),
            headline="inside" if h1_count else h1_position,
            siblings=min(child_counts[node.parent].bit_length() // 2, 3),
        )
        features.append(tag_features + _name_features(node.names))
        h1_position = "earlier" if node.tag == "h1" else h1_position
    return features


@functools.cache
def _tag_features(tag: str, **measures: int | str) -> tuple[int, ...]:
    node_type = "text" if tag == dom.TEXT else "element"
    measure_features = (
        f"{node_type} {name}={value}" for name, value in measures.items()
    )
    return _hash_features([node_type, f"<{tag}>", *measure_features])


@functools.lru_cache(maxsize=1 << 14)
def _name_features(names: str) -> tuple[int, ...]:
    """Return features for the words in a class or id and the page parts they typically indicate."""
    stems = _stems(names)
    part_features = [
        f"part={part}"
        for part, (_, keywords) in PARTS.items()
        if stems & _stems(keywords)
    ]
    return _hash_features([*part_features, *(f"name={stem}" for stem in sorted(stems))])


@functools.lru_cache(maxsize=1 << 14)
def _stems(names: str) -> set[str]:
    """Split names into lowercase words and strip any plural "s" suffix."""
    return {word.lower().removesuffix("s") for word in _NAME_WORD.findall(names)}


def _hash_features(features: Iterable[str]) -> tuple[int, ...]:
    return tuple(zlib.crc32(feature.encode()) % _BUCKETS for feature in features)


def _subtree_sums(nodes: list[dom.Node], values: list[int]) -> list[int]:
    for index in range(len(nodes) - 1, 0, -1):
        values[nodes[index].parent] += values[index]
    return values
