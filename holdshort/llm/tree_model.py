"""Tree-structured conditional random field (CRF) with exact sum-product inference.

Each node takes one of a small number of states. The log-potential between a node and its parent is
a matrix over their states, computed as the sum of the weight matrices of the node's features. Roots
have a virtual parent fixed in state 0. Trees are processed in batches, one depth level at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from holdshort.llm import runs
from holdshort.llm.descent import Adam


@dataclass(frozen=True)
class Forest:
    """A batch of trees as flat arrays: each node's parent (-1 for roots), depth and features.

    Every node has at least one feature, and its features are stored contiguously.
    """

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray
    features_per_node: np.ndarray

    def levels(self) -> list[np.ndarray]:
        """Return node indices grouped by depth, starting with the roots."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, np.cumsum(np.bincount(self.depths))[:-1])


def pair_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Compute P(parent state, node state | features) for every node."""
    log_potentials = np.add.reduceat(
        weights[forest.features], runs.starts(forest.features_per_node)
    )
    levels = forest.levels()
    num_states = weights.shape[1]
    # The extra row, at index -1, represents the virtual parent of the roots.
    upward_messages = np.zeros((len(log_potentials) + 1, num_states))
    conditionals = np.empty_like(log_potentials)
    for nodes in reversed(levels):
        subtree_scores = log_potentials[nodes] + upward_messages[nodes, None, :]
        message = np.logaddexp.reduce(subtree_scores, axis=2)
        conditionals[nodes] = np.exp(subtree_scores - message[:, :, None])
        np.add.at(upward_messages, forest.parents[nodes], message)

    beliefs = np.zeros_like(upward_messages)
    joint = np.empty_like(log_potentials)
    beliefs[-1, 0] = 1
    for nodes in levels:
        joint[nodes] = beliefs[forest.parents[nodes], :, None] * conditionals[nodes]
        beliefs[nodes] = joint[nodes].sum(axis=1)
    return joint


def fit_weights(
    batches: Sequence[tuple[Forest, np.ndarray]],
    shape: tuple[int, int, int],
    epochs: int = 20,
    learning_rate: float = 0.3,
    l2_penalty: float = 0.03,
) -> np.ndarray:
    """Fit weights of shape (features, states, states) by regularised maximum likelihood.

    Each batch is a forest and its node labels. `l2_penalty` is the precision of a Gaussian prior on
    each weight.
    """
    weights = np.zeros(shape)
    total_steps = epochs * len(batches)
    optimizer = Adam({"tables": weights})
    for step, (forest, labels) in enumerate([*batches] * epochs):
        residuals = pair_marginals(forest, weights)
        residuals[
            np.arange(len(labels)), np.append(labels, 0)[forest.parents], labels
        ] -= 1
        feature_residuals = np.repeat(
            residuals.reshape(len(labels), -1).T, forest.features_per_node, axis=1
        )
        pair_gradients = [
            np.bincount(forest.features, row, shape[0]) for row in feature_residuals
        ]
        gradient = (
            np.stack(pair_gradients, axis=1).reshape(shape)
            + l2_penalty / len(batches) * weights
        )
        optimizer.step({"tables": gradient}, learning_rate * (1 - step / total_steps))
    return weights
