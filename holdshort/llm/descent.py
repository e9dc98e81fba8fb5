"""Shared utilities for models trained by gradient descent."""

from collections.abc import Mapping

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * logits) + 0.5


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates named weight arrays in place."""

    def __init__(self, weights: Mapping[str, np.ndarray]) -> None:
        self._weights, self._steps = weights, 0
        self._mean = {name: np.zeros_like(array) for name, array in weights.items()}
        self._square = {name: np.zeros_like(array) for name, array in weights.items()}

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        """Apply one Adam update to the weights using the given gradients."""
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            self._mean[name] += 0.1 * (gradient - self._mean[name])
            self._square[name] += 0.001 * (gradient**2 - self._square[name])
            self._weights[name] -= (
                step_size * self._mean[name] / (np.sqrt(self._square[name]) + 1e-8)
            )
