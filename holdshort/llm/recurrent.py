"""A bidirectional GRU with attention pooling, including its backward pass.

Arrays have shape (step, feature, sequence), so every operation is vectorised across sequences. Both
directions are computed together, stacked on an axis of length 2 before the feature axis.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from holdshort.llm.descent import sigmoid


class Trace(NamedTuple):
    """Activations cached by the forward pass; `logits` has one entry per sequence."""

    inputs: np.ndarray
    present: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


@dataclass(frozen=True)
class AttentionGru:
    """A bidirectional GRU that attention-pools its hidden states into one logit per sequence."""

    weights: dict[str, np.ndarray]

    @classmethod
    def random(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> "AttentionGru":
        """Create a randomly initialised network for inputs with `input_size` features."""
        weights = {
            "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
            "recurrent": rng.normal(
                0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
            ),
            "bias": np.zeros((2, 3 * hidden_size, 1)),
            "query": np.zeros(2 * hidden_size),
            "output": rng.normal(0, 0.1, 2 * hidden_size),
            "intercept": np.zeros(1),
        }
        return cls({name: array.astype(np.float32) for name, array in weights.items()})

    def forward(self, inputs: np.ndarray, is_valid: np.ndarray) -> Trace:
        """Run the forward pass on sequences of at least one step.

        `is_valid` has shape (step, sequence) and is false at padded positions.
        """
        w = self.weights
        n_hidden = self.weights["recurrent"].shape[2]
        inputs, mask = _stack_bidirectional(inputs), _stack_bidirectional(
            is_valid.astype(inputs.dtype)[:, None]
        )
        state = np.zeros((2, n_hidden, inputs.shape[-1]), inputs.dtype)
        states = np.empty((len(inputs), 2 * n_hidden, inputs.shape[-1]), inputs.dtype)
        cache = []
        for step, step_input in enumerate(inputs):
            input_proj = w["input"] @ step_input + w["bias"]
            state_proj = w["recurrent"] @ state
            gates = sigmoid(input_proj[:, n_hidden:] + state_proj[:, n_hidden:])
            # Zero the update gate at padded positions so the hidden state stays unchanged.
            update = gates[:, :n_hidden] * mask[step]
            reset = gates[:, n_hidden:]
            candidate = np.tanh(
                input_proj[:, :n_hidden] + reset * state_proj[:, :n_hidden]
            )
            cache.append((state, update, reset, candidate, state_proj[:, :n_hidden]))
            state = state + update * (candidate - state)
            states[step, :n_hidden], states[-1 - step, n_hidden:] = state

        scores = np.where(is_valid, w["query"] @ states, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("ts,tfs->fs", attention, states)
        logits = w["output"] @ pooled + w["intercept"]
        return Trace(inputs, is_valid, cache, states, attention, pooled, logits)

    def backward(
        self, trace: Trace, d_logits: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Backpropagate the loss gradient `d_logits` and return the weight and input gradients."""
        w = self.weights
        n_hidden = self.weights["recurrent"].shape[2]
        d_scores = (
            trace.attention * d_logits * (w["output"] @ (trace.states - trace.pooled))
        )
        d_states = (trace.attention * d_logits)[:, None] * w["output"][:, None]
        d_states += d_scores[:, None] * w["query"][:, None]
        d_outputs = np.stack(
            [d_states[:, :n_hidden], d_states[::-1, n_hidden:]], axis=1
        )

        d_state = 0
        d_recurrent = np.zeros_like(w["recurrent"])
        d_input_proj = []
        for d_output, step_cache in zip(
            d_outputs[::-1], reversed(trace.steps), strict=True
        ):
            state, update, reset, candidate, state_proj = step_cache
            d_state = d_state + d_output
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - state) * update * (1 - update)
            d_reset = d_candidate * state_proj * reset * (1 - reset)
            d_input_proj.append(
                np.concatenate([d_candidate, d_update, d_reset], axis=1)
            )
            d_state_proj = np.concatenate(
                [d_candidate * reset, d_update, d_reset], axis=1
            )
            d_recurrent += d_state_proj @ state.mT
            d_state = d_state * (1 - update) + w["recurrent"].mT @ d_state_proj
        d_input_proj = np.stack(d_input_proj[::-1])

        gradients = {
            "input": (d_input_proj @ trace.inputs.mT).sum(axis=0),
            "recurrent": d_recurrent,
            "bias": d_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
            "query": np.einsum("ts,tfs->f", d_scores, trace.states),
            "output": trace.pooled @ d_logits,
            "intercept": d_logits.sum(keepdims=True),
        }
        d_inputs = w["input"].mT @ d_input_proj
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


def _stack_bidirectional(steps: np.ndarray) -> np.ndarray:
    return np.stack([steps, steps[::-1]], axis=1)
