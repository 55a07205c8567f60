"""A bidirectional GRU with attention pooling that outputs one logit per window of vectors.

Arrays are laid out as (step, direction, feature, window), so each time step is vectorized across
windows and both directions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tickerloom.llm.batches import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Return random weights, with rows ordered as update gate, reset gate and candidate state."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"bias": np.zeros((2, 3 * hidden_size, 1)), "output_bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass(NamedTuple):
    """The ``logits`` of a forward pass and the activations cached for the backward pass."""

    logits: np.ndarray
    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, keep: bool = False
) -> ForwardPass:
    """Run the forward pass on inputs of shape (step, window, feature).

    Only steps where ``mask`` is true are attended to. ``keep`` caches the gate activations of every
    step for :func:`backward`.
    """
    seq_len, batch_size, _ = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    states = np.empty((seq_len, 2, hidden_size, batch_size), inputs.dtype)
    state, steps = np.zeros_like(states[0]), []
    for step in range(seq_len):
        input_proj = weights["input"] @ inputs[[step, -1 - step]].transpose(0, 2, 1)
        input_proj += weights["bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        hidden_proj = hidden_proj[:, -hidden_size:]
        candidate = np.tanh(input_proj[:, -hidden_size:] + reset * hidden_proj)
        if keep:
            steps.append((state, update, reset, hidden_proj, candidate))
        state = state + update * (candidate - state)
        states[step, 0], states[-1 - step, 1] = state
    states = states.reshape(seq_len, 2 * hidden_size, batch_size)
    scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (weights["output"] @ states)).sum(axis=0) + weights[
        "output_bias"
    ]
    return ForwardPass(logits, inputs, steps, states, attention)


def backward(
    weights: Weights, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the weight and input gradients."""
    seq_len, batch_size, _ = cache.inputs.shape
    values = weights["output"] @ cache.states
    d_values = cache.attention * d_logits
    d_scores = d_values * (values - (cache.attention * values).sum(axis=0))
    d_states = weights["output"][:, None] * d_values[:, None]
    d_states += weights["attention"][:, None] * d_scores[:, None]
    d_states = d_states.reshape(seq_len, 2, -1, batch_size)
    d_states = np.stack([d_states[:, 0], d_states[::-1, 1]], axis=1)

    d_input_proj = np.empty(
        (seq_len, *weights["input"].shape[:2], batch_size), d_states.dtype
    )
    d_recurrent = np.zeros_like(weights["recurrent"])
    d_state = 0
    for step in reversed(range(seq_len)):
        prev_state, update, reset, hidden_proj, candidate = cache.steps[step]
        d_state = d_state + d_states[step]
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_candidate = d_state * update * (1 - candidate**2)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_input_proj[step] = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        d_recurrent += d_hidden_proj @ prev_state.transpose(0, 2, 1)
        d_state = (
            d_state * (1 - update)
            + weights["recurrent"].transpose(0, 2, 1) @ d_hidden_proj
        )

    gradients = {
        "input": (
            d_input_proj @ np.stack([cache.inputs, cache.inputs[::-1]], axis=1)
        ).sum(axis=0),
        "recurrent": d_recurrent,
        "bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("sw,sfw->f", d_scores, cache.states),
        "output": np.einsum("sw,sfw->f", d_values, cache.states),
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_inputs = d_input_proj.transpose(0, 1, 3, 2) @ weights["input"]
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer with the standard decay rates. Updates weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape)) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step."""
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
