"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Arrays are laid out as (step, direction, feature, window), so that both directions are computed in
one matrix multiplication and every gate is a contiguous block.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise weights for ``input_size`` features and ``hidden_size`` units per direction."""

    def init_matrix(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": init_matrix(2, 3 * hidden_size, input_size),
        "recurrent": init_matrix(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": init_matrix(hidden_size, 2 * hidden_size),
        "query": init_matrix(1, hidden_size),
        "output": init_matrix(1, 2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(weights: Weights, x: np.ndarray, cache: dict | None = None) -> np.ndarray:
    """Return one logit per window of ``x``, which has shape (step, window, feature).

    If ``cache`` is given, it is filled with the activations needed by ``backward``.
    """
    n_steps, n_windows, _ = x.shape
    hidden_size = weights["recurrent"].shape[2]
    states = np.empty((n_steps, 2 * hidden_size, n_windows), x.dtype)
    state = np.zeros((2, hidden_size, n_windows), x.dtype)
    history = []
    for step in range(n_steps):
        input_proj = weights["input"] @ x[[step, -1 - step]].mT
        input_proj += weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = _sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, 2 * hidden_size :] + reset * hidden_proj[:, 2 * hidden_size :]
        )
        if cache is not None:
            history.append((state, gates, hidden_proj[:, 2 * hidden_size :], candidate))
        state = state + update * (candidate - state)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state

    keys = np.tanh(weights["attention"] @ states)
    attention = weights["query"] @ keys
    attention = np.exp(attention - attention.max(axis=0))
    attention /= attention.sum(axis=0)
    values = weights["output"] @ states
    if cache is not None:
        cache.update(
            x=x, history=history, states=states, keys=keys, attention=attention
        )
    return (attention * values).sum(axis=0)[0] + weights["output_bias"]


def backward(
    weights: Weights, cache: dict, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the weight and input gradients."""
    x, states, keys, attention = (
        cache[name] for name in ("x", "states", "keys", "attention")
    )
    hidden_size = weights["recurrent"].shape[2]
    grads = {name: np.zeros_like(value) for name, value in weights.items()}

    values = weights["output"] @ states
    d_values = attention * d_logits
    d_scores = d_values * (values - (attention * values).sum(axis=0))
    d_keys = weights["query"].T * d_scores * (1 - keys**2)
    d_states = weights["output"].T * d_values + weights["attention"].T @ d_keys
    grads["output_bias"] += d_logits.sum()
    grads["output"] = (d_values @ states.mT).sum(axis=0)
    grads["query"] = (d_scores @ keys.mT).sum(axis=0)
    grads["attention"] = (d_keys @ states.mT).sum(axis=0)

    d_x, d_state = np.zeros_like(x), 0
    for step, (state, gates, hidden_proj, candidate) in reversed(
        list(enumerate(cache["history"]))
    ):
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        d_state = d_state + np.stack(
            (d_states[step, :hidden_size], d_states[-1 - step, hidden_size:])
        )
        d_candidate = d_state * update * (1 - candidate**2)
        d_gates = np.concatenate(
            (d_state * (candidate - state), d_candidate * hidden_proj), axis=1
        )
        d_gates *= gates * (1 - gates)
        d_input_proj = np.concatenate((d_gates, d_candidate), axis=1)
        d_hidden_proj = np.concatenate((d_gates, d_candidate * reset), axis=1)
        grads["input"] += d_input_proj @ x[[step, -1 - step]]
        grads["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
        grads["recurrent"] += d_hidden_proj @ state.mT
        d_x_forward, d_x_reverse = d_input_proj.mT @ weights["input"]
        d_x[step] += d_x_forward
        d_x[-1 - step] += d_x_reverse
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
    return grads, d_x


class Adam:
    """Adam optimiser with per-parameter adaptive learning rates (Kingma and Ba 2015)."""

    def __init__(self, weights: Weights):
        self.weights, self.steps = weights, 0
        self.means = {name: np.zeros_like(value) for name, value in weights.items()}
        self.squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, grads: Weights, lr: float) -> None:
        """Update the weights in place."""
        self.steps += 1
        lr *= (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, grad in grads.items():
            self.means[name] += 0.1 * (grad - self.means[name])
            self.squares[name] += 0.001 * (grad**2 - self.squares[name])
            self.weights[name] -= (
                lr * self.means[name] / (np.sqrt(self.squares[name]) + 1e-8)
            )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values
