"""Train feature embeddings whose sums rank a task's examples the way their target vectors do.

For each text, the similarities to a batch's target vectors define a distribution over that batch.
The loss is the KL divergence between the target and predicted distributions (ListNet; Cao et al.
2007), plus a small squared-error term that preserves the cosine values themselves as well as their
order.
"""

import numpy as np

from ticketloom.kernels.batches import expand_ranges

_BATCH_ROWS, _PASSES = 128, 3
_TEMPERATURE = 0.25
_RANKING_SHARE = 0.8
_RATE = 0.05
# Clip each text's feature weights to this norm so that long texts, such as logs, do not dominate.
_MAX_NORM = 8.0


def ranking_loss(
    predicted: np.ndarray, targets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the total batch loss and its gradient with respect to the predicted vectors."""

    def compute_log_probs(vectors: np.ndarray) -> np.ndarray:
        logits = vectors @ targets.T / _TEMPERATURE
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    log_probs = compute_log_probs(predicted)
    target_log_probs = compute_log_probs(targets)
    error = predicted - targets
    divergence = _TEMPERATURE * np.sum(
        np.exp(target_log_probs) * (target_log_probs - log_probs)
    )
    loss = _RANKING_SHARE * divergence + (1 - _RANKING_SHARE) * np.sum(error**2) / 2
    ranking_gradient = (np.exp(log_probs) - np.exp(target_log_probs)) @ targets
    return float(loss), _RANKING_SHARE * ranking_gradient + (1 - _RANKING_SHARE) * error


def run_adagrad(
    state: np.ndarray,
    feature_weights: np.ndarray,
    dropout_rates: np.ndarray,
    feature_ids: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
    rng: np.random.Generator,
) -> float:
    """Update ``state`` in place with a few AdaGrad epochs and return the last epoch's total loss.

    Args:
        state: One row per feature: its embedding, followed by the sum of its squared gradients.
        feature_weights: The weight of each feature in a text.
        dropout_rates: The probability of dropping each feature from a step, so that the model does
            not rely on it too heavily.
        feature_ids: The concatenated features of all texts. Text i starts at ``offsets[i]``.
        targets: The target unit vector of each text.
    """
    for _ in range(_PASSES):
        epoch_loss = 0.0
        for rows in np.array_split(
            rng.permutation(len(targets)), -(-len(targets) // _BATCH_ROWS)
        ):
            entry, row = expand_ranges(offsets, rows)
            keep_mask = rng.random(len(entry)) >= dropout_rates[feature_ids[entry]]
            active_ids, column = np.unique(
                feature_ids[entry[keep_mask]], return_inverse=True
            )
            inputs = np.zeros((len(rows), len(active_ids)), np.float32)
            inputs[row[keep_mask], column] = feature_weights[active_ids][column]
            inputs /= np.maximum(
                np.linalg.norm(inputs, axis=1, keepdims=True) / _MAX_NORM, 1
            )

            loss, output_gradient = ranking_loss(
                inputs @ state[active_ids, :-1], targets[rows]
            )
            gradient = inputs.T @ output_gradient
            state[active_ids, -1] += np.einsum("ij,ij->i", gradient, gradient)
            state[active_ids, :-1] -= (
                _RATE * gradient / np.sqrt(1 + state[active_ids, -1:])
            )
            epoch_loss += loss
    return epoch_loss
