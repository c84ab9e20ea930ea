"""NumPy implementation of a bidirectional LSTM for sequence labelling, including training.

Sequences are packed consecutively into the rows of a matrix without padding, and each time step
processes only the sequences that are still active. An element's logit is computed from its own
embedding and the hidden states of both directions, so it depends on the whole sequence.
"""

from collections.abc import Sequence

import numpy as np

from vaxlake.llm.arrays import offsets, concat_ranges

Weights = dict[str, np.ndarray]

_DIRECTIONS = ("forward", "backward")


def init_weights(
    n_features: int, embed_dim: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Randomly initialise the model weights. `hidden_size` is per direction."""

    def random_matrix(n_rows: int, n_cols: int) -> np.ndarray:
        return rng.normal(0, n_rows**-0.5, (n_rows, n_cols))

    weights = {
        "embed": 2 * random_matrix(n_features, embed_dim),
        "embed_bias": np.zeros(embed_dim),
    }
    for direction in _DIRECTIONS:
        weights[f"{direction}_input"] = random_matrix(embed_dim, 4 * hidden_size)
        weights[f"{direction}_state"] = random_matrix(hidden_size, 4 * hidden_size)
        # Gate order: input, forget, output, candidate. A high forget-gate bias eases training.
        weights[f"{direction}_bias"] = np.repeat([-1.0, 4.0, 0.0, 0.0], hidden_size)
    weights |= {
        "score": random_matrix(embed_dim + 2 * hidden_size, 1)[:, 0],
        "score_bias": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def predict_logits(
    weights: Weights, features: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one logit per row for packed sequences of the given lengths."""
    return _forward(weights, features, lengths, None)[0]


def compute_gradients(
    weights: Weights, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the cross-entropy loss by backpropagation through time.

    Rows are weighted by 1 / sqrt(sequence length) so that long sequences don't dominate the loss.
    """
    caches: dict[str, list] = {direction: [] for direction in _DIRECTIONS}
    logits, activations = _forward(weights, features, lengths, caches)
    embed_dim = weights["embed"].shape[1]
    hidden_size = len(weights["forward_state"])
    row_weights = np.repeat(lengths, lengths).astype(logits.dtype) ** -0.5
    d_logits = (_sigmoid(logits) - labels) * row_weights / row_weights.sum()
    gradients = {
        "score": activations.T @ d_logits,
        "score_bias": d_logits.sum(keepdims=True),
    }
    embedded = activations[:, :embed_dim]
    d_embedded, *d_states = np.split(
        np.outer(d_logits, weights["score"]), [embed_dim, embed_dim + hidden_size], 1
    )
    for direction, d_outputs in zip(_DIRECTIONS, d_states):
        d_gates, prev_hidden = _lstm_backward(
            caches[direction], d_outputs, weights[f"{direction}_state"]
        )
        gradients[f"{direction}_input"] = embedded.T @ d_gates
        gradients[f"{direction}_state"] = prev_hidden.T @ d_gates
        gradients[f"{direction}_bias"] = d_gates.sum(0)
        d_embedded += d_gates @ weights[f"{direction}_input"].T
    d_embedded *= embedded > 0
    return gradients | {
        "embed": features.T @ d_embedded,
        "embed_bias": d_embedded.sum(0),
    }


def train(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    epochs: int = 10,
    batch_size: int = 32,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> Weights:
    """Train on binary labels with Adam, batching sequences of similar length together."""
    rng = np.random.default_rng(seed)
    weights = init_weights(features.shape[1], 48, 12, rng)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2)
    )
    starts = offsets(lengths)
    n_batches = -(-len(lengths) // batch_size)
    step = 0
    for _ in range(epochs):
        batches = np.array_split(
            np.argsort(lengths * rng.uniform(0.7, 1.3, len(lengths))), n_batches
        )
        for batch_idx in rng.permutation(n_batches):
            batch = batches[batch_idx]
            rows = concat_ranges(starts[batch], lengths[batch])
            gradients = compute_gradients(
                weights, features[rows], lengths[batch], labels[rows]
            )
            decayed_lr = learning_rate * (1 - step / (epochs * n_batches))
            step += 1
            for name, gradient in gradients.items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                denom = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6
                weights[name] -= decayed_lr * exp_avg[name] / (1 - 0.9**step) / denom
    return weights


def _forward(
    weights: Weights,
    features: np.ndarray,
    lengths: np.ndarray,
    caches: dict[str, list] | None,
) -> tuple[np.ndarray, np.ndarray]:
    embedded = np.maximum(features @ weights["embed"] + weights["embed_bias"], 0)
    longest_first = np.argsort(-lengths)
    seq_offsets = offsets(lengths)
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    start_rows = seq_offsets[longest_first], seq_offsets[longest_first + 1] - 1
    outputs = [embedded]
    for direction, starts, stride in zip(_DIRECTIONS, start_rows, (1, -1)):
        step_rows = [
            starts[:n_active] + stride * t for t, n_active in enumerate(active_counts)
        ]
        inputs = embedded @ weights[f"{direction}_input"] + weights[f"{direction}_bias"]
        outputs.append(
            _lstm_forward(
                inputs,
                weights[f"{direction}_state"],
                step_rows,
                caches and caches[direction],
            )
        )
    activations = np.hstack(outputs)
    return activations @ weights["score"] + weights["score_bias"], activations


def _lstm_forward(
    inputs: np.ndarray,
    recurrent_weights: np.ndarray,
    step_rows: Sequence[np.ndarray],
    cache: list | None,
) -> np.ndarray:
    size = len(recurrent_weights)
    outputs = np.zeros((len(inputs), size), inputs.dtype)
    hidden = cell = np.zeros(
        (len(step_rows[0]) if step_rows else 0, size), inputs.dtype
    )
    for rows in step_rows:
        prev_hidden = hidden[: len(rows)]
        prev_cell = cell[: len(rows)]
        preact = inputs[rows] + prev_hidden @ recurrent_weights
        gates = _sigmoid(preact[:, : 3 * size])
        candidate = np.tanh(preact[:, 3 * size :])
        cell = gates[:, size : 2 * size] * prev_cell + gates[:, :size] * candidate
        tanh_cell = np.tanh(cell)
        outputs[rows] = hidden = gates[:, 2 * size :] * tanh_cell
        if cache is not None:
            cache.append((rows, prev_hidden, prev_cell, gates, candidate, tanh_cell))
    return outputs


def _lstm_backward(
    cache: list, d_outputs: np.ndarray, recurrent_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each row's gate pre-activation gradients and previous hidden state."""
    size = len(recurrent_weights)
    all_d_preact = np.zeros((len(d_outputs), 4 * size), d_outputs.dtype)
    all_prev_hidden = np.zeros_like(d_outputs)
    d_hidden_next, d_cell_next = np.zeros((2, len(cache[0][0]), size), d_outputs.dtype)
    for rows, prev_hidden, prev_cell, gates, candidate, tanh_cell in reversed(cache):
        n_active = len(rows)
        d_hidden = d_hidden_next[:n_active] + d_outputs[rows]
        d_cell = d_cell_next[:n_active] + d_hidden * gates[:, 2 * size :] * (
            1 - tanh_cell**2
        )
        d_preact = np.concatenate(
            [
                d_cell * candidate,
                d_cell * prev_cell,
                d_hidden * tanh_cell,
                d_cell * gates[:, :size],
            ],
            axis=1,
        )
        d_preact[:, : 3 * size] *= gates * (1 - gates)
        d_preact[:, 3 * size :] *= 1 - candidate**2
        all_d_preact[rows], all_prev_hidden[rows] = d_preact, prev_hidden
        d_hidden_next[:n_active], d_cell_next[:n_active] = (
            d_preact @ recurrent_weights.T,
            d_cell * gates[:, size : 2 * size],
        )
    return all_d_preact, all_prev_hidden


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
