"""A NumPy bidirectional LSTM that outputs one logit per sequence element, with backpropagation.

Elements are embedded by a single dense layer. The sequences in a batch are concatenated and
processed without padding: each timestep includes only the sequences that have not yet ended.
Both directions are computed together, stacked along the first axis of the recurrent arrays.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

import numpy as np

from accrete.llm.batches import offsets, parent_indices, concat_ranges

Weights = dict[str, np.ndarray]

_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05


def initialize_weights(
    num_features: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    weights = {
        "embed": rng.normal(0, 0.05, (num_features, hidden_size)),
        "gates": rng.normal(
            0, (2 * hidden_size) ** -0.5, (2, 2 * hidden_size, 4 * hidden_size)
        ),
        # Gate order is input, forget, output, candidate. The forget gate is biased to start open.
        "gate_bias": np.tile(np.repeat([0, 1, 0, 0], hidden_size), (2, 1, 1)),
        "readout": rng.normal(0, hidden_size**-0.5, (3, hidden_size)),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def embed(weights: Weights, features: np.ndarray) -> np.ndarray:
    return np.maximum(features @ weights["embed"], 0)


def compute_logits(
    weights: Weights,
    embeddings: np.ndarray,
    lengths: np.ndarray,
    cache: list | None = None,
) -> np.ndarray:
    """Compute each element's logit from its embedding and forward and backward hidden states."""
    order, steps = _schedule_timesteps(lengths)
    logits = embeddings @ weights["readout"][2] + weights["bias"]
    hidden = cell = np.zeros((2, len(lengths), embeddings.shape[1]), embeddings.dtype)
    for start, end in steps:
        indices = order[:, start:end]
        prev_cell = cell[:, : end - start]
        inputs = np.concatenate([embeddings[indices], hidden[:, : end - start]], axis=2)
        gates = np.tanh(inputs @ weights["gates"] + weights["gate_bias"])
        input_gate, forget_gate, output_gate, candidate = _activate_gates(gates)
        cell = forget_gate * prev_cell + input_gate * candidate
        tanh_cell = np.tanh(cell)
        hidden = output_gate * tanh_cell
        for direction in (0, 1):
            logits[indices[direction]] += (
                hidden[direction] @ weights["readout"][direction]
            )
        if cache is not None:
            cache.append((indices, inputs, gates, prev_cell, tanh_cell))
    return logits


def compute_gradients(
    weights: Weights, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
    embeddings, cache = embed(weights, features), []
    probabilities = (
        np.tanh(compute_logits(weights, embeddings, lengths, cache) / 2) + 1
    ) / 2
    d_logits = (probabilities - labels) / len(labels)
    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    gradients["bias"][:], gradients["readout"][2] = (
        d_logits.sum(),
        d_logits @ embeddings,
    )
    d_embeddings = np.outer(d_logits, weights["readout"][2])

    hidden_size = embeddings.shape[1]
    d_hidden_next, d_cell_next = np.zeros(
        (2, 2, len(lengths), hidden_size), embeddings.dtype
    )
    for indices, inputs, gates, prev_cell, tanh_cell in reversed(cache):
        num_active = indices.shape[1]
        d_step_logits = d_logits[indices][:, :, None]
        input_gate, forget_gate, output_gate, candidate = _activate_gates(gates)
        gradients["readout"][:2] += (d_step_logits * output_gate * tanh_cell).sum(
            axis=1
        )
        d_hidden = (
            d_hidden_next[:, :num_active] + d_step_logits * weights["readout"][:2, None]
        )
        d_cell = d_cell_next[:, :num_active] + d_hidden * output_gate * (
            1 - tanh_cell**2
        )
        d_sigmoids = [d_cell * candidate, d_cell * prev_cell, d_hidden * tanh_cell]
        d_gates = (
            np.concatenate([*d_sigmoids, 2 * d_cell * input_gate], axis=2)
            * (1 - gates**2)
            / 2
        )
        gradients["gates"] += inputs.swapaxes(1, 2) @ d_gates
        gradients["gate_bias"] += d_gates.sum(axis=1, keepdims=True)
        d_inputs = d_gates @ weights["gates"].swapaxes(1, 2)
        d_hidden_next[:, :num_active], d_cell_next[:, :num_active] = (
            d_inputs[:, :, hidden_size:],
            d_cell * forget_gate,
        )
        for direction in (0, 1):
            d_embeddings[indices[direction]] += d_inputs[direction, :, :hidden_size]
    gradients["embed"] = features.T @ (d_embeddings * (embeddings > 0))
    return gradients


def train(weights: Weights, batches: Iterable[tuple], batch_count: int) -> None:
    """Train in place on (features, lengths, labels) batches with AdamW and learning rate decay."""
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step, batch in enumerate(batches, start=1):
        learning_rate = _LEARNING_RATE * min(step / 10, 1 - (step - 1) / batch_count)
        for name, gradient in compute_gradients(weights, *batch).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * gradient**2
            scale = np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-6
            update = first_moment[name] / (1 - 0.9**step) / scale
            weights[name] -= learning_rate * (update + _WEIGHT_DECAY * weights[name])


def _activate_gates(gates: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split tanh activations into the three gates, rescaled to sigmoids, and the cell candidate."""
    size = gates.shape[2] // 4
    sigmoids = (gates[:, :, : 3 * size] + 1) / 2
    return (
        *(sigmoids[:, :, n * size : (n + 1) * size] for n in range(3)),
        gates[:, :, 3 * size :],
    )


def _schedule_timesteps(
    lengths: np.ndarray,
) -> tuple[np.ndarray, Iterable[tuple[int, int]]]:
    """Return time-major element indices for both directions and each timestep's slice bounds."""
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    timesteps = parent_indices(batch_sizes)
    sequence_ids = longest_first[concat_ranges(0, batch_sizes)]
    bounds = offsets(lengths)
    order = np.stack(
        [bounds[sequence_ids] + timesteps, bounds[sequence_ids + 1] - 1 - timesteps]
    )
    return order, pairwise(offsets(batch_sizes).tolist())
