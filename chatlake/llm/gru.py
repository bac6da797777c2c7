"""Bidirectional GRU for per-byte classification, trained with backpropagation through time.

Inputs have shape (time, batch). Both directions run as one stacked computation, so hidden states have shape
(direction, batch, unit) and gates have shape (gate, direction, batch, unit), ordered update, reset, candidate.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PADDING = 256

_VOCAB_SIZE = PADDING + 1
_CLOSED_GATE_LOGIT = -30.0
# Adam decay rates (beta1, beta2) for the first and second moments of the gradient.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Network(NamedTuple):
    """The network's weights or their gradients."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def init_network(units: int, n_classes: int, rng: np.random.Generator) -> Network:
    """Initialize random weights. Padding closes the update gate, leaving the hidden state unchanged."""
    embedding = rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, units))
    embedding[0] -= 1
    embedding[0, PADDING::_VOCAB_SIZE] = _CLOSED_GATE_LOGIT
    recurrent = rng.normal(0, units**-0.5, (3, 2, units, units))
    output = rng.normal(0, units**-0.5, (2, n_classes, units))
    return Network(
        *(
            param.astype(np.float32)
            for param in (embedding, recurrent, output, np.zeros((n_classes, 1)))
        )
    )


def predict_probabilities(network: Network, symbols: np.ndarray) -> np.ndarray:
    """Return class probabilities of shape (time, class, batch), with zeros at padded positions."""
    return _classify(
        network, _run(network, _bidirectional_indices(symbols))[1:], symbols
    )


def compute_gradients(
    network: Network, symbols: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean per-byte cross-entropy loss, using each sequence's label for all its bytes."""
    inputs = _bidirectional_indices(symbols)
    cache = []
    states = _run(network, inputs, cache)
    is_byte = symbols != PADDING
    d_logits = _classify(network, states[1:], symbols)
    d_logits[:, labels, np.arange(len(labels))] -= is_byte
    d_logits /= int(is_byte.sum())
    d_bi_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_outputs = d_bi_logits.swapaxes(2, 3) @ network.output

    d_gates = np.empty((3, *d_outputs.shape), states.dtype)
    d_recurrent = np.zeros_like(network.recurrent)
    d_state_next = np.zeros_like(states[0])
    recurrent_transposed = network.recurrent.swapaxes(2, 3).copy()
    for t in reversed(range(len(inputs))):
        (update, reset, candidate), candidate_proj = cache[t]
        d_state = d_state_next + d_outputs[t]
        d_gated = d_state * update
        d_candidate = d_gated * (1 - candidate * candidate)
        d_candidate_proj = d_candidate * reset
        d_update = d_gated * (1 - update) * (candidate - states[t])
        d_hidden_proj = np.stack(
            [
                d_update,
                d_candidate_proj * (1 - reset) * candidate_proj,
                d_candidate_proj,
            ]
        )
        d_gates[:2, t], d_gates[2, t] = d_hidden_proj[:2], d_candidate
        d_recurrent += states[t].swapaxes(1, 2) @ d_hidden_proj
        d_state_next = (
            d_state - d_gated + (d_hidden_proj @ recurrent_transposed).sum(axis=0)
        )

    _, rows, units = network.embedding.shape
    flat_idx = (inputs[..., None] * units + np.arange(units)).ravel()
    d_embed = np.stack(
        [
            np.bincount(flat_idx, d_gate.ravel(), rows * units).reshape(rows, units)
            for d_gate in d_gates
        ]
    )
    return Network(
        d_embed,
        d_recurrent,
        (d_bi_logits @ states[1:]).sum(axis=0),
        d_logits.sum(axis=(0, 2))[:, None],
    )


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Update the weights in place with Adam, using one (symbols, labels) batch per learning rate."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
        for param, grad, m, v in zip(
            network, compute_gradients(network, *batch), first_moments, second_moments
        ):
            m += (1 - _MEAN_DECAY) * (grad - m)
            v += (1 - _SQUARE_DECAY) * (grad * grad - v)
            param -= (
                lr
                * m
                / (1 - _MEAN_DECAY**step)
                / (np.sqrt(v / (1 - _SQUARE_DECAY**step)) + 1e-8)
            )


def _bidirectional_indices(symbols: np.ndarray) -> np.ndarray:
    """Return embedding indices of shape (time, direction, batch), with the second direction reversed in time."""
    symbols = symbols.astype(np.intp)
    return np.ascontiguousarray(
        np.stack([symbols, symbols[::-1] + _VOCAB_SIZE], axis=1)
    )


def _run(network: Network, inputs: np.ndarray, cache: list | None = None) -> np.ndarray:
    """Return the initial and per-step hidden states. If given, ``cache`` collects activations for backpropagation."""
    steps, directions, batch_size = inputs.shape
    states = np.empty(
        (steps + 1, directions, batch_size, network.recurrent.shape[-1]),
        network.recurrent.dtype,
    )
    states[0] = 0
    for t in range(steps):
        prev_state, next_state = states[t], states[t + 1]
        gates = network.embedding.take(inputs[t], axis=1)
        hidden_proj = prev_state @ network.recurrent
        gates[:2] += hidden_proj[:2]
        _sigmoid(gates[:2])
        update, reset, candidate = gates
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        np.subtract(candidate, prev_state, out=next_state)
        next_state *= update
        next_state += prev_state
        if cache is not None:
            cache.append((gates, hidden_proj[2]))
    return states


def _classify(network: Network, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    bi_logits = network.output @ states.swapaxes(2, 3)
    logits = bi_logits[:, 0] + bi_logits[::-1, 1] + network.bias
    probs = np.exp(logits - logits.max(axis=1, keepdims=True))
    probs *= (symbols != PADDING)[:, None] / probs.sum(axis=1, keepdims=True)
    return probs


def _sigmoid(values: np.ndarray) -> None:
    """Apply the sigmoid in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
