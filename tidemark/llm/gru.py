"""A bidirectional GRU (gated recurrent unit) network that classifies every byte of a window.

Windows are the columns of a [position, window] array of symbols: bytes, right-padded with PAD.
Gates and candidates use the softsign activation x / (1 + |x|) (Glorot and Bengio, 2010). It needs
only basic arithmetic, whereas tanh would account for half of the inference time.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PAD = 256
_RESET, _UPDATE, _CANDIDATE = range(3)
# PAD saturates the update gate, so padding leaves the hidden state unchanged and adds no gradient.
_GATE_SATURATION = 1e12
_DIRECTIONS = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """The network's weights, or their gradients."""

    inputs: np.ndarray  # [direction, gate, symbol, unit]
    recurrent: np.ndarray  # [direction, gate, unit, unit]
    outputs: np.ndarray  # [direction, label, unit]
    bias: np.ndarray  # [label, 1]


def init_network(num_labels: int, units: int, rng: np.random.Generator) -> Network:
    input_weights = rng.normal(0, 0.5, (2, 3, PAD + 1, units))
    input_weights[:, _UPDATE] += np.linspace(-1, 3, units)
    input_weights[:, _UPDATE, PAD] = _GATE_SATURATION
    recurrent_weights = rng.normal(0, units**-0.5, (2, 3, units, units))
    output_weights = rng.normal(0, units**-0.5, (2, num_labels, units))
    weights = (
        input_weights,
        recurrent_weights,
        output_weights,
        np.zeros((num_labels, 1)),
    )
    return Network(*(param.astype(np.float32) for param in weights))


def predict_label_probabilities(network: Network, symbols: np.ndarray) -> np.ndarray:
    """Return the probability of each label at each position, shaped [label, position, window]."""
    states = [
        _forward_pass(network, d, symbols[order]) for d, order in enumerate(_DIRECTIONS)
    ]
    return _apply_output_layer(network, states)


def _forward_pass(
    network: Network, direction: int, symbols: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return the hidden states for one direction, including the initial zero state.

    If `tape` is given, the activations needed for backpropagation are appended to it.
    """
    input_weights = network.inputs[direction]
    recurrent_weights = network.recurrent[direction]
    states = np.zeros(
        (len(symbols) + 1, symbols.shape[1], input_weights.shape[-1]),
        input_weights.dtype,
    )
    for position, symbol in enumerate(symbols):
        h_prev = states[position]
        h_next = states[position + 1]
        gates = input_weights.take(symbol, axis=1)
        hidden_proj = h_prev @ recurrent_weights
        reset_update = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        reset_update += hidden_proj[:_CANDIDATE]
        _softsign_inplace(reset_update, spare=hidden_proj[:_CANDIDATE])
        reset_update += 1
        reset_update *= 0.5
        candidate += np.multiply(gates[_RESET], hidden_proj[_CANDIDATE], out=h_next)
        _softsign_inplace(candidate, spare=h_next)
        np.subtract(h_prev, candidate, out=h_next)
        h_next *= gates[_UPDATE]
        h_next += candidate
        if tape is not None:
            tape.append((*gates, hidden_proj[_CANDIDATE]))
    return states


def _softsign_inplace(values: np.ndarray, spare: np.ndarray) -> None:
    """Apply softsign to `values` in place, overwriting `spare` as a scratch buffer."""
    np.abs(values, out=spare)
    spare += 1
    values /= spare


def _softsign_derivative(activation: np.ndarray) -> np.ndarray:
    """Compute the derivative of softsign from its output."""
    return (1 - np.abs(activation)) ** 2


def _apply_output_layer(network: Network, states: list[np.ndarray]) -> np.ndarray:
    scores = network.bias[:, :, None]
    for weights, hidden, order in zip(network.outputs, states, _DIRECTIONS):
        flat_logits = weights @ hidden[1:].reshape(-1, hidden.shape[-1]).T
        scores = (
            scores + flat_logits.reshape(len(weights), -1, hidden.shape[1])[:, order]
        )
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores


def compute_gradients(
    network: Network, symbols: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean per-byte cross-entropy by backpropagation through time.

    The target for each byte is the label of its window.
    """
    tapes = [], []
    states = [
        _forward_pass(network, d, symbols[order], tapes[d])
        for d, order in enumerate(_DIRECTIONS)
    ]
    grad_logits = _apply_output_layer(network, states)
    is_byte = symbols != PAD
    grad_logits[labels, :, np.arange(len(labels))] -= 1
    grad_logits *= is_byte / is_byte.sum()

    grads = Network(*map(np.zeros_like, network))
    grads.bias[:, 0] = grad_logits.sum(axis=(1, 2))
    for direction, order in enumerate(_DIRECTIONS):
        h_prev = states[direction][:-1]
        h_next = states[direction][1:]
        grad_output = grad_logits[:, order]
        grads.outputs[direction] = np.tensordot(grad_output, h_next, 2)
        grad_state = np.tensordot(grad_output, network.outputs[direction], (0, 0))

        # Local derivatives of the hidden state with respect to each gate's recurrent input.
        reset, update, candidate, hidden_proj = map(np.stack, zip(*tapes[direction]))
        dh_dcandidate = (1 - update) * _softsign_derivative(candidate)
        dh_dreset = (
            dh_dcandidate * hidden_proj * _softsign_derivative(2 * reset - 1) / 2
        )
        dh_dupdate = (h_prev - candidate) * _softsign_derivative(2 * update - 1) / 2
        grad_gates = np.stack([dh_dreset, dh_dupdate, dh_dcandidate * reset], axis=1)

        grad_carry = 0
        recurrent_transposed = network.recurrent[direction].transpose(0, 2, 1).copy()
        for position in reversed(range(len(symbols))):
            grad_state[position] += grad_carry
            grad_gates[position] *= grad_state[position]
            grad_via_gates = (grad_gates[position] @ recurrent_transposed).sum(axis=0)
            grad_carry = grad_state[position] * update[position] + grad_via_gates
        grads.recurrent[direction] = (
            h_prev.transpose(0, 2, 1)[:, None] @ grad_gates
        ).sum(axis=0)

        grad_gates[:, _CANDIDATE] = grad_state * dh_dcandidate
        units = h_prev.shape[-1]
        flat_indices = (
            symbols[order, :, None].astype(np.intp) * units + np.arange(units)
        ).ravel()
        for gate, grad_embedding in enumerate(grads.inputs[direction]):
            grad_embedding.flat = np.bincount(
                flat_indices, grad_gates[:, gate].ravel(), grad_embedding.size
            )
    return grads


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Train the weights in place using Adam, gradient clipping and learning rate decay to zero."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, (symbols, labels) in zip(range(1, steps + 1), batches):
        grads = compute_gradients(network, symbols, labels)
        norm = max(1.0, np.sqrt(sum(float((g**2).sum()) for g in grads)))
        step_size = learning_rate * min(1, 2 * (1 - (step - 1) / steps))
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad / norm - m)
            v += 0.01 * ((grad / norm) ** 2 - v)
            weights -= (
                step_size * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
