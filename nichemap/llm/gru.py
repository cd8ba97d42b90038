"""A bidirectional GRU that classifies every byte in a batch of windows.

Windows are the columns of a matrix of byte values, padded with ``PADDING``. Both directions are
stacked in every array, so one step computes both. The gates use hard sigmoids, which cost a sixth
as much as the logistic function.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256

_N_SYMBOLS = 257
_UPDATE, _RESET, _CANDIDATE = range(3)


class Network(NamedTuple):
    """GRU weights. Biases are folded into the input rows, since each step reads exactly one row."""

    inputs: np.ndarray  # axes: (gate, direction * symbol, unit)
    recurrent: np.ndarray  # axes: (gate, direction, unit, unit)
    readout: np.ndarray  # axes: (direction, label, unit)
    prior: np.ndarray  # axes: (label,)


class _StepActivations(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    echo: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


def init_network(n_units: int, n_labels: int, rng: np.random.Generator) -> Network:
    """Initialize the weights. Padding embeddings are zero, so they leave a zero state unchanged."""
    inputs = rng.normal([[[0.3]], [[0.7]], [[0.0]]], 0.1, (3, 2 * _N_SYMBOLS, n_units))
    inputs[:, PADDING::_N_SYMBOLS] = 0
    recurrent = rng.normal(0, 0.3 / np.sqrt(n_units), (3, 2, n_units, n_units))
    readout = rng.normal(0, 1, (2, n_labels, n_units))
    prior = np.zeros(n_labels)
    return Network(
        *(weights.astype(np.float32) for weights in (inputs, recurrent, readout, prior))
    )


def predict_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return probabilities indexed by (label, position, window), with 0 at padded positions."""
    states = np.empty(
        (2, *windows.shape, network.inputs.shape[-1]), network.inputs.dtype
    )
    for position, step in enumerate(
        _forward_steps(network, _bidirectional_inputs(windows))
    ):
        states[0, position], states[1, ~position] = step.after
    return _softmax(network, states, windows)


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
    symbols = _bidirectional_inputs(windows)
    is_byte = windows != PADDING
    steps = list(_forward_steps(network, symbols))
    states = _flip_backward_direction(np.stack([step.after for step in steps], axis=1))
    d_logits = _softmax(network, states, windows)
    d_logits[labels, :, np.arange(len(labels))] -= is_byte.T
    d_logits /= max(is_byte.sum(), 1)
    d_states = _flip_backward_direction(
        np.einsum("ltw,dlu->dtwu", d_logits, network.readout, optimize=True)
    )

    d_input_projs = np.empty((3, *symbols.shape, states.shape[-1]), states.dtype)
    d_recurrent = np.zeros_like(network.recurrent)
    d_state = 0
    for t, (prev_state, gates, hidden_proj, candidate, _) in reversed(
        list(enumerate(steps))
    ):
        d_state = d_state + d_states[:, t]
        d_input_proj = d_input_projs[:, t]
        d_input_proj[_CANDIDATE] = d_state * gates[_UPDATE] * (1 - candidate**2)
        d_input_proj[_UPDATE] = d_state * (candidate - prev_state)
        d_input_proj[_RESET] = d_input_proj[_CANDIDATE] * hidden_proj
        d_input_proj[:_CANDIDATE] *= (gates > 0) & (gates < 1)
        d_hidden_proj = d_input_proj.copy()
        d_hidden_proj[_CANDIDATE] *= gates[_RESET]
        d_recurrent += prev_state.mT @ d_hidden_proj
        d_state = d_state * (1 - gates[_UPDATE]) + (
            d_hidden_proj @ network.recurrent.mT
        ).sum(axis=0)

    d_inputs = np.zeros_like(network.inputs)
    for gate, unit in np.ndindex(3, states.shape[-1]):
        unit_grads = d_input_projs[gate, ..., unit].ravel()
        d_inputs[gate, :, unit] = np.bincount(
            symbols.ravel(), unit_grads, 2 * _N_SYMBOLS
        )
    d_inputs[:, PADDING::_N_SYMBOLS] = 0
    d_readout = np.einsum("ltw,dtwu->dlu", d_logits, states, optimize=True)
    return Network(d_inputs, d_recurrent, d_readout, d_logits.sum(axis=(1, 2)))


def train(
    network: Network,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    learning_rate: float,
) -> None:
    """Update the weights in place using Adam, with the learning rate decaying linearly to 0."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, batch in zip(range(1, n_steps + 1), batches):
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        grads = compute_gradients(network, *batch)
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)


def _bidirectional_inputs(windows: np.ndarray) -> np.ndarray:
    """Return row indices into ``Network.inputs``, with axes (time, direction, window)."""
    return np.stack([windows, windows[::-1] + _N_SYMBOLS], axis=1).astype(np.intp)


def _flip_backward_direction(sequences: np.ndarray) -> np.ndarray:
    """Reverse the backward direction to convert between time step order and position order."""
    return np.stack([sequences[0], sequences[1, ::-1]])


def _forward_steps(network: Network, symbols: np.ndarray) -> Iterator[_StepActivations]:
    state = np.zeros(
        (*symbols.shape[1:], network.inputs.shape[-1]), network.inputs.dtype
    )
    for step_symbols in symbols:
        input_proj = network.inputs.take(step_symbols, axis=1)
        hidden_proj = state @ network.recurrent
        gates = input_proj[:_CANDIDATE]
        candidate = input_proj[_CANDIDATE]
        gates += hidden_proj[:_CANDIDATE]
        gates.clip(0, 1, out=gates)
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, candidate - state
        state *= gates[_UPDATE]
        state += prev_state
        yield _StepActivations(
            prev_state, gates, hidden_proj[_CANDIDATE], candidate, state
        )


def _softmax(network: Network, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
    logits, backward_logits = network.readout @ states.reshape(2, windows.size, -1).mT
    logits += backward_logits
    logits += network.prior[:, None]
    logits -= logits.max(axis=0)
    probabilities = np.exp(logits, out=logits).reshape(-1, *windows.shape)
    probabilities *= (windows != PADDING) / probabilities.sum(axis=0)
    return probabilities
