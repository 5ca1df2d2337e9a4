"""A bidirectional LSTM that scores every tag for every character.

Arrays are indexed by (position, direction, feature, window). Both directions are computed
together, so each time step takes only a few vectorized operations on long contiguous rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from foliowatch.llm.common.learning import Weights


class StepCache(NamedTuple):
    """Activations from one time step, cached for the backward pass."""

    inputs: np.ndarray
    gates: np.ndarray
    earlier_cell: np.ndarray
    squashed_cell: np.ndarray


def init_weights(
    symbols: int,
    num_tags: int,
    embedding: int,
    hidden_size: int,
    rng: np.random.Generator,
) -> Weights:
    """Initialize random weights with a positive forget bias. Gate order is input, forget, output, candidate."""
    gates = rng.normal(
        0,
        0.5 / np.sqrt(embedding + hidden_size),
        (2, 4 * hidden_size, embedding + hidden_size + 1),
    )
    gates[:, hidden_size : 2 * hidden_size, -1] = 0.7
    weights = {
        "embedding": rng.normal(0, 1, (symbols, embedding)),
        "gates": gates,
        "output": rng.normal(0, 0.3, (2, num_tags, hidden_size + 1)),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def tag_scores(
    weights: Weights, symbols: np.ndarray, tape: list[StepCache] | None = None
) -> np.ndarray:
    """Compute scores (position, tag, window) from symbols (position, window), recording activations in ``tape``."""
    (seq_len, num_windows), embedding_dim = symbols.shape, weights["embedding"].shape[1]
    # Each step's input concatenates the symbol embedding, the hidden state, and a constant 1 for the biases.
    inputs = np.ones(
        (2, weights["gates"].shape[2], num_windows), weights["gates"].dtype
    )
    hidden = inputs[:, embedding_dim:-1]
    hidden[:] = 0
    cell = np.zeros_like(hidden)
    tanh_cell = np.zeros_like(hidden)
    gates = np.empty((2, 4 * hidden.shape[1], num_windows), inputs.dtype)
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
    sigmoid_gates = gates[:, : 3 * hidden.shape[1]]
    scores = np.empty(
        (seq_len, 2, weights["output"].shape[1], num_windows), inputs.dtype
    )
    for position, step_symbols in enumerate(_stack_bidirectional(symbols)):
        inputs[:, :embedding_dim] = weights["embedding"].take(step_symbols, axis=0).mT
        np.tanh(np.matmul(weights["gates"], inputs, out=gates), out=gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        snapshot = (
            (inputs.copy(), gates.copy(), cell.copy()) if tape is not None else ()
        )
        cell *= forget_gate
        cell += np.multiply(input_gate, candidate, out=tanh_cell)
        np.multiply(output_gate, np.tanh(cell, out=tanh_cell), out=hidden)
        np.matmul(weights["output"], inputs[:, embedding_dim:], out=scores[position])
        if tape is not None:
            tape.append(StepCache(*snapshot, tanh_cell.copy()))
    return scores[:, 0] + scores[::-1, 1]


def gradients(
    weights: Weights,
    symbols: np.ndarray,
    tape: list[StepCache],
    score_grads: np.ndarray,
) -> Weights:
    """Compute weight gradients from the score gradients using backpropagation through time."""
    embedding_dim = weights["embedding"].shape[1]
    inputs, gates, prev_cell, tanh_cell = map(np.stack, zip(*tape))
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    score_grads = _stack_bidirectional(score_grads)
    hidden_grads_from_scores = weights["output"][:, :, :-1].mT @ score_grads
    dhidden_dcell = output_gate * (1 - tanh_cell**2)
    # Derivatives of the cell state (hidden state for the output gate) with respect to each gate's pre-activation.
    gate_grads = np.concatenate(
        [
            2 * input_gate * (1 - input_gate) * candidate,
            2 * forget_gate * (1 - forget_gate) * prev_cell,
            2 * output_gate * (1 - output_gate) * tanh_cell,
            (1 - candidate**2) * input_gate,
        ],
        axis=2,
    )
    recurrent_weights = np.ascontiguousarray(
        weights["gates"][:, :, embedding_dim:-1].mT
    )
    recurrent_grad = np.zeros_like(tanh_cell[0])
    cell_grad = np.zeros_like(tanh_cell[0])
    for position in reversed(range(len(tape))):
        hidden_grad = hidden_grads_from_scores[position] + recurrent_grad
        cell_grad += hidden_grad * dhidden_dcell[position]
        gate_grads[position] *= np.concatenate(
            [cell_grad, cell_grad, hidden_grad, cell_grad], axis=1
        )
        recurrent_grad = recurrent_weights @ gate_grads[position]
        cell_grad *= forget_gate[position]

    input_grads = np.moveaxis(
        weights["gates"][:, :, :embedding_dim].mT @ gate_grads, 2, 0
    )
    symbol_ids = _stack_bidirectional(symbols).ravel()
    hidden_with_bias = np.concatenate(
        [output_gate * tanh_cell, inputs[:, :, -1:]], axis=2
    )
    return {
        "embedding": np.stack(
            [
                np.bincount(symbol_ids, row.ravel(), len(weights["embedding"]))
                for row in input_grads
            ],
            1,
        ),
        "gates": (gate_grads @ inputs.mT).sum(axis=0),
        "output": (score_grads @ hidden_with_bias.mT).sum(axis=0),
    }


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)
