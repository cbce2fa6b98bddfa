"""A small bidirectional LSTM for sequence labeling, implemented in NumPy."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from needledrop.llm.batches import concat_ranges
from needledrop.llm.logistic import sigmoid


class Network(NamedTuple):
    """Model weights. The LSTM weights have a leading direction axis: forward and backward."""

    embedding: np.ndarray
    to_gates: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    from_states: np.ndarray
    from_embedding: np.ndarray

    @classmethod
    def initial(
        cls, num_features: int, size: int, rng: np.random.Generator
    ) -> "Network":
        gate_shape = (2, size, 4 * size)
        shapes = [
            (num_features, size),
            gate_shape,
            gate_shape,
            (2, 1, 4 * size),
            (2, 1, size),
            (size,),
        ]
        network = cls(
            *(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
        )
        # Start with a high forget gate bias to retain long-range context early in training.
        network.gate_bias[..., size : 2 * size] += 2
        return network


class _ForwardCache(NamedTuple):
    """Forward pass activations. `places` indexes each item in (time, direction, sequence) arrays."""

    places: tuple[np.ndarray, np.ndarray, np.ndarray]
    embedded: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    logits: np.ndarray


def logits(network: Network, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the logit of each item. `features` holds the concatenated items of all sequences."""
    return _forward(network, features, lengths).logits


def train(
    network: Network,
    batches: Iterable[tuple],
    num_steps: int,
    learning_rate: float = 0.02,
) -> None:
    """Train in place on (features, lengths, labels) batches, using Adam with learning rate decay."""
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step, batch in zip(range(1, num_steps + 1), batches):
        step_size = (
            learning_rate
            * (1.05 - step / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, (exp_avg, exp_avg_sq) in zip(
            network, compute_gradients(network, *batch), moments
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            weights -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)


def compute_gradients(
    network: Network, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean logistic loss using backpropagation through time."""
    indices, embedded, gates, cells, states, outputs = _forward(
        network, features, lengths
    )
    d_logits = (sigmoid(outputs) - labels) / len(labels)
    d_states = np.zeros_like(states)
    d_states[indices] = d_logits[:, None] * network.from_states

    in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=-1)
    tanh_cells = np.tanh(cells[:-1])
    prev_cells = np.roll(cells, 1, axis=0)[:-1]
    d_state_d_cell = out_gate * (1 - tanh_cells**2)
    d_gates = np.concatenate([candidate, prev_cells, tanh_cells, in_gate], axis=-1)
    d_gates *= np.concatenate(
        [g * (1 - g) for g in (in_gate, forget_gate, out_gate)] + [1 - candidate**2],
        axis=-1,
    )
    d_cell = np.zeros_like(cells[0])
    for t in reversed(range(len(gates))):
        d_cell += d_states[t] * d_state_d_cell[t]
        d_gates[t] *= np.concatenate([d_cell, d_cell, d_states[t], d_cell], axis=-1)
        d_states[t - 1] += d_gates[t] @ network.recurrent.mT
        d_cell *= forget_gate[t]

    d_item_gates = d_gates[indices]
    d_embedded = (d_item_gates @ network.to_gates.mT).sum(0) + d_logits[
        :, None
    ] * network.from_embedding
    return Network(
        features.T @ (d_embedded * (1 - embedded**2)),
        embedded.T @ d_item_gates,
        np.roll(states, 1, axis=0)[indices].mT @ d_item_gates,
        d_item_gates.sum(1, keepdims=True),
        d_logits[None] @ states[indices],
        d_logits @ embedded,
    )


def _forward(
    network: Network, features: np.ndarray, lengths: np.ndarray
) -> _ForwardCache:
    seq_ids = np.repeat(np.arange(len(lengths)), lengths)
    timesteps = concat_ranges(0 * lengths, lengths)
    indices = (
        np.stack([timesteps, lengths[seq_ids] - 1 - timesteps]),
        np.array([[0], [1]]),
        seq_ids,
    )
    embedded = np.tanh(features @ network.embedding)
    size = embedded.shape[1]

    gates = np.zeros((lengths.max(), 2, len(lengths), 4 * size), embedded.dtype)
    gates[indices] = embedded @ network.to_gates + network.gate_bias
    # The extra final timestep stays zero and serves as the initial state at index -1.
    cells, states = np.zeros((2, len(gates) + 1, 2, len(lengths), size), embedded.dtype)
    in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=-1)
    for t, gates_t in enumerate(gates):
        gates_t += states[t - 1] @ network.recurrent
        gates_t[..., :-size], gates_t[..., -size:] = sigmoid(
            gates_t[..., :-size]
        ), np.tanh(candidate[t])
        cells[t] = forget_gate[t] * cells[t - 1] + in_gate[t] * candidate[t]
        states[t] = out_gate[t] * np.tanh(cells[t])

    outputs = (states[indices] * network.from_states).sum(
        (0, 2)
    ) + embedded @ network.from_embedding
    return _ForwardCache(indices, embedded, gates, cells, states, outputs)
