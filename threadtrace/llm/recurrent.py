"""A bidirectional GRU (Cho et al., 2014) that labels each byte of a window.

Both directions are computed in one stacked array: axis 0 of a hidden state is the direction, and
the backward direction receives the reversed window. Axis 1 of the gate weights indexes the update
gate, reset gate and candidate state.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Padding symbol for short windows. It drives the update gate to zero, leaving the state unchanged.
PADDING = 256

_CLOSED_GATE_LOGIT = -30.0
_DIRECTION = np.arange(2)[:, None, None]
_GATE = np.arange(3)[None, :, None]


class Network(NamedTuple):
    """The GRU's weights, or the gradients with respect to them."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, num_labels: int, rng: np.random.Generator
    ) -> Network:
        def normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = normal(0.3, 2, 3, PADDING + 1, hidden_size)
        # Start with a low update gate so states change slowly, which helps learn long dependencies.
        inputs[:, 0] -= 1
        inputs[:, 0, PADDING] = _CLOSED_GATE_LOGIT
        recurrent = normal(0.5 * hidden_size**-0.5, 2, 3, hidden_size, hidden_size)
        return cls(
            inputs,
            recurrent,
            normal(0.1, 2, hidden_size, num_labels),
            np.zeros(num_labels, np.float32),
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Map symbols shaped (position, window) to probabilities (label, position, window)."""
        input_rows = self._input_rows(windows)
        state = np.zeros(
            (2, windows.shape[1], self.inputs.shape[-1]), self.inputs.dtype
        )
        scores = np.empty(
            (len(windows), 2, len(self.bias), windows.shape[1]), state.dtype
        )
        for position in range(len(windows)):
            state, *_ = self._step(input_rows[position], state)
            np.matmul(self.outputs.mT, state.mT, out=scores[position])
        return self._softmax(scores)

    def gradient(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Network]:
        """Compute the mean cross-entropy loss and its gradient by backpropagation through time."""
        input_rows = self._input_rows(windows)
        batch_indices = np.arange(windows.shape[1])
        states = [
            np.zeros((2, len(batch_indices), self.inputs.shape[-1]), self.inputs.dtype)
        ]
        activations = []
        for position_rows in input_rows:
            state, *step_activations = self._step(position_rows, states[-1])
            states.append(state)
            activations.append(step_activations)
        states = np.stack(states)

        grad_logits = self._softmax(self.outputs.mT @ states[1:].mT)
        loss_weights = ((windows != PADDING) / (windows != PADDING).sum()).astype(
            grad_logits.dtype
        )
        loss = -(
            np.log(grad_logits[labels, :, batch_indices] + 1e-30).T * loss_weights
        ).sum()
        grad_logits[labels, :, batch_indices] -= 1
        grad_logits = (grad_logits * loss_weights).transpose(1, 2, 0)
        grad_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)

        grad_from_outputs = grad_logits @ self.outputs.mT
        grad_inputs = np.empty((*input_rows.shape, states.shape[-1]), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = np.zeros_like(states[0])
        for position in reversed(range(len(input_rows))):
            (update, reset, candidate, hidden_proj), prev_state = (
                activations[position],
                states[position],
            )
            grad_state = grad_state + grad_from_outputs[position]
            grad_gates = grad_inputs[position]
            grad_gates[:, 0] = (
                grad_state * (candidate - prev_state) * update * (1 - update)
            )
            grad_gates[:, 2] = grad_state * update * (1 - candidate * candidate)
            grad_gates[:, 1] = grad_gates[:, 2] * hidden_proj * reset * (1 - reset)
            grad_hidden_proj = grad_gates.copy()
            grad_hidden_proj[:, 2] *= reset
            grad_recurrent += prev_state.mT[:, None] @ grad_hidden_proj
            grad_state = grad_state * (1 - update) + (
                grad_hidden_proj @ self.recurrent.mT
            ).sum(axis=1)

        unit_indices = np.arange(states.shape[-1])
        flat_indices = (
            input_rows[..., None] * len(unit_indices) + unit_indices
        ).ravel()
        grad_embeddings = np.bincount(
            flat_indices, grad_inputs.ravel(), self.inputs.size
        ).astype(states.dtype)
        return float(loss), Network(
            grad_embeddings.reshape(self.inputs.shape),
            grad_recurrent,
            (states[1:].mT @ grad_logits).sum(axis=0),
            grad_logits[:, 0].sum(axis=(0, 1)),
        )

    def _input_rows(self, windows: np.ndarray) -> np.ndarray:
        """Return row indices into flattened ``inputs``, as (position, direction, gate, window)."""
        symbols = np.stack([windows, windows[::-1]], axis=1)[:, :, None]
        return (_DIRECTION * 3 + _GATE) * (PADDING + 1) + symbols

    def _step(
        self, input_rows: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the next hidden state and the activations needed for the backward pass."""
        gates = self.inputs.reshape(-1, state.shape[-1]).take(input_rows, axis=0)
        hidden_proj = state[:, None] @ self.recurrent
        # Compute the sigmoid via tanh, which is faster and cannot overflow.
        sigmoid_gates = gates[:, :2]
        sigmoid_gates += hidden_proj[:, :2]
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        update = gates[:, 0]
        reset = gates[:, 1]
        candidate = gates[:, 2]
        candidate += reset * hidden_proj[:, 2]
        np.tanh(candidate, out=candidate)
        next_state = candidate - state
        next_state *= update
        next_state += state
        return next_state, update, reset, candidate, hidden_proj[:, 2]

    def _softmax(self, scores: np.ndarray) -> np.ndarray:
        """Sum scores (position, direction, label, window) over directions and apply softmax."""
        logits = (scores[:, 0] + scores[::-1, 1] + self.bias[:, None]).transpose(
            1, 0, 2
        )
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.03,
) -> None:
    """Train ``network`` in place using Adam, gradient clipping and linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (windows, labels) in zip(range(1, steps + 1), batches):
        _, grads = network.gradient(windows, labels)
        norm = max(1.0, sum(float((grad * grad).sum()) for grad in grads) ** 0.5)
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / norm - first_moment)
            second_moment += 0.01 * ((grad / norm) ** 2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
