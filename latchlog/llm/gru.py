"""A bidirectional GRU that predicts a label for every byte of a window.

Windows are the columns of a (steps, batch) array, so each time step is a few matrix operations
over the whole batch. Both directions are computed together along a separate axis.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_NUM_BYTE_VALUES = 256


class ByteGru(NamedTuple):
    """A byte-level GRU. The gate order is update, reset, candidate."""

    inputs: np.ndarray  # gate, direction * 256 + byte, unit
    recurrent: np.ndarray  # gate, direction, unit, unit
    readout: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label, 1

    @classmethod
    def random(cls, units: int, num_labels: int, rng: np.random.Generator) -> "ByteGru":
        def normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = normal(0.3, 3, 2 * _NUM_BYTE_VALUES, units)
        # Bias the update gates so that initial timescales range from one byte to dozens.
        inputs[0] += np.linspace(-2, 1, units)
        recurrent = normal(0.5 * units**-0.5, 3, 2, units, units)
        return cls(
            inputs,
            recurrent,
            normal(units**-0.5, 2, num_labels, units),
            normal(0, num_labels, 1),
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the label probabilities at each position, with shape (steps, labels, batch)."""
        return self._softmax(self._states(_symbols(windows)))

    def _states(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return hidden states of shape (1 + steps, direction, batch, units), zero state first."""
        steps, _, batch_size = symbols.shape
        states = np.empty(
            (1 + steps, 2, batch_size, self.inputs.shape[-1]), self.inputs.dtype
        )
        states[0] = 0
        for step, (prev_state, next_state) in enumerate(zip(states, states[1:])):
            gates = self.inputs.take(symbols[step], axis=1)
            hidden_proj = prev_state @ self.recurrent
            update, reset, candidate = gates
            # (1 + tanh x) / 2 equals sigmoid(2x) and is much faster to compute.
            sigmoid_gates = gates[:2]
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, prev_state, out=next_state)
            next_state *= update
            next_state += prev_state
            if tape is not None:
                tape.append((update, reset, candidate, hidden_proj[2]))
        return states

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.readout @ states[1:].mT
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradient(
        self, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "ByteGru":
        """Backpropagate the weighted sum of per-position cross-entropy losses through time."""
        symbols, tape = _symbols(windows), []
        states = self._states(symbols, tape)
        d_logits = self._softmax(states)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= weights[:, None]
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_outputs = d_direction_logits.mT @ self.readout

        d_gates = np.empty((3, *d_outputs.shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for step in reversed(range(len(windows))):
            update, reset, candidate, hidden_proj = tape[step]
            d_state = d_state + d_outputs[step]
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_update = d_state * (candidate - states[step]) * 2 * update * (1 - update)
            d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
            d_gates[:, step] = d_hidden_proj = np.stack(
                [d_update, d_reset, d_candidate]
            )
            d_hidden_proj[2] *= reset
            d_recurrent += states[step].mT @ d_hidden_proj
            d_state = d_state * (1 - update) + (d_hidden_proj @ self.recurrent.mT).sum(
                axis=0
            )

        unique_symbols = np.unique(symbols)
        one_hot = (unique_symbols[:, None] == symbols.ravel()).astype(states.dtype)
        d_inputs = np.zeros_like(self.inputs)
        d_inputs[:, unique_symbols] = one_hot @ d_gates.reshape(3, symbols.size, -1)
        d_readout = (d_direction_logits @ states[1:]).sum(axis=0)
        return ByteGru(
            d_inputs, d_recurrent, d_readout, d_logits.sum(axis=(0, 2))[:, None]
        )

    def descend(
        self, batches: Iterable[tuple], learning_rates: Iterable[float]
    ) -> None:
        """Train in place with Adam, taking one step per batch of ``gradient`` arguments."""
        first_moments = [np.zeros_like(param) for param in self]
        second_moments = [np.zeros_like(param) for param in self]
        for step, (learning_rate, batch) in enumerate(zip(learning_rates, batches), 1):
            grads = self.gradient(*batch)
            clip_divisor = max(
                1.0, sum(float((grad * grad).sum()) for grad in grads) ** 0.5
            )
            for param, grad, m, v in zip(
                self, grads, first_moments, second_moments, strict=True
            ):
                grad /= clip_divisor
                m += 0.1 * (grad - m)
                v += 0.01 * (grad * grad - v)
                scale = np.sqrt(v / (1 - 0.99**step)) + 1e-6
                param -= float(learning_rate) * m / (1 - 0.9**step) / scale


def _symbols(windows: np.ndarray) -> np.ndarray:
    """Return input embedding indices for both directions, with shape (steps, direction, batch)."""
    forward = windows.astype(np.intp)
    return np.stack([forward, forward[::-1] + _NUM_BYTE_VALUES], axis=1)
