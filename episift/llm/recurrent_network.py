"""A bidirectional gated recurrent unit (GRU) network (Cho et al., 2014) for byte-level sequence labelling.

Given the input term x and the recurrent term u = h U of each of three gates, a step maps the hidden state h to h'::

    reset = s(x0 + u0)    update = s(x1 + u1)    candidate = tanh(x2 + reset * u2)
    h' = h + update * (candidate - h)            where s(a) = (1 + tanh a) / 2 = sigmoid(2a)

One GRU runs forward and one backward, and their two hidden states at a position predict its label. The
input is a batch of *windows*: a byte matrix with one row per position and one column per text segment.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256
"""The symbol that pads a window after the end of its text."""

_SYMBOLS, _GATES, _DIRECTIONS = PADDING + 1, 3, 2
_MOMENTUM_DECAY, _SCALE_DECAY = 0.9, 0.99
_MAX_GRADIENT_NORM = 1.0


class Network(NamedTuple):
    """Model weights.

    ``inputs`` and ``recurrent`` are indexed by gate and direction, and ``outputs`` by direction and label.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, num_labels: int, rng: np.random.Generator
    ) -> "Network":
        """Initialize random weights, biasing the update gates so that some units forget slowly and others quickly."""
        inputs = rng.normal(0, 0.1, (_GATES, _DIRECTIONS, _SYMBOLS, hidden_size))
        inputs[1] += np.linspace(-1.5, 1, hidden_size)
        recurrent = rng.normal(
            0,
            0.5 / math.sqrt(hidden_size),
            (_GATES, _DIRECTIONS, hidden_size, hidden_size),
        )
        outputs = rng.normal(
            0, 1 / math.sqrt(hidden_size), (_DIRECTIONS, num_labels, hidden_size)
        )
        return cls(
            *(
                param.astype(np.float32)
                for param in (inputs, recurrent, outputs, np.zeros((num_labels, 1)))
            )
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the label probabilities, indexed by position, label and window."""
        return self._labelled([state for *_, state in self._steps(windows)])

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean per-byte cross-entropy loss by backpropagation through time."""
        gates, hidden_proj, states = zip(*self._steps(windows))
        loss_mask = (windows != PADDING)[:, None]
        d_logits = self._labelled(states) - (
            labels[:, None] == np.arange(len(self.biases))[:, None]
        )
        d_logits *= loss_mask / loss_mask.sum()
        d_logits_by_step = _to_bidirectional(d_logits)
        d_state_from_logits = d_logits_by_step.mT @ self.outputs

        d_gates = []
        d_recurrent = np.zeros_like(self.recurrent)
        initial_state = d_state = np.zeros_like(states[0])
        for step in reversed(range(len(windows))):
            (reset, update, candidate), prev_state = gates[step], (
                states[step - 1] if step else initial_state
            )
            d_state = d_state + d_state_from_logits[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * 2 * update * (1 - update)
            d_reset = d_candidate * hidden_proj[step] * 2 * reset * (1 - reset)
            d_gates.append(np.stack([d_reset, d_update, d_candidate]))
            d_hidden_proj = np.stack([d_reset, d_update, d_candidate * reset])
            d_recurrent += prev_state.mT @ d_hidden_proj
            d_state = d_state * (1 - update) + (d_hidden_proj @ self.recurrent.mT).sum(
                axis=0
            )

        d_inputs = np.zeros_like(self.inputs)
        unique_symbols = np.unique(windows)
        one_hot = (
            np.concatenate(_to_bidirectional(windows)[::-1], axis=1)[:, None]
            == unique_symbols[:, None]
        )
        d_inputs[:, :, unique_symbols] = one_hot.astype(
            d_inputs.dtype
        ) @ np.concatenate(d_gates, axis=2)
        d_outputs = (d_logits_by_step @ np.stack(states)).sum(axis=0)
        return Network(
            d_inputs, d_recurrent, d_outputs, d_logits.sum(axis=(0, 2))[:, None]
        )

    def _steps(
        self, windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run both directions, yielding each step's three gates, candidate recurrent term and new hidden state."""
        inputs = self.inputs.reshape(_GATES, _DIRECTIONS * _SYMBOLS, -1)
        state = np.zeros((_DIRECTIONS, windows.shape[1], inputs.shape[2]), inputs.dtype)
        for symbols in (
            _to_bidirectional(windows) + _SYMBOLS * np.arange(_DIRECTIONS)[:, None]
        ):
            gates = inputs.take(symbols, axis=1)
            hidden_proj = state @ self.recurrent
            (reset, update, candidate), sigmoid_gates = gates, gates[:2]
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            state = state + update * (candidate - state)
            yield gates, hidden_proj[2], state

    def _labelled(self, states: Iterable[np.ndarray]) -> np.ndarray:
        direction_logits = np.stack([self.outputs @ state.mT for state in states])
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    network: Network,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    steps: int,
    lr: float,
) -> None:
    """Train in place on batches of windows and labels using Adam, decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        grads = network.gradient(*next(batches))
        clip_divisor = max(
            1.0, math.hypot(*map(np.linalg.norm, grads)) / _MAX_GRADIENT_NORM
        )
        step_size = (
            lr
            * (1 - (step - 1) / steps)
            * math.sqrt(1 - _SCALE_DECAY**step)
            / (1 - _MOMENTUM_DECAY**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += (1 - _MOMENTUM_DECAY) * (grad / clip_divisor - first_moment)
            second_moment += (1 - _SCALE_DECAY) * (
                (grad / clip_divisor) ** 2 - second_moment
            )
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _to_bidirectional(sequence: np.ndarray) -> np.ndarray:
    """Stack a sequence with its reverse, so that the result is indexed by time step and direction."""
    return np.stack([sequence, sequence[::-1]], axis=1)
