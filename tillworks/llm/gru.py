"""Bidirectional GRU for per-byte classification, trained with backpropagation through time (BPTT).

Gates and candidate states use softsign, which has a similar shape to sigmoid and tanh at a tenth of the cost.
Arrays have shape (time, direction, unit, window), so each time step processes all windows in both directions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_HALF, _ONE = np.float32(0.5), np.float32(1)


class StepCache(NamedTuple):
    """Activations from one time step, cached for the backward pass."""

    inputs: np.ndarray
    previous: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class BiGru(NamedTuple):
    """GRU parameters. Input and recurrent weight rows are ordered as update gate, reset gate, candidate state."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_labels: np.ndarray
    label_bias: np.ndarray

    @classmethod
    def initial(cls, num_labels: int, units: int, rng: np.random.Generator) -> BiGru:
        shapes = [
            (256, 2 * units),
            (2, 3 * units, 2 * units),
            (2, 3 * units, units),
            (2, num_labels, units),
            (num_labels, 1),
        ]
        stds = [1, (2 * units) ** -0.5, units**-0.5, units**-0.5, 0]
        return cls(
            *(
                rng.normal(0, std, shape).astype(np.float32)
                for std, shape in zip(stds, shapes)
            )
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (time, label, window) for input bytes of shape (time, window)."""
        states = np.empty(
            (len(windows), *self._empty_state(windows).shape), self.embedding.dtype
        )
        for t, step in enumerate(self._steps(windows)):
            states[t] = step.state
        return self._label(states)

    def loss_and_gradient(
        self, windows: np.ndarray, weights: np.ndarray, labels: np.ndarray
    ) -> tuple[float, BiGru]:
        """Return the weighted mean cross-entropy and its gradient. Each position's target is its window's label."""
        cache = StepCache(*map(np.stack, zip(*self._steps(windows))))
        grad_logits = self._label(cache.state)
        batch_idx = np.arange(len(labels))
        norm_weights = weights / weights.sum()
        loss = -float(
            (norm_weights * np.log(grad_logits[:, labels, batch_idx] + 1e-30)).sum()
        )
        grad_logits[:, labels, batch_idx] -= 1
        grad_logits *= norm_weights[:, None]
        grad_logits_bidir = np.stack([grad_logits, grad_logits[::-1]], 1)

        grad_input_proj, grad_state_proj = self._through_time(
            cache, self.to_labels.mT @ grad_logits_bidir
        )
        grad_embedding = np.zeros_like(self.embedding)
        np.add.at(
            grad_embedding,
            np.stack([windows, windows[::-1]], 1),
            grad_input_proj.mT @ self.from_input,
        )
        return loss, BiGru(
            grad_embedding,
            (grad_input_proj @ cache.inputs).sum(0),
            (grad_state_proj @ cache.previous.mT).sum(0),
            (grad_logits_bidir @ cache.state.mT).sum(0),
            grad_logits.sum((0, 2))[:, None],
        )

    def _empty_state(self, windows: np.ndarray) -> np.ndarray:
        return np.zeros(
            (2, self.from_state.shape[2], windows.shape[1]), self.embedding.dtype
        )

    def _steps(self, windows: np.ndarray):
        state = self._empty_state(windows)
        units = self.from_state.shape[2]
        for step_bytes in np.stack([windows, windows[::-1]], 1):
            inputs = self.embedding.take(step_bytes, axis=0)
            input_proj = self.from_input @ inputs.mT
            state_proj = self.from_state @ state
            gates = _softsign(input_proj[:, : 2 * units] + state_proj[:, : 2 * units])
            gates *= _HALF
            gates += _HALF
            candidate = gates[:, units:] * state_proj[:, 2 * units :]
            candidate += input_proj[:, 2 * units :]
            prev_state = state
            state = _softsign(candidate) - state
            state *= gates[:, :units]
            state += prev_state
            yield StepCache(
                inputs, prev_state, state_proj[:, 2 * units :], gates, candidate, state
            )

    def _label(self, states: np.ndarray) -> np.ndarray:
        logits = self.to_labels[0] @ states[:, 0]
        logits += self.to_labels[1] @ states[::-1, 1]
        logits += self.label_bias
        logits -= logits.max(1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(1, keepdims=True)
        return logits

    def _through_time(
        self, cache: StepCache, grad_output: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run BPTT and return per-step gradients with respect to the `from_input` and `from_state` projections."""
        update, reset = np.split(cache.gates, 2, axis=2)
        update_deriv, reset_deriv = np.split(
            _HALF * _softsign_derivative(2 * cache.gates - 1), 2, axis=2
        )
        grad_candidate = update * _softsign_derivative(cache.candidate)
        grad_update = (cache.candidate - cache.previous) * update_deriv
        grad_reset = grad_candidate * cache.recalled * reset_deriv
        grad_input_proj = np.concatenate([grad_update, grad_reset, grad_candidate], 2)
        grad_state_proj = np.concatenate(
            [grad_update, grad_reset, grad_candidate * reset], 2
        )

        grad_recurrent = 0
        for t in reversed(range(len(grad_output))):
            grad_state = grad_output[t] + grad_recurrent
            grad_state_tiled = np.tile(grad_state, (1, 3, 1))
            grad_input_proj[t] *= grad_state_tiled
            grad_state_proj[t] *= grad_state_tiled
            grad_recurrent = (
                grad_state * (1 - update[t]) + self.from_state.mT @ grad_state_proj[t]
            )
        return grad_input_proj, grad_state_proj


def _softsign(values: np.ndarray) -> np.ndarray:
    """Apply softsign, x / (1 + |x|), in place."""
    scale = np.abs(values)
    scale += _ONE
    values /= scale
    return values


def _softsign_derivative(outputs: np.ndarray) -> np.ndarray:
    return np.square(1 - np.abs(outputs))
