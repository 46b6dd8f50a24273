"""A small gated recurrent network (Cho et al., 2014) that predicts the next symbol of a stream.

The output is factored by class (Goodman, 2001): one softmax predicts the class, and another the
symbol within it, so a prediction costs about the square root of the vocabulary size. A stream is
split into a batch of sequences and processed one window at a time. The hidden state carries across
windows and resets only at document boundaries, while gradients stop at the start of each window
(truncated backpropagation through time).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# End-of-document symbol, also used as the input for predicting a document's first symbol.
END_SYMBOL = 0

_SCORED_AT_ONCE = 1 << 14
# Logits up to this magnitude can be exponentiated and summed without overflowing float32.
_MAX_SAFE_LOGIT = 60
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class NetworkShape:
    """The hidden size (``width``) and the symbol id boundaries of classes (``class_bounds``)."""

    width: int
    class_bounds: tuple[int, ...]

    @property
    def parts(self) -> dict[str, tuple[int, int]]:
        """The shape of each parameter matrix. The three gates are reset, update and candidate."""
        width = self.width
        n_classes = len(self.class_bounds) - 1
        n_symbols = self.class_bounds[-1]
        return {
            "embeddings": (n_symbols, width),
            "input_weights": (3 * width, width),
            "state_weights": (3 * width, width),
            "gate_biases": (3 * width, 1),
            "class_weights": (n_classes, width),
            "class_biases": (n_classes, 1),
            "symbol_weights": (n_symbols, width),
            "symbol_biases": (n_symbols, 1),
        }

    def matrices(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat parameter or gradient vector into matrix views according to ``parts``."""
        chunks = np.split(
            vector, np.cumsum([*map(math.prod, self.parts.values())])[:-1]
        )
        return {
            name: chunk.reshape(self.parts[name])
            for name, chunk in zip(self.parts, chunks)
        }

    def first_parameters(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Initialise parameters to predict unigram frequencies. ``counts`` must be positive."""
        rng = np.random.default_rng(seed)
        vector = np.zeros(sum(map(math.prod, self.parts.values())), np.float32)
        params = self.matrices(vector)
        params["embeddings"][:] = rng.normal(0, 0.1, params["embeddings"].shape)
        for name in ("input_weights", "state_weights"):
            params[name][:] = rng.normal(0, self.width**-0.5, params[name].shape)
        # Spread the update gate biases so that units range from short-term to long-term memory.
        params["gate_biases"][self.width : 2 * self.width, 0] = np.linspace(
            -1, 3, self.width
        )
        class_counts = np.add.reduceat(counts, self.class_bounds[:-1])
        params["class_biases"][:, 0] = np.log(class_counts / counts.sum())
        class_sizes = np.diff(self.class_bounds)
        params["symbol_biases"][:, 0] = np.log(
            counts / class_counts.repeat(class_sizes)
        )
        return vector


class GruNetwork:
    """A GRU language model over streams of whole documents, each ending in ``END_SYMBOL``."""

    def __init__(self, shape: NetworkShape, parameters: np.ndarray) -> None:
        self.shape = shape
        self.parameters = parameters.copy()
        self._own = shape.matrices(self.parameters)
        class_sizes = np.diff(shape.class_bounds)
        self._class_of = np.arange(len(class_sizes), dtype=np.uint16).repeat(
            class_sizes
        )

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log-probability, given its document's earlier symbols."""
        inputs = np.roll(stream, 1)
        result = np.zeros(len(stream), self.parameters.dtype)
        doc_starts = np.flatnonzero(inputs == END_SYMBOL)
        # Each sequence holds whole documents and is dropped from the batch once they are scored.
        offsets = doc_starts[
            np.diff(doc_starts // math.isqrt(len(stream) + 1), prepend=-1) > 0
        ]
        ends = np.append(offsets[1:], len(stream))
        state = self._cleared(len(offsets))
        layers = self._output_layers()
        while len(offsets):
            n_steps = min(_SCORED_AT_ONCE // len(offsets) + 1, (ends - offsets).max())
            window = offsets + np.arange(n_steps)[:, None]
            states, _, _ = self._forward(inputs.take(window, mode="clip"), state)
            targets = stream.take(window, mode="clip")
            mask = window < ends
            order, log_probs = self._by_class(
                states[1:], targets, mask, layers, _Softmax.logs
            )
            result[window.take(order)] = log_probs
            active = offsets + n_steps < ends
            offsets = offsets[active] + n_steps
            ends = ends[active]
            state = states[-1][:, active]
        return result

    def train(
        self, stream: np.ndarray, window: int, n_updates: int, rate: float
    ) -> None:
        """Train for one epoch over the stream, in at most ``n_updates`` Adam steps."""
        mean = np.zeros_like(self.parameters)
        mean_square = np.zeros_like(self.parameters)
        for step, gradient in enumerate(
            self._gradients(stream, window, n_updates), start=1
        ):
            mean += (1 - _MOMENTUM) * (gradient - mean)
            mean_square += (1 - _SQUARE_MOMENTUM) * (gradient * gradient - mean_square)
            bias_correction = math.sqrt(1 - _SQUARE_MOMENTUM**step) / (
                1 - _MOMENTUM**step
            )
            # The gradient is summed over symbols. A large epsilon damps updates for rare symbols.
            self.parameters -= (
                rate * bias_correction * mean / (np.sqrt(mean_square) + 0.3)
            )

    def gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of one window's negative log-likelihood and its final hidden state.

        The first three arguments have shape (steps, batch). The loss covers true ``mask`` entries.
        """
        gradient = np.zeros_like(self.parameters)
        width = self.shape.width
        params = self._own
        grads = self.shape.matrices(gradient)
        states, gates, candidate_proj = self._forward(inputs, state)
        layers = self._output_layers()
        order, d_output = self._by_class(
            states[1:], targets, mask, layers, _Softmax.backward
        )
        for name, layer in layers.items():
            grads[f"{name}_weights"] += layer.slopes[:, :-1]
            grads[f"{name}_biases"] += layer.slopes[:, -1:]
        ranks = np.zeros(targets.shape, np.intp)
        ranks.put(order, np.arange(len(order)))
        d_states = d_output.take(ranks, axis=0)
        d_states[~mask] = 0

        d_gates = np.empty_like(gates)
        d_next = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            state_mask = (inputs[step] != END_SYMBOL).astype(gradient.dtype)
            prev_state = states[step] * state_mask
            d_hidden = d_states[step].T.copy() + d_next
            reset, update, candidate = gates[step].reshape(3, width, -1)
            d_reset, d_update, d_candidate = d_gates[step].reshape(3, width, -1)
            d_carry = d_hidden * update
            d_candidate_out = d_hidden - d_carry
            np.multiply(d_candidate_out, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_candidate_out * update, prev_state - candidate, out=d_update)
            d_candidate_proj = d_candidate * reset
            np.multiply(d_candidate_proj * candidate_proj[step], 1 - reset, out=d_reset)
            d_state_proj = np.concatenate([d_reset, d_update, d_candidate_proj])
            grads["state_weights"] += d_state_proj @ prev_state.T
            d_next = (d_carry + params["state_weights"].T @ d_state_proj) * state_mask

        grads["gate_biases"] += d_gates.sum(axis=0).sum(axis=1, keepdims=True)
        grads["input_weights"] += (
            d_gates @ params["embeddings"].take(inputs, axis=0)
        ).sum(axis=0)
        d_embedding = params["input_weights"].T @ d_gates
        symbols = inputs.ravel().astype(np.intp)
        for unit, column in enumerate(grads["embeddings"].T):
            column[:] = np.bincount(symbols, d_embedding[:, unit].ravel(), len(column))
        return gradient, states[-1]

    def _gradients(
        self, stream: np.ndarray, window: int, n_updates: int
    ) -> Iterator[np.ndarray]:
        """Split the stream into equal-length sequences and yield one gradient per window."""
        batch_size = len(stream) // (window * n_updates) + 1
        length = -(-len(stream) // batch_size)
        inputs = np.roll(stream, 1)
        state = self._cleared(batch_size)
        for start in range(0, length, window):
            idx = (
                np.arange(batch_size) * length
                + np.arange(length)[start : start + window, None]
            )
            batch = (array.take(idx, mode="clip") for array in (inputs, stream))
            gradient, state = self.gradient(*batch, idx < len(stream), state)
            yield gradient

    def _cleared(self, batch_size: int) -> np.ndarray:
        return np.zeros((self.shape.width, batch_size), self.parameters.dtype)

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return initial and per-step states, gates, and the candidate's recurrent projections."""
        params, width = self._own, self.shape.width
        gates = params["input_weights"] @ params["embeddings"].take(
            inputs, axis=0
        ).transpose(0, 2, 1)
        gates += params["gate_biases"]
        states = np.empty((len(inputs) + 1, *state.shape), state.dtype)
        states[0], candidate_proj = state, np.empty_like(states[1:])
        for step, state_mask in enumerate((inputs != END_SYMBOL).astype(state.dtype)):
            hidden = states[step] * state_mask
            state_proj = params["state_weights"] @ hidden
            sigmoid_gates = gates[step, : 2 * width]
            candidate = gates[step, 2 * width :]
            sigmoid_gates += state_proj[: 2 * width]
            _sigmoid_inplace(sigmoid_gates)
            candidate_proj[step] = state_proj[2 * width :]
            candidate += sigmoid_gates[:width] * candidate_proj[step]
            np.tanh(candidate, out=candidate)
            hidden -= candidate
            hidden *= sigmoid_gates[width:]
            np.add(candidate, hidden, out=states[step + 1])
        return states, gates, candidate_proj

    def _output_layers(self) -> dict[str, _Softmax]:
        return {
            name: _Softmax(self._own[f"{name}_weights"], self._own[f"{name}_biases"])
            for name in ("class", "symbol")
        }

    def _by_class(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
        layers: dict[str, _Softmax],
        layer_fn: Callable[..., np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the valid targets' indices sorted by class, and both layers' summed results."""
        bounds = self.shape.class_bounds
        width = self.shape.width
        classes = np.where(mask, self._class_of[targets], len(bounds)).ravel()
        order = np.argsort(classes, kind="stable")[: np.count_nonzero(mask)]
        rows = np.ones((*targets.shape, width + 1), states.dtype)
        for unit in range(width):
            rows[:, :, unit] = states[:, unit]
        rows = rows.reshape(-1, width + 1).take(order, axis=0)
        targets = targets.take(order).astype(np.intp)
        classes = classes.take(order).astype(np.intp)

        result = layer_fn(layers["class"], slice(None), rows, classes)
        class_ranges = pairwise(
            np.searchsorted(classes, np.arange(len(bounds))).tolist()
        )
        for (start, end), (low, high) in zip(class_ranges, pairwise(bounds)):
            if start < end and high - low > 1:
                batch = rows[start:end], targets[start:end] - low
                result[start:end] += layer_fn(
                    layers["symbol"], slice(low, high), *batch
                )
        return order, result


class _Softmax:
    """A softmax output layer. Biases are the last weight column, so states need a trailing 1."""

    def __init__(self, weights: np.ndarray, biases: np.ndarray) -> None:
        self._weights = weights
        self._extended = np.hstack([weights, biases])
        self.slopes = np.zeros_like(self._extended)
        # Hidden state values lie in [-1, 1], so each row's L1 norm bounds its logit.
        self._may_overflow = np.abs(self._extended).sum(axis=1).max() > _MAX_SAFE_LOGIT

    def logs(self, rows: slice, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each state's target log-probability under a softmax over ``rows``."""
        scores, target_indices = self._scores(rows, states, targets)
        return scores.take(target_indices) - np.log(
            np.exp(scores, out=scores).sum(axis=0)
        )

    def backward(
        self, rows: slice, states: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Accumulate cross-entropy parameter gradients in ``slopes`` and return state gradients."""
        scores, target_indices = self._scores(rows, states, targets)
        scores *= 1 / np.exp(scores, out=scores).sum(axis=0)
        scores.ravel()[target_indices] -= 1
        self.slopes[rows] += scores @ states
        return scores.T @ self._weights[rows]

    def _scores(
        self, rows: slice, states: np.ndarray, targets: np.ndarray
    ) -> list[np.ndarray]:
        scores = self._extended[rows] @ states.T
        if self._may_overflow:
            scores -= scores.max(axis=0)
        return [scores, targets * len(targets) + np.arange(len(targets))]


def _sigmoid_inplace(values: np.ndarray) -> None:
    """Apply the sigmoid function in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
