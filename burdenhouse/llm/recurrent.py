"""A GRU language model over integer symbol IDs, trained or applied within a single task.

The output layer is a class-factored softmax, P(symbol) = P(class) * P(symbol | class), so a
prediction computes about 2 * sqrt(V) logits for a vocabulary of size V. Sequences are batched and
processed one window of time steps at a time, with the hidden state carried between windows.
"""

import math
from collections.abc import Iterable

import numpy as np

# Training: the truncated backpropagation window, and the minimum and maximum batch size.
_BPTT_STEPS = 16
_BATCH_SIZE_BOUNDS = (4, 512)
_UPDATES_PER_STREAM = 64
_SCORED_AT_ONCE = 8_192

# Adam's beta1 and beta2 (moment decay rates) and epsilon (avoids division by zero).
_MOMENTUM, _MEMORY, _GUARD = 0.9, 0.99, 1e-5


class Weights:
    """Named views into a flat parameter vector. Gates are stacked as update, reset, candidate."""

    def __init__(
        self, symbols: int, num_classes: int, width: int, dtype: type = np.float32
    ):
        shapes = [
            (symbols, width),
            (3 * width, width),
            (3 * width, width),
            (3 * width, 1),
        ]
        shapes += [
            (num_classes, width),
            (num_classes, 1),
            (symbols, width),
            (symbols, 1),
        ]
        end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
        self.sizes = symbols, num_classes, width, dtype
        self.flat = np.zeros(end_offsets[-1], dtype)
        views = [
            part.reshape(shape)
            for part, shape in zip(np.split(self.flat, end_offsets), shapes)
        ]
        self.embedding, self.from_input, self.from_state, self.gate_bias = views[:4]
        self.to_class, self.class_bias, self.to_symbol, self.symbol_bias = views[4:]

    def __reduce__(self):
        return Weights, self.sizes, self.flat

    def __setstate__(self, flat: np.ndarray) -> None:
        self.flat[:] = flat


class GRUNetwork:
    """A GRU over symbol IDs in descending frequency order. `end` ends a sequence and resets the state."""

    def __init__(
        self, counts: np.ndarray, end: int, width: int, dtype: type = np.float32
    ):
        counts = counts + 1.0
        mass = np.sqrt(counts)
        cumulative_mass = (np.cumsum(mass) - mass) / mass.sum()
        bins = (cumulative_mass * math.sqrt(len(counts) / 2)).astype(int)
        _, class_starts, class_ids = np.unique(
            bins, return_index=True, return_inverse=True
        )
        self.end, self.width = end, width
        self.class_of = class_ids.astype(np.int16)
        self.class_bounds = np.append(class_starts, len(counts))
        self.weights = weights = Weights(len(counts), len(class_starts), width, dtype)
        # Initialize to the unigram model, so training only has to learn the effect of context.
        rng = np.random.default_rng(0)
        for matrix in (weights.embedding, weights.from_input, weights.from_state):
            matrix[:] = rng.normal(0, width**-0.5, matrix.shape)
        weights.gate_bias[:width, 0] = np.linspace(-3, 2, width)
        weights.class_bias[:, 0] = np.log(
            np.add.reduceat(counts, class_starts) / counts.sum()
        )
        weights.symbol_bias[:, 0] = np.log(counts / counts[class_starts][class_ids])

    def train(self, streams: Iterable[np.ndarray], rate: float) -> int:
        """Train with truncated BPTT on streams of complete sequences and return the symbol count."""
        params = self.weights.flat
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        num_updates = 0
        num_symbols = 0
        for stream in streams:
            batch_size = int(
                np.clip(
                    len(stream) // (_BPTT_STEPS * _UPDATES_PER_STREAM),
                    *_BATCH_SIZE_BOUNDS,
                )
            )
            padded = np.concatenate(
                [[self.end], stream, np.full(-len(stream) % batch_size, -1)]
            )
            inputs, targets = (
                ids.reshape(batch_size, -1).T for ids in (padded[:-1], padded[1:])
            )
            state = np.zeros((self.width, batch_size), params.dtype)
            for start in range(0, len(inputs), _BPTT_STEPS):
                window = slice(start, start + _BPTT_STEPS)
                gradient, state = self.gradient(inputs[window], targets[window], state)
                num_updates += 1
                first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
                second_moment += (1 - _MEMORY) * (gradient * gradient - second_moment)
                bias_correction = math.sqrt(1 - _MEMORY**num_updates) / (
                    1 - _MOMENTUM**num_updates
                )
                params -= (
                    rate
                    * bias_correction
                    * first_moment
                    / (np.sqrt(second_moment) + _GUARD)
                )
            num_symbols += len(stream)
        return num_symbols

    def log_likelihoods(self, stream: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's natural log probability. Finished sequences leave the batch."""
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        inputs = np.append(self.end, stream)
        state = np.zeros((self.width, len(order)), self.weights.flat.dtype)
        totals, steps_done = np.zeros(len(order)), 0
        while batch_size := np.count_nonzero(lengths > steps_done):
            steps = np.arange(
                steps_done,
                min(steps_done + _SCORED_AT_ONCE // batch_size + 1, lengths[0]),
            )[:, None]
            is_active = steps < lengths[:batch_size]
            positions = np.where(is_active, starts[:batch_size] + steps, 0)
            states = self._run(inputs[positions], state[:, :batch_size])[0]
            log_probs, _ = self._predict(
                states.transpose(0, 2, 1)[is_active], stream[positions[is_active]]
            )
            totals[order[:batch_size]] += np.bincount(
                np.nonzero(is_active)[1], log_probs, batch_size
            )
            state = states[-1]
            steps_done = steps_done + len(steps)
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's mean loss and the final state. Targets of -1 are ignored."""
        weights, width = self.weights, self.width
        grads = Weights(*weights.sizes)
        states, prev_states, gates, recurrent_terms, embedded = self._run(inputs, state)
        has_target = targets >= 0
        d_states = np.zeros((*inputs.shape, width), states.dtype)
        target_states = states.transpose(0, 2, 1)[has_target]
        _, d_states[has_target] = self._predict(
            target_states, targets[has_target], grads
        )
        d_gates, d_prev_state = np.empty_like(gates), 0
        for step in reversed(range(len(inputs))):
            update, reset, candidate = gates[step].reshape(3, width, -1)
            d_update, d_reset, d_candidate = d_gates[step].reshape(3, width, -1)
            d_state = np.add(d_states[step].T, d_prev_state, order="C")
            d_gated = d_state * update
            d_update[:] = d_gated * (1 - update) * (candidate - prev_states[step])
            d_candidate[:] = d_gated * (1 - candidate * candidate)
            d_recurrent = d_candidate * reset
            d_reset[:] = d_recurrent * (1 - reset) * recurrent_terms[step]
            d_state_proj = np.concatenate([d_update, d_reset, d_recurrent])
            grads.from_state += d_state_proj @ prev_states[step].T
            d_prev_state = d_state - d_gated + weights.from_state.T @ d_state_proj
            d_prev_state[:, inputs[step] == self.end] = 0
        grads.from_input += (d_gates @ embedded).sum(axis=0)
        grads.gate_bias[:, 0] = d_gates.sum(axis=0).sum(axis=1)
        flat_indices = inputs[:, None, :] * width + np.arange(width)[:, None]
        d_embedded = weights.from_input.T @ d_gates
        np.add.at(grads.embedding.reshape(-1), flat_indices.ravel(), d_embedded.ravel())
        return grads.flat / int(has_target.sum()), states[-1]

    def _run(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass. Return states as (steps, width, batch) and activations for backprop."""
        weights, width = self.weights, self.width
        embedded = weights.embedding.take(inputs, axis=0)
        gates = weights.from_input @ embedded.transpose(0, 2, 1)
        gates += weights.gate_bias
        state_mask = (inputs != self.end).astype(gates.dtype, order="C")
        states, prev_states, recurrent_terms = np.empty(
            (3, len(inputs), *state.shape), gates.dtype
        )
        for step, gate in enumerate(gates):
            state = np.multiply(state, state_mask[step], out=prev_states[step])
            state_proj = weights.from_state @ state
            recurrent_terms[step] = state_proj[2 * width :]
            sigmoid_gates = gate[: 2 * width]
            candidate = gate[2 * width :]
            sigmoid_gates[:] = 0.5 + 0.5 * np.tanh(
                0.5 * (sigmoid_gates + state_proj[: 2 * width])
            )
            np.tanh(
                candidate + sigmoid_gates[width:] * recurrent_terms[step], out=candidate
            )
            state = np.add(
                state, sigmoid_gates[:width] * (candidate - state), out=states[step]
            )
        return states, prev_states, gates, recurrent_terms, embedded

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: Weights | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. If given `grads`, fill it and also return state gradients."""
        weights = self.weights
        class_ids = self.class_of[targets]
        layer_grads = grads and (grads.to_class, grads.class_bias)
        log_probs, d_states = _softmax(
            weights.to_class, weights.class_bias, states, class_ids, layer_grads
        )
        order = np.argsort(class_ids, kind="stable")
        for class_id, rows in enumerate(
            np.split(order, np.cumsum(np.bincount(class_ids))[:-1])
        ):
            class_slice = slice(*self.class_bounds[class_id : class_id + 2])
            if len(rows) and class_slice.stop - class_slice.start > 1:
                layer = weights.to_symbol[class_slice], weights.symbol_bias[class_slice]
                layer_grads = grads and (
                    grads.to_symbol[class_slice],
                    grads.symbol_bias[class_slice],
                )
                local_targets = targets[rows] - class_slice.start
                local_log_probs, d_local = _softmax(
                    *layer, states.take(rows, axis=0), local_targets, layer_grads
                )
                log_probs[rows] += local_log_probs
                if grads:
                    d_states[rows] = d_states.take(rows, axis=0) + d_local
        return log_probs, d_states


def _softmax(
    matrix: np.ndarray,
    bias: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    grads: tuple[np.ndarray, np.ndarray] | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    target_indices = targets.astype(np.int64) * len(targets) + np.arange(len(targets))
    logits = matrix @ states.T
    logits += bias
    logits -= logits.max(axis=0)
    log_probs = logits.take(target_indices)
    probs = np.exp(logits, out=logits)
    totals = probs.sum(axis=0)
    log_probs -= np.log(totals)
    if not grads:
        return log_probs, None
    probs *= 1 / totals
    probs.reshape(-1)[target_indices] -= 1
    grads[0][:], grads[1][:, 0] = probs @ states, probs @ np.ones_like(totals)
    return log_probs, probs.T @ matrix
