"""NumPy implementation of a GRU language model (Cho et al., 2014) for training and scoring within one task.

The output is a class-factored softmax (Goodman, 2001): one softmax predicts a class of symbols of similar
frequency, and a second predicts the symbol within it, so a prediction costs about 2 * sqrt(vocabulary size).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from doorstep.llm.batches import lengths_to_offsets

# End-of-document symbol. As an input, it resets the hidden state.
END_SYMBOL = 0

_MOMENTUM, _SQUARES_MOMENTUM = 0.9, 0.99
_MAX_GRADIENT_NORM = 1.0

# Scoring needs no gradients, so it uses longer windows, limited by total symbols and by time steps.
_SCORED_AT_ONCE = 16_384
_MAX_SCORING_WINDOW = 1_024


@dataclass(frozen=True)
class GruConfig:
    """Model dimensions and training hyperparameters.

    Attributes:
        embedding: Input embedding dimension.
        hidden: Hidden state dimension.
        classes: Maximum number of output classes.
        window: Time steps of truncated backpropagation. The hidden state carries over between windows.
        lanes: Batch size, the number of sequences processed in parallel.
        learning_rate: Adam learning rate.
        seed: Random seed for weight initialization.
    """

    embedding: int = 16
    hidden: int = 24
    classes: int = 32
    window: int = 16
    lanes: int = 512
    learning_rate: float = 0.01
    seed: int = 0


class _Layers(NamedTuple):
    """Views into a flat weight array. `output` has a row per symbol, then per class, with bias in the last column."""

    embedding: np.ndarray
    input: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray


class _Step(NamedTuple):
    """Activations of one time step, one column per sequence. `admitted` is -2 times the reset-gated recurrent term."""

    previous: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    admitted: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class Network:
    """A GRU architecture for the given unigram probabilities. The caller owns the weights as a flat array."""

    def __init__(self, unigram_probs: np.ndarray, settings: GruConfig) -> None:
        self.shares = unigram_probs
        self.settings = settings
        # Bin by cumulative square-root frequency so that frequent symbols fall into small classes.
        sqrt_probs = np.sqrt(unigram_probs)
        bins = (
            settings.classes * (np.cumsum(sqrt_probs) - sqrt_probs) / sqrt_probs.sum()
        ).astype(int)
        self.class_of = np.unique(bins, return_inverse=True)[1].astype(np.uint16)
        self.class_starts = lengths_to_offsets(np.bincount(self.class_of))
        output_size = len(unigram_probs) + len(self.class_starts) - 1
        gate_size = 3 * settings.hidden
        self.shapes = [
            (len(unigram_probs), settings.embedding),
            (gate_size, settings.embedding),
            (gate_size, settings.hidden),
            (gate_size, 1),
            (output_size, settings.hidden + 1),
        ]
        self.offsets = lengths_to_offsets(
            [rows * columns for rows, columns in self.shapes]
        )

    def first_weights(self) -> np.ndarray:
        """Return initial weights that predict the unigram distribution regardless of context."""
        weights = np.zeros(self.offsets[-1], np.float32)
        layers = self._layers(weights)
        rng = np.random.default_rng(self.settings.seed)
        for matrix in (layers.embedding, layers.input, layers.recurrent):
            matrix[:] = rng.normal(0, matrix.shape[1] ** -0.5, matrix.shape)
        class_probs = np.bincount(self.class_of, self.shares)
        layers.output[:, -1] = np.log(
            np.concatenate([self.shares / class_probs[self.class_of], class_probs])
        )
        return weights

    def train(
        self, weights: np.ndarray, streams: Iterable[np.ndarray]
    ) -> tuple[np.ndarray, int]:
        """Train for one epoch over the streams. Return the updated weights and the number of symbols processed."""
        weights, first_moment, second_moment = (
            weights.copy(),
            np.zeros_like(weights),
            np.zeros_like(weights),
        )
        num_updates = symbols_seen = 0
        for symbols in streams:
            symbols_seen += len(symbols)
            for gradient in self.window_gradients(weights, symbols):
                num_updates += 1
                gradient /= max(1.0, np.linalg.norm(gradient) / _MAX_GRADIENT_NORM)
                first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
                second_moment += (1 - _SQUARES_MOMENTUM) * (gradient**2 - second_moment)
                bias_correction = (1 - _SQUARES_MOMENTUM**num_updates) ** 0.5 / (
                    1 - _MOMENTUM**num_updates
                )
                weights -= (
                    self.settings.learning_rate
                    * bias_correction
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-6)
                )
        return weights, symbols_seen

    def log_likelihoods(
        self, weights: np.ndarray, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-likelihood of each document in a stream, carrying hidden state across windows."""
        layers = self._layers(weights)
        inputs = np.roll(symbols, 1)
        starts = lengths_to_offsets(lengths)
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths)
        for batch_start in range(0, len(lengths), self.settings.lanes):
            batch = longest_first[batch_start : batch_start + self.settings.lanes]
            state = np.zeros((self.settings.hidden, len(batch)), weights.dtype)
            offset = 0
            while len(batch):
                window = min(1 + _SCORED_AT_ONCE // len(batch), _MAX_SCORING_WINDOW)
                positions = np.arange(offset, min(offset + window, lengths[batch[0]]))[
                    :, None
                ]
                is_valid = positions < lengths[batch]
                indices = np.minimum(starts[batch] + positions, len(symbols) - 1)
                steps = self._read(layers, inputs[indices], state)
                order, states, softmax_groups = self._by_class(
                    steps, symbols[indices], is_valid
                )
                log_probs = np.zeros(len(order), weights.dtype)
                for rows, span, target_indices in softmax_groups:
                    logits = _logits(layers.output[rows], states[span])
                    log_probs[span] += logits.take(target_indices) - np.log(
                        np.exp(logits, out=logits).sum(axis=0)
                    )
                totals[batch] += np.bincount(order % len(batch), log_probs)
                offset += len(positions)
                batch = batch[lengths[batch] > offset]
                state = steps[-1].state[:, : len(batch)]
        return totals

    def window_gradients(
        self, weights: np.ndarray, symbols: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Split a stream into parallel sequences and yield each window's mean loss gradient at the current weights."""
        window = self.settings.window
        seq_len = window * -(-len(symbols) // (window * self.settings.lanes))
        positions = np.arange(seq_len)[:, None] + np.arange(0, len(symbols), seq_len)
        layers = self._layers(weights)
        inputs = np.roll(symbols, 1)
        state = np.zeros((self.settings.hidden, positions.shape[1]), weights.dtype)
        for indices in np.split(positions, seq_len // window):
            is_valid = indices < len(symbols)
            window_inputs = inputs.take(indices, mode="clip")
            gradient = np.zeros_like(weights)
            grads = self._layers(gradient)
            steps = self._read(layers, window_inputs, state)
            grad_states = self._output_slopes(
                layers, steps, symbols.take(indices, mode="clip"), is_valid, grads
            )
            self._propagate_back(layers, window_inputs, steps, grad_states, grads)
            state = steps[-1].state
            yield gradient / int(is_valid.sum())

    def _layers(self, weights: np.ndarray) -> _Layers:
        return _Layers(
            *map(np.reshape, np.split(weights, self.offsets[1:-1]), self.shapes)
        )

    def _read(
        self, layers: _Layers, inputs: np.ndarray, state: np.ndarray
    ) -> list[_Step]:
        """Run the forward pass, computing sigmoid as 1 / (1 + exp(-x)) and tanh as 2 / (1 + exp(-2x)) - 1 in place."""
        hidden_size, steps = self.settings.hidden, []
        one = np.ones((), state.dtype)
        two = np.full((), 2, state.dtype)
        scales = np.repeat([-two, -one, -one], hidden_size)[:, None]
        recurrent = scales * layers.recurrent
        input_proj = (scales * layers.input) @ layers.embedding.take(
            inputs, axis=0
        ).transpose(0, 2, 1)
        input_proj += scales * layers.gate_bias
        state_masks = (inputs != END_SYMBOL).astype(state.dtype)
        with np.errstate(over="ignore"):
            for candidate, gates, mask in zip(
                input_proj[:, :hidden_size], input_proj[:, hidden_size:], state_masks
            ):
                prev_state = state * mask
                hidden_proj = recurrent.dot(prev_state)
                gates += hidden_proj[hidden_size:]
                np.divide(one, np.add(np.exp(gates, gates), one, gates), gates)
                reset, update = gates[:hidden_size], gates[hidden_size:]
                gated_hidden = reset * hidden_proj[:hidden_size]
                candidate += gated_hidden
                np.divide(
                    two, np.add(np.exp(candidate, candidate), one, candidate), candidate
                )
                candidate -= one
                state = prev_state - candidate
                state *= update
                state += candidate
                steps.append(
                    _Step(prev_state, reset, update, gated_hidden, candidate, state)
                )
        return steps

    def _by_class(
        self, steps: list[_Step], targets: np.ndarray, is_valid: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[tuple[slice, slice, np.ndarray]]]:
        """Return valid positions sorted by target class, their states with a bias column, and the softmax groups.

        Each group holds its output layer rows, its slice of the positions, and its targets' flat indices in the logits.
        """
        (positions,) = is_valid.ravel().nonzero()
        order = positions[
            np.argsort(self.class_of[targets.take(positions)], kind="stable")
        ]
        states = np.ones(
            (*targets.shape, self.settings.hidden + 1), steps[0].state.dtype
        )
        states[..., :-1] = np.array([step.state for step in steps]).transpose(0, 2, 1)
        targets = targets.take(order)
        columns = np.arange(len(order))
        classes = self.class_of[targets].astype(np.intp)
        counts = np.bincount(classes)
        bounds = lengths_to_offsets(counts)
        target_indices = (
            (targets - self.class_starts[classes]) * counts[classes]
            + columns
            - bounds[classes]
        )
        softmax_groups = [
            (slice(len(self.shares), None), slice(None), classes * len(order) + columns)
        ]
        for (row_start, row_end), (start, end) in zip(
            pairwise(self.class_starts.tolist()), pairwise(bounds.tolist())
        ):
            if end > start and row_end - row_start > 1:
                softmax_groups.append(
                    (
                        slice(row_start, row_end),
                        slice(start, end),
                        target_indices[start:end],
                    )
                )
        return (
            order,
            states.reshape(is_valid.size, -1).take(order, axis=0),
            softmax_groups,
        )

    def _output_slopes(
        self,
        layers: _Layers,
        steps: list[_Step],
        targets: np.ndarray,
        is_valid: np.ndarray,
        grads: _Layers,
    ) -> np.ndarray:
        """Write the summed loss gradient to `grads.output` and return state gradients per time step and sequence."""
        order, states, softmax_groups = self._by_class(steps, targets, is_valid)
        grad_sorted_states = np.zeros((len(order) + 1, states.shape[1]), states.dtype)
        for rows, span, target_indices in softmax_groups:
            grad_logits = _logits(layers.output[rows], states[span])
            grad_logits /= np.exp(grad_logits, out=grad_logits).sum(axis=0)
            grad_logits.ravel()[target_indices] -= 1
            np.dot(grad_logits, states[span], out=grads.output[rows])
            grad_sorted_states[:-1][span] += grad_logits.T.dot(layers.output[rows])
        # Padding positions map to the extra row of zeros.
        inverse_order = np.full(is_valid.shape, len(order))
        inverse_order.put(order, np.arange(len(order)))
        return grad_sorted_states.take(inverse_order, axis=0)[..., :-1]

    def _propagate_back(
        self,
        layers: _Layers,
        inputs: np.ndarray,
        steps: list[_Step],
        grad_states: np.ndarray,
        grads: _Layers,
    ) -> None:
        grad_inputs = np.empty(
            (self.settings.embedding, *inputs.shape), grad_states.dtype
        )
        grad_carry = 0
        for t, step in reversed(list(enumerate(steps))):
            grad_state = np.ascontiguousarray(grad_states[t].T) + grad_carry
            grad_candidate = grad_state * (1 - step.update)
            grad_pre_tanh = grad_candidate * (1 - step.candidate**2)
            grad_hidden_proj = grad_pre_tanh * step.reset
            grad_reset = grad_pre_tanh * step.admitted * (step.reset - 1) / 2
            grad_gates = np.concatenate(
                [
                    grad_hidden_proj,
                    grad_reset,
                    grad_candidate * (step.state - step.candidate),
                ]
            )
            grads.recurrent[:] += grad_gates @ step.previous.T
            grad_carry = (
                grad_state * step.update + layers.recurrent.T @ grad_gates
            ) * (inputs[t] != END_SYMBOL)

            # The input's contribution to the candidate state bypasses the reset gate.
            grad_gates[: len(grad_pre_tanh)] = grad_pre_tanh
            grads.input[:] += grad_gates @ layers.embedding.take(inputs[t], axis=0)
            grads.gate_bias[:, 0] += grad_gates.sum(axis=1)
            grad_inputs[:, t] = layers.input.T @ grad_gates
        for column, grad_input in zip(grads.embedding.T, grad_inputs):
            column[:] = np.bincount(inputs.ravel(), grad_input.ravel(), len(column))


def _logits(output: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Return one column of logits per state, shifted to a maximum of 0 for numerical stability."""
    logits = output.dot(states.T)
    logits -= logits.max(axis=0)
    return logits
