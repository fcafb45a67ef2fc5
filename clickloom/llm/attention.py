"""A small causal self-attention language model in NumPy, including backpropagation.

The model has token and position embeddings, one masked attention layer and one feed-forward layer
(both with residual connections), and a hierarchical softmax over the full vocabulary. All weights
are rows of a single matrix, so a training step updates, and a task returns, only the rows used by
its tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from clickloom.errors import InputError
from clickloom.llm.code_tree import ARITY, CodeTree, Level
from clickloom.llm.runs import RaggedArray, concat_ranges

# Clip logits to this bound instead of subtracting their maximum, which is much slower to compute.
_MAX_SCORE = np.float32(40)
_INITIAL_ACCUMULATOR = 1.0


@dataclass(frozen=True)
class Architecture:
    """Model size and sliding window configuration.

    Each window has ``context`` tokens and starts ``stride`` tokens after the previous one.
    Overlapping tokens are scored in the first window and used only as context in the second.
    """

    width: int = 8
    context: int = 16
    stride: int = 12

    def __post_init__(self):
        if self.width < 2 or not 0 < self.stride <= self.context:
            raise InputError(f"a setting is out of range in {self}")


class Windows(NamedTuple):
    """A batch with one row per window: ``inputs``, next-token ``targets`` and a ``scored`` mask."""

    inputs: np.ndarray
    targets: np.ndarray
    scored: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Self:
        return Windows(*(array[indices] for array in self))


class _Layers(NamedTuple):
    """Views into the weight matrix. With one head, the query and key projections merge into one."""

    positions: np.ndarray
    match: np.ndarray
    value: np.ndarray
    expand: np.ndarray
    contract: np.ndarray
    tokens: np.ndarray
    branches: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """A causal language model that uses the tree's last id as both the BOS and EOS token.

    ``accumulators`` holds the running sum of each row's mean squared gradients, for Adagrad.
    """

    architecture: Architecture
    tree: CodeTree
    weights: np.ndarray
    accumulators: np.ndarray

    @classmethod
    def initial(cls, architecture: Architecture, counts: np.ndarray, seed: int) -> Self:
        """Initialise a model that predicts the unigram distribution of ``counts`` in any context."""
        tree = CodeTree.from_counts(counts)
        width = architecture.width
        n_rows = _layer_offsets(architecture, tree)[-1] + tree.log_shares.size
        noise = np.random.default_rng(seed).standard_normal((n_rows, width), np.float32)
        accumulators = np.full(n_rows, _INITIAL_ACCUMULATOR, np.float32)
        model = cls(architecture, tree, noise * (0.5 / width**0.5), accumulators)
        branches = model._layers().branches
        branches[:, :-1], branches[:, -1] = 0, tree.log_shares.ravel()
        return model

    def windows(self, ids: RaggedArray, overlapping: bool = True) -> Windows:
        """Build windows that score every token and each text's EOS exactly once, in order."""
        context = self.architecture.context
        stride = self.architecture.stride if overlapping else context
        overlap = context - stride
        targets = RaggedArray(ids.values.astype(np.int32), ids.offsets).ending_with(
            self.tree.n_ids - 1
        )
        n_windows = np.maximum(-((overlap - targets.lengths) // stride), 1)
        shifts = concat_ranges(0, n_windows) * stride
        starts = np.repeat(targets.offsets[:-1], n_windows) + shifts
        remaining = np.repeat(targets.lengths, n_windows) - shifts
        positions = np.arange(context)
        loss_mask = (positions < remaining[:, None]) & (
            (positions >= overlap) | (shifts == 0)[:, None]
        )
        # Each text's EOS token also serves as the BOS token of the next text.
        stream = np.pad(
            targets.values, (1, context), constant_values=self.tree.n_ids - 1
        )
        spans = np.lib.stride_tricks.sliding_window_view(stream, context + 1)[starts]
        return Windows(spans[:, :-1], spans[:, 1:], loss_mask)

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the natural log probability of each scored target."""
        return _ForwardPass(self, windows).log_probabilities()

    def gradient(self, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Return unique weight row indices and their gradients of the summed negative log-likelihood."""
        rows, gradients = zip(*_ForwardPass(self, windows).gradients())
        return np.concatenate(rows), np.concatenate(gradients)

    def learn(self, windows: Windows, rate: float) -> None:
        """Apply one Adagrad update in place."""
        rows, gradients = self.gradient(windows)
        self.accumulators[rows] += (
            np.einsum("ij,ij->i", gradients, gradients) / gradients.shape[1]
        )
        gradients *= (rate / np.sqrt(self.accumulators[rows]))[:, None]
        self.weights[rows] = self.weights.take(rows, axis=0) - gradients

    def _layers(self) -> _Layers:
        return _Layers(
            *np.split(self.weights, _layer_offsets(self.architecture, self.tree)[1:])
        )


class _ForwardPass:
    """A forward pass over a batch of windows that caches activations for the backward pass."""

    def __init__(self, model: AttentionModel, windows: Windows):
        self.model, self.windows = model, windows
        self.layers = layers = model._layers()
        context = model.architecture.context

        self.embedded = layers.tokens.take(windows.inputs, axis=0)
        self.embedded += layers.positions
        self.queries = self.embedded @ layers.match
        self.keys = _transpose_batch(self.embedded)
        self.attention = _clipped_exp(self.queries @ self.keys)
        self.attention *= np.tri(context, dtype=self.attention.dtype)
        self.attention /= _row_sums(self.attention)
        self.attended = self.attention @ self.embedded

        # Only scored positions are needed from here on.
        self.scored = np.flatnonzero(windows.scored)
        self.mixed = _flatten_batch(self.embedded + self.attended @ layers.value).take(
            self.scored, 0
        )
        self.active = np.maximum(self.mixed @ _transpose_batch(layers.expand), 0)

        # The last row is zero for the tree's padding slots. The last column is one for its bias.
        self.hidden = np.zeros(
            (len(self.scored) + 1, self.mixed.shape[1]), self.mixed.dtype
        )
        np.add(self.mixed, self.active @ layers.contract, out=self.hidden[:-1])
        self.hidden[:-1, -1] = 1

    def log_probabilities(self) -> np.ndarray:
        log_probs = np.zeros(len(self.scored))
        for level, _, _, exp_scores in self._tree_levels():
            target_exp = exp_scores.take(level.places * ARITY + level.branches)
            sum_exp = _flatten_batch(exp_scores) @ np.ones(ARITY, exp_scores.dtype)
            log_probs[level.tokens] += np.log(target_exp / sum_exp.take(level.places))
        return log_probs

    def gradients(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        layers = self.layers
        offsets = _layer_offsets(self.model.architecture, self.model.tree)
        d_hidden = np.zeros_like(self.mixed)
        for level, hidden, weights, d_scores in self._tree_levels():
            d_scores /= _row_sums(d_scores)
            d_scores.ravel()[level.places * ARITY + level.branches] -= 1
            _add_rows(
                d_hidden,
                level.tokens,
                _flatten_batch(d_scores @ weights).take(level.places, axis=0),
            )
            nodes, d_weights = _sum_by_key(level.nodes, d_scores.mT @ hidden)
            yield offsets[-1] + (
                nodes[:, None] * ARITY + np.arange(ARITY)
            ).ravel(), _flatten_batch(d_weights)
        d_hidden[:, -1] = 0

        d_active = d_hidden @ _transpose_batch(layers.contract)
        d_active *= self.active > 0
        d_mixed = np.zeros_like(self.embedded)
        _add_rows(
            _flatten_batch(d_mixed), self.scored, d_hidden + d_active @ layers.expand
        )

        d_attended = d_mixed @ _transpose_batch(layers.value)
        d_scores = d_attended @ self.keys
        d_scores -= _row_sums(d_scores * self.attention)
        d_scores *= self.attention
        d_queries = d_scores @ self.embedded
        d_embedded = d_mixed + d_queries @ _transpose_batch(layers.match)
        d_embedded += self.attention.mT @ d_attended
        d_embedded += d_scores.mT @ self.queries

        dense_gradients = [
            d_embedded.sum(axis=0),
            _flatten_batch(self.embedded).T @ _flatten_batch(d_queries),
            _flatten_batch(self.attended).T @ _flatten_batch(d_mixed),
            d_active.T @ self.mixed,
            self.active.T @ d_hidden,
        ]
        yield np.arange(offsets[-2]), np.concatenate(dense_gradients)
        inputs = self.windows.inputs.astype(
            np.min_scalar_type(self.model.tree.n_ids)
        ).ravel()
        order = np.argsort(inputs, kind="stable")
        ids, d_tokens = _sum_by_key(
            inputs.take(order), _flatten_batch(d_embedded).take(order, axis=0)
        )
        yield offsets[-2] + ids.astype(np.int64), d_tokens

    def _tree_levels(
        self,
    ) -> Iterator[tuple[Level, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each level with its per-block hidden states, branch weights and exponentiated logits."""
        node_weights = self.layers.branches.reshape(-1, ARITY, self.hidden.shape[1])
        for level in self.model.tree.levels(self.windows.targets[self.windows.scored]):
            hidden = self.hidden.take(level.stacked, axis=0)
            weights = node_weights.take(level.nodes, 0)
            yield level, hidden, weights, _clipped_exp(
                hidden @ _transpose_batch(weights)
            )


def _layer_offsets(architecture: Architecture, tree: CodeTree) -> list[int]:
    width = architecture.width
    return np.cumsum(
        [0, architecture.context, width, width, width, width, tree.n_ids]
    ).tolist()


def _flatten_batch(batch: np.ndarray) -> np.ndarray:
    return batch.reshape(-1, batch.shape[-1])


def _transpose_batch(batch: np.ndarray) -> np.ndarray:
    """Return a transposed copy: small matmuls take twice as long with a transposed view on the right."""
    return np.ascontiguousarray(batch.mT)


def _row_sums(batch: np.ndarray) -> np.ndarray:
    """Return row sums broadcast to the input shape. For short rows, matmul is faster than ``sum``."""
    return batch @ np.ones((batch.shape[-1],) * 2, batch.dtype)


def _clipped_exp(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores), out=scores)


def _add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Compute ``matrix[rows] += values`` for unique rows, copying each row as one void-dtype item."""
    values += matrix.take(rows, axis=0)
    row_dtype = f"V{matrix.strides[0]}"
    matrix.view(row_dtype).ravel()[rows] = values.view(row_dtype).ravel()


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique keys and the sum of values for each. ``keys`` must be sorted."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(values, starts)
