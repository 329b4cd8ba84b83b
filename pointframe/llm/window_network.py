"""A small neural network that predicts a token from its left and right context.

The context embeddings feed one tanh layer. The output is a hierarchical softmax (Morin and Bengio, 2005): token
ids are the leaves of a binary tree with a logistic classifier at each internal node, so a normalised probability
costs only one dot product per id bit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pointframe.llm.texts import offsets, segment_ids

_SCORING_BATCH = 2048
_CACHE_LINE = 64


@dataclass(frozen=True)
class Architecture:
    """Network dimensions, with a vocabulary of ``2 ** id_bits`` ids and ``radius`` context tokens on each side."""

    id_bits: int = 15
    radius: int = 2
    embedding_size: int = 16
    hidden_size: int = 16

    @property
    def n_ids(self) -> int:
        return 1 << self.id_bits

    def shapes(self) -> list[tuple[int, int]]:
        """Return the shapes of the embeddings (plus a padding row), hidden weights and bias, node weights and bias."""
        input_size = 2 * self.radius * self.embedding_size
        hidden_shapes = [(input_size, self.hidden_size), (1, self.hidden_size)]
        return [
            (self.n_ids + 1, self.embedding_size),
            *hidden_shapes,
            (self.n_ids, self.hidden_size),
            (self.n_ids, 1),
        ]

    def contexts(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each token's context window, excluding the token itself. Windows never cross the text ``bounds``."""
        positions = np.arange(len(ids)) + self.radius * (segment_ids(bounds) + 1)
        padded = np.full(len(ids) + self.radius * len(bounds), self.n_ids)
        padded[positions] = ids
        return np.stack(
            [
                padded[positions + shift]
                for shift in range(-self.radius, self.radius + 1)
                if shift
            ],
            axis=1,
        )


def _aligned_zeros(size: int) -> np.ndarray:
    """Allocate cache-line-aligned float32 zeros, so that a row of 16 occupies one cache line rather than two."""
    buffer = np.zeros(size + _CACHE_LINE, np.float32)
    return buffer[-buffer.ctypes.data % _CACHE_LINE // buffer.itemsize :][:size]


def _outer_products(left: np.ndarray, right: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute row-wise outer products. NumPy only uses BLAS if the inner dimension is zero-padded to two."""
    columns = np.zeros((*left.shape, 2), np.float32)
    rows = np.zeros((len(right), 2, right.shape[1]), np.float32)
    columns[:, :, 0], rows[:, 0] = left, right
    return np.matmul(columns, rows, out=out)


def _scatter_add_rows(layer: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Add ``updates`` to the layer's ``rows``, which may repeat. A complex view adds two columns at once."""
    view_dtype = np.float32 if layer.shape[1] % 2 else np.complex64
    for column, values in zip(layer.view(view_dtype).T, updates.view(view_dtype).T):
        np.add.at(column, rows, values)


class WindowNetwork:
    """A network whose layers are views of one flat ``parameters`` vector, so that whole models can be averaged."""

    def __init__(
        self, architecture: Architecture, parameters: np.ndarray | None = None
    ):
        bounds = offsets([rows * columns for rows, columns in architecture.shapes()])
        self.architecture = architecture
        self.parameters = _aligned_zeros(bounds[-1])
        if parameters is not None:
            self.parameters[:] = parameters
        self._layers = list(
            map(
                np.reshape,
                np.split(self.parameters, bounds[1:-1]),
                architecture.shapes(),
            )
        )
        (
            self._embeddings,
            self._hidden,
            self._hidden_bias,
            self._nodes,
            self._node_bias,
        ) = self._layers
        self._squares = [np.ones(len(layer), np.float32) for layer in self._layers]
        # Node n has children 2n and 2n + 1, and token id i is leaf n_ids + i.
        path_nodes = (architecture.n_ids + np.arange(architecture.n_ids))[
            :, None
        ] >> np.arange(architecture.id_bits)
        self._paths = path_nodes >> 1
        self._turns = (2 * (path_nodes & 1) - 1).astype(np.float32)

    @classmethod
    def from_counts(
        cls, architecture: Architecture, counts: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Initialise a network to predict the unigram distribution of ``counts``, which must all be positive."""
        network = cls(architecture)
        rng = np.random.default_rng(seed)
        network._embeddings[:] = rng.normal(0, 0.1, network._embeddings.shape)
        network._hidden[:] = rng.normal(
            0, len(network._hidden) ** -0.5, network._hidden.shape
        )
        while len(counts) > 1:
            network._node_bias[len(counts) // 2 : len(counts), 0] = np.log(
                counts[1::2] / counts[::2]
            )
            counts = counts[::2] + counts[1::2]
        return network

    def _forward(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        inputs = self._embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.tanh(inputs @ self._hidden + self._hidden_bias)
        paths = self._paths.take(targets, axis=0)
        nodes = self._nodes.take(paths, axis=0)
        logits = np.matmul(nodes, hidden[:, :, None])[:, :, 0] + self._node_bias.take(
            paths
        )
        return inputs, hidden, paths, nodes, logits * self._turns.take(targets, axis=0)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context."""
        log_probs = np.zeros(len(targets))
        for start in range(0, len(targets), _SCORING_BATCH):
            batch = slice(start, start + _SCORING_BATCH)
            margins = self._forward(contexts[batch], targets[batch])[-1]
            log_probs[batch] = np.einsum(
                "ij->i", np.minimum(margins, 0) - np.log(1 + np.exp(-np.abs(margins)))
            )
        return log_probs

    def learn(self, contexts: np.ndarray, targets: np.ndarray, rate: float) -> None:
        """Run one gradient ascent step on a mini-batch, using row-wise Adagrad for each layer."""
        inputs, hidden, paths, nodes, margins = self._forward(contexts, targets)
        grad_logits = self._turns.take(targets, axis=0) * (
            0.5 - 0.5 * np.tanh(margins / 2)
        )
        grad_hidden = np.matmul(grad_logits[:, None, :], nodes)[:, 0] * (
            1 - hidden * hidden
        )
        grad_weights = inputs.T @ grad_hidden
        # The large gradients overwrite ``inputs`` and ``nodes`` for cache locality. None marks a dense update.
        gradients = [
            (contexts.ravel(), np.matmul(grad_hidden, self._hidden.T, out=inputs)),
            (None, grad_weights),
            (None, grad_hidden.sum(axis=0)),
            (paths.ravel(), _outer_products(grad_logits, hidden, out=nodes)),
            (paths.ravel(), grad_logits),
        ]
        for layer, accumulator, (rows, gradient) in zip(
            self._layers, self._squares, gradients
        ):
            gradient = gradient.reshape(-1, layer.shape[1])
            squared_norms = np.einsum("ij,ij->i", gradient, gradient)
            if rows is None:
                accumulator += squared_norms
                layer += gradient * (rate / np.sqrt(accumulator))[:, None]
            else:
                np.add.at(accumulator, rows, squared_norms)
                gradient *= (rate / np.sqrt(accumulator.take(rows)))[:, None]
                _scatter_add_rows(layer, rows, gradient)
