"""Learned space partitioning: partition a sample's k-NN graph, then fit a classifier to the result.

See Dong et al., "Learning Space Partitions for Nearest Neighbor Search" (2020).
"""

from collections.abc import Callable

import numpy as np

from candlemill.llm.adam import Adam
from candlemill.llm.arrays import lengths_to_offsets

GRAPH_DEGREE = 16

_HIDDEN_UNITS = 128
_TRAINING_STEPS = 800
_BATCH_ROWS = 256
_SPECTRAL_STEPS = 24
_REFINEMENT_STEPS = 8


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to a root mean square of 1. All ``vectors`` must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.sqrt((scaled**2).mean(axis=1, keepdims=True))).astype(
        np.float32
    )


def build_knn_graph(points: np.ndarray, degree: int = GRAPH_DEGREE) -> np.ndarray:
    """Return each point's top ``degree`` neighbours by inner product, including itself."""
    degree = min(degree, len(points))
    graph = np.empty((len(points), degree), np.int64)
    for start in range(0, len(points), _BATCH_ROWS):
        similarities = points[start : start + _BATCH_ROWS] @ points.T
        graph[start : start + _BATCH_ROWS] = np.argpartition(similarities, -degree)[
            :, -degree:
        ]
    return graph


def partition_graph(
    graph: np.ndarray, levels: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node to one of ``2 ** levels`` balanced partitions with a small edge cut.

    Partition sizes differ by at most one node. Each level bisects all partitions at once. Diffusing
    random values along a partition's edges approximates its Fiedler vector, whose median gives the
    initial cut. Refinement then swaps equal numbers of nodes across the cut, moving them to the
    same side as their neighbours.
    """
    num_nodes = len(graph)
    edges = np.stack([np.repeat(np.arange(num_nodes), graph.shape[1]), graph.ravel()])
    edges = np.hstack([edges, edges[::-1], np.tile(np.arange(num_nodes), (2, 1))])
    partition_ids = np.zeros(num_nodes, np.int64)
    for _ in range(levels):
        edges = edges[:, partition_ids[edges[0]] == partition_ids[edges[1]]]
        average_neighbours = _make_neighbour_averager(edges)
        sizes = np.bincount(partition_ids)
        values = rng.standard_normal(num_nodes)
        for _ in range(_SPECTRAL_STEPS):
            values = average_neighbours(values)
            values -= (
                np.bincount(partition_ids, values)[partition_ids] / sizes[partition_ids]
            )
        for _ in range(_REFINEMENT_STEPS):
            values = average_neighbours(_upper_half_mask(values, partition_ids, sizes))
        partition_ids = 2 * partition_ids + _upper_half_mask(
            values, partition_ids, sizes
        )
    return partition_ids


def _make_neighbour_averager(edges: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    degrees = np.bincount(edges[0])
    return lambda values: np.bincount(edges[0], values[edges[1]]) / degrees


def _upper_half_mask(
    values: np.ndarray, partition_ids: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    ranks = np.empty(len(partition_ids), np.int64)
    ranks[np.lexsort((values, partition_ids))] = np.arange(len(partition_ids))
    return ranks - lengths_to_offsets(sizes)[partition_ids] >= sizes[partition_ids] // 2


class Router:
    """Classifier with one hidden layer that predicts which partitions hold a vector's neighbours.

    Each sample point's soft label is the distribution of its graph neighbours over the partitions,
    so the model also learns to rank the second- and third-best partitions.
    """

    def __init__(self, sample: np.ndarray, levels: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        points = normalize_vectors(sample)
        graph = build_knn_graph(points)
        neighbour_partitions = partition_graph(graph, levels, rng)[graph]
        self.partitions = 1 << levels
        self.layers = []
        for fan_in, fan_out in (
            (points.shape[1], _HIDDEN_UNITS),
            (_HIDDEN_UNITS, self.partitions),
        ):
            weights = rng.standard_normal((fan_in, fan_out), np.float32) / fan_in**0.5
            self.layers += [weights, np.zeros(fan_out, np.float32)]

        optimizer = Adam(self.layers)
        for step in range(_TRAINING_STEPS):
            batch = rng.integers(len(points), size=_BATCH_ROWS)
            hidden, logits = self._forward(points[batch])
            grad_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            grad_logits /= grad_logits.sum(axis=1, keepdims=True)
            for partition_ids in neighbour_partitions[batch].T:
                grad_logits[np.arange(_BATCH_ROWS), partition_ids] -= 1 / graph.shape[1]
            grad_hidden = grad_logits @ self.layers[2].T * (hidden > 0)
            gradients = [
                points[batch].T @ grad_hidden,
                grad_hidden.sum(0),
                hidden.T @ grad_logits,
                grad_logits.sum(0),
            ]
            optimizer.step(gradients, 0.01 * (1 - step / _TRAINING_STEPS))

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return self._forward(normalize_vectors(vectors))[1]

    def _forward(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        hidden = np.maximum(0, points @ hidden_weights + hidden_bias)
        return hidden, hidden @ output_weights + output_bias
