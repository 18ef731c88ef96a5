"""Learned space partitions (Dong et al., 2020): balanced k-NN graph partitioning, generalised by a classifier."""

from typing import NamedTuple

import numpy as np

from farewright.llm.classifiers import fit_softmax

_GRAPH_DEGREE = 16
_GRAPH_BLOCK = 256
_IMBALANCE = 0.1
_REFINEMENT_ROUNDS = 8


class Router(NamedTuple):
    """A softmax classifier that predicts from a vector's direction which partitions contain its neighbours."""

    weights: np.ndarray
    biases: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return _normalise_vectors(vectors) @ self.weights + self.biases

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank the partitions for each vector by descending probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def fit_router(sample: np.ndarray, num_partitions: int) -> Router:
    """Split the sample's k-NN graph into balanced partitions and fit a classifier on each neighbourhood's labels."""
    if num_partitions == 1:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    points = _normalise_vectors(sample).astype(np.float32)
    graph = neighbour_graph(points, min(_GRAPH_DEGREE, len(points) - 1))
    labels = balanced_partition(points, graph, num_partitions)
    targets = np.zeros((len(points), num_partitions), np.float32)
    np.add.at(
        targets,
        (np.arange(len(points))[:, None], np.column_stack([labels, labels[graph]])),
        1,
    )
    mean = points.mean(axis=0)
    std = (points - mean).std() + np.float32(1e-9)
    weights, biases = fit_softmax(
        (points - mean) / std, targets / (graph.shape[1] + 1), penalty=1.0
    )
    return Router(weights / std, biases - mean @ weights / std)


def neighbour_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each point's `degree` nearest neighbours by inner product, excluding itself."""
    blocks = []
    for start in range(0, len(points), _GRAPH_BLOCK):
        similarities = points[start : start + _GRAPH_BLOCK] @ points.T
        np.fill_diagonal(similarities[:, start:], -np.inf)
        blocks.append(
            np.argpartition(similarities, -degree, axis=1)[:, -degree:].copy()
        )
    return np.vstack(blocks)


def balanced_partition(
    points: np.ndarray, graph: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign each point a partition, keeping sizes within 10% of the mean and the edge cut small.

    Recursive bisection along the principal component gives a balanced initial assignment. Size-constrained label
    propagation then moves each point to the partition with most of its neighbours, subject to the size limits.
    """
    labels = np.zeros(len(points), np.int64)
    for label, indices in enumerate(
        _bisect_recursively(points, np.arange(len(points)), num_partitions)
    ):
        labels[indices] = label
    sources = np.repeat(np.arange(len(points)), graph.shape[1])
    targets = graph.ravel()
    all_sources = np.append(sources, targets)
    all_targets = np.append(targets, sources)
    adjacency = np.split(
        all_targets[np.argsort(all_sources, kind="stable")],
        np.cumsum(np.bincount(all_sources))[:-1],
    )
    sizes = np.bincount(labels, minlength=num_partitions)
    mean_size = len(points) / num_partitions
    for _ in range(_REFINEMENT_ROUNDS):
        for point, neighbours in enumerate(adjacency):
            current = labels[point]
            votes = np.bincount(labels[neighbours], minlength=num_partitions)
            best = (votes * (sizes + 1 <= (1 + _IMBALANCE) * mean_size)).argmax()
            can_move = (
                sizes[current] - 1 >= (1 - _IMBALANCE) * mean_size
                and sizes[best] + 1 <= (1 + _IMBALANCE) * mean_size
            )
            if can_move and votes[best] > votes[current]:
                labels[point] = best
                sizes[[current, best]] += (-1, 1)
    return labels


def _bisect_recursively(
    points: np.ndarray, indices: np.ndarray, num_partitions: int
) -> list[np.ndarray]:
    if num_partitions == 1:
        return [indices]
    centred = points[indices] - points[indices].mean(axis=0)
    projection = centred @ centred[np.abs(centred).sum(axis=1).argmax()]
    for _ in range(20):
        projection = centred @ (projection @ centred)
        projection /= np.abs(projection).max() or 1
    low, high = np.split(
        indices[np.argsort(projection, kind="stable")],
        [len(indices) * (num_partitions // 2) // num_partitions],
    )
    return _bisect_recursively(points, low, num_partitions // 2) + _bisect_recursively(
        points, high, num_partitions - num_partitions // 2
    )


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True), np.finfo(float).tiny
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
