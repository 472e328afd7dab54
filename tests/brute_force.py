"""Brute-force reference implementations of clustering, for expected results that SQL cannot express."""

from itertools import combinations

import numpy as np


def standardise(points: np.ndarray) -> np.ndarray:
    std_devs = np.where(np.ptp(points, axis=0) > 0, points.std(axis=0), np.inf)
    return (points - points.mean(axis=0)) / std_devs


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def cost(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the within-cluster sum of squared distances."""
    return sum(
        ((points[labels == k] - points[labels == k].mean(axis=0)) ** 2).sum()
        for k in set(labels)
    )


def run_lloyd_kmeans(
    points: np.ndarray, centres: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the final labels and the centroids computed from them."""
    for _ in range(iterations):
        labels = squared_distances(points, centres).argmin(axis=1)
        centres = np.array(
            [
                points[labels == k].mean(axis=0) if k in labels else old
                for k, old in enumerate(centres)
            ]
        )
    return labels, centres


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost across ten independent k-means++ fits."""
    rng = np.random.default_rng(7)
    costs = []
    for _ in range(10):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            weights = squared_distances(points, centres).min(axis=1)
            centres = np.vstack(
                [centres, rng.choice(points, p=weights / weights.sum())]
            )
        costs.append(cost(points, run_lloyd_kmeans(points, centres, 50)[0]))
    return min(costs)


def optimal_1d_kmeans_cost(values: np.ndarray, k: int) -> float:
    """Return the lowest cost of splitting `values` into `k` clusters, found by exhaustive search."""
    splits = combinations(np.unique(values)[1:], k - 1)
    return min(
        cost(values, np.searchsorted(boundaries, values, side="right"))
        for boundaries in splits
    )
