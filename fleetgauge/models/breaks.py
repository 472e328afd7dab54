"""Exact k-means clustering of a histogram into three clusters (Jenks natural breaks).

In one dimension every cluster is a contiguous range of values, so exhaustive search finds the optimal split.
This module depends only on NumPy so that it can be serialized to executors with the task that uses it.
"""

from collections.abc import Sequence

import numpy as np


def natural_breaks(values: Sequence[float], counts: Sequence[int]) -> list[float]:
    """Return the lower bounds of the second and third clusters, given distinct values in ascending order.

    With three or fewer values, each value forms its own cluster.
    """
    if len(values) <= 3:
        return [float(value) for value in values[1:]]
    centred = np.asarray(values) - np.average(values, weights=counts)
    prefix_counts = np.concatenate([[0], np.cumsum(counts)])
    prefix_sums = np.concatenate([[0], np.cumsum(centred * counts)])

    def between_ss(start: int | slice, stop: int | slice) -> np.ndarray:
        """Return a cluster's contribution to the between-cluster sum of squares.

        Maximizing the total minimizes the within-cluster variance.
        """
        return (prefix_sums[stop] - prefix_sums[start]) ** 2 / (
            prefix_counts[stop] - prefix_counts[start]
        )

    end = len(values)
    best_split = (-np.inf, 0, 0)
    for second_start in range(1, end - 1):
        third_starts = slice(second_start + 1, end)
        gains = (
            between_ss(0, second_start)
            + between_ss(second_start, third_starts)
            + between_ss(third_starts, end)
        )
        best_split = max(
            best_split, (gains.max(), second_start, second_start + 1 + gains.argmax())
        )
    return [float(values[best_split[1]]), float(values[best_split[2]])]
