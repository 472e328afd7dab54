"""K-means initialisation on a bounded-size grid summary of the points.

Restarts help k-means avoid poor local optima, but each restart on the full data would take
dozens of passes. Instead, Spark aggregates the points into weighted grid cells in one pass.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import asinh, avg, count, least, lit

from fleetgauge.models.scaling import Scaling

MAX_CELLS = 2**16
MAX_BINS_PER_AXIS = 128
_MAX_ITERATIONS = 300
_TRIAL_ITERATIONS = 20


@dataclass(frozen=True)
class Grid:
    """The mean z-scores and point count of each non-empty cell."""

    cells: np.ndarray
    weights: np.ndarray

    def squared_distances(self, centres: np.ndarray) -> np.ndarray:
        """Return the squared distance matrix, with one row per centre and one column per cell."""
        return sum(
            (coordinates - centres[:, [axis]]) ** 2
            for axis, coordinates in enumerate(self.cells.T)
        )

    def cost(self, centres: np.ndarray) -> float:
        return float((self.squared_distances(centres).min(axis=0) * self.weights).sum())


def build_grid(points: DataFrame, scaling: Scaling) -> Grid:
    """Aggregate the points into at most `MAX_CELLS` cells.

    Bins widen away from the mean, so that an extreme outlier does not force all other points into one bin.
    """
    num_bins = min(MAX_BINS_PER_AXIS, int(MAX_CELLS ** (1 / len(scaling.columns))))
    mins, maxs = np.arcsinh(scaling.standardise([scaling.lows, scaling.highs])).tolist()
    z_scores = scaling.scores()
    cell_id = lit(0)
    for z_score, minimum, maximum in zip(z_scores, mins, maxs, strict=True):
        bin_index = (
            (asinh(z_score) - minimum) / ((maximum - minimum) / num_bins or 1.0)
        ).cast("int")
        cell_id = cell_id * num_bins + least(bin_index, lit(num_bins - 1))
    summary = points.groupBy(cell_id.alias("cell")).agg(count("*"), *map(avg, z_scores))
    cell_stats = np.array(sorted(summary.collect()), order="F")
    return Grid(cells=cell_stats[:, 2:], weights=cell_stats[:, 1])


def _kmeans_plus_plus(grid: Grid, k: int, rng: np.random.Generator) -> np.ndarray:
    """Run greedy k-means++: choose each centre as the best of a few cells sampled by weighted squared distance."""
    centre_indices = [rng.choice(len(grid.cells), p=grid.weights / grid.weights.sum())]
    min_distances = grid.squared_distances(grid.cells[centre_indices])[0]
    while len(centre_indices) < k and min_distances.any():
        sampling_weights = min_distances * grid.weights
        candidates = rng.choice(
            len(sampling_weights), size=3, p=sampling_weights / sampling_weights.sum()
        )
        candidate_distances = np.minimum(
            min_distances, grid.squared_distances(grid.cells[candidates])
        )
        best = (candidate_distances * grid.weights).sum(axis=1).argmin()
        centre_indices.append(candidates[best])
        min_distances = candidate_distances[best]
    return grid.cells[centre_indices]


def _refine_centres(grid: Grid, centres: np.ndarray, max_iterations: int) -> np.ndarray:
    """Run Lloyd's algorithm on the weighted grid cells."""
    for _ in range(max_iterations):
        labels = grid.squared_distances(centres).argmin(axis=0)
        sizes = np.bincount(labels, grid.weights, len(centres))[:, None]
        sums = np.column_stack(
            [
                np.bincount(labels, coordinates * grid.weights, len(centres))
                for coordinates in grid.cells.T
            ]
        )
        updated_centres = np.divide(sums, sizes, out=centres.copy(), where=sizes > 0)
        if np.array_equal(updated_centres, centres):
            break
        centres = updated_centres
    return centres


def seed_centres(grid: Grid, k: int, seed: int, restarts: int) -> np.ndarray:
    """Return the best centres across restarts, as z-scores. There are `k` unless the grid has fewer cells."""
    rng = np.random.default_rng(seed)
    trials = [
        _refine_centres(grid, _kmeans_plus_plus(grid, k, rng), _TRIAL_ITERATIONS)
        for _ in range(restarts)
    ]
    return _refine_centres(grid, min(trials, key=grid.cost), _MAX_ITERATIONS)
