"""Deterministic k-means on standardised columns, using only a few passes over the data.

One pass computes column statistics and one builds the grid summary used to choose initial centres. Lloyd's
algorithm then finishes the fit on the full data; with this initialisation it rarely needs more than two passes.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    from_json,
    inline,
    least,
    lit,
    when,
)
from pyspark.sql.types import ArrayType

from fleetgauge import schemas
from fleetgauge.models.scaling import Scaling
from fleetgauge.models.seeding import seed_centres, build_grid
from fleetgauge.sources import files


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within the maximum number of passes."""


def _with_nearest_centre(
    points: DataFrame,
    z_score_names: Sequence[str],
    centres: Sequence[Sequence[Column | float]],
    cluster: str = "Cluster",
) -> DataFrame:
    """Add the nearest centre's index and its squared distance as `Cost`. Ties go to the lowest index."""
    distances = {}
    for index, centre in enumerate(centres):
        deltas = [
            col(name) - value for name, value in zip(z_score_names, centre, strict=True)
        ]
        distances[f"_distance_{index}"] = reduce(
            add, [delta * delta for delta in deltas]
        )
    nearest = coalesce(
        *[when(col(name) == col("Cost"), index) for index, name in enumerate(distances)]
    )
    with_distances = points.withColumns(distances).withColumn(
        "Cost", least(*distances, lit(np.inf))
    )
    return with_distances.withColumn(cluster, nearest).drop(*distances)


def _z_score_columns(scaling: Scaling) -> dict[str, Column]:
    return {
        f"_score_{index}": z_score for index, z_score in enumerate(scaling.scores())
    }


@dataclass(frozen=True)
class ClusterModel:
    """Cluster centres in their original units, and the scaling used to compute distances to them."""

    scaling: Scaling
    centres: list[list[float]]

    def assign(self, points: DataFrame, cluster: str = "Cluster") -> DataFrame:
        """Add the nearest centre's index and its squared distance as `Cost`. Ties go to the lowest index."""
        z_scores = _z_score_columns(self.scaling)
        centres = self.scaling.standardise(self.centres).tolist()
        return _with_nearest_centre(
            points.withColumns(z_scores), list(z_scores), centres, cluster
        ).drop(*z_scores)

    def centre_of(self, column: str, cluster: Column) -> Column:
        """Return the coordinate of the centre of `cluster` along the given feature column."""
        axis = self.scaling.columns.index(column)
        return lit([centre[axis] for centre in self.centres])[cluster]

    def moved_to(self, centres: Iterable[Sequence[float]]) -> "ClusterModel":
        """Return a copy of the model with the given centres, deduplicated and sorted in ascending order."""
        exact = set(map(tuple, centres))
        rounded = set(map(self.scaling.round_off, exact))
        distinct = rounded if len(rounded) == len(exact) else exact
        return replace(
            self, centres=[list(map(float, centre)) for centre in sorted(distinct)]
        )

    @classmethod
    def from_dict(cls, content: dict) -> "ClusterModel":
        return cls(Scaling(**content["scaling"]), content["centres"])

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClusterModel":
        content = files.read_json(spark, path)
        if content is None:
            raise FileNotFoundError(f"No complete cluster model at {path}")
        return cls.from_dict(content)


@dataclass(frozen=True)
class Cluster:
    """The count, sum of squared distances and mean of the points assigned to one centre."""

    size: int
    cost: float
    mean: list[float]


@dataclass(frozen=True)
class KMeansFit:
    """A model and its per-cluster statistics."""

    model: ClusterModel
    clusters: list[Cluster]

    @property
    def means(self) -> list[list[float]]:
        return [cluster.mean for cluster in self.clusters]


def _assign_clusters_per_model(
    points: DataFrame, models: Sequence[ClusterModel]
) -> DataFrame:
    """Return one row per point and `model`, with its `Cluster` and `Cost`. All models must share one scaling.

    The centres are passed as data rather than as constants. This keeps Spark's generated code short and
    identical across iterations, so it is compiled only once.
    """
    scaling = models[0].scaling
    z_scores = _z_score_columns(scaling)
    centre_fields = [
        [f"{name}_of_{index}" for name in z_scores]
        for index in range(max(len(model.centres) for model in models))
    ]
    fields = [name for centre in centre_fields for name in centre]
    records = [
        {
            "model": model_id,
            **dict(zip(fields, scaling.standardise(model.centres).flat, strict=False)),
        }
        for model_id, model in enumerate(models)
    ]
    schema = ArrayType(
        schemas.columns(model=schemas.INT, **dict.fromkeys(fields, schemas.DOUBLE))
    )
    exploded = points.withColumns(z_scores).select(
        "*", inline(from_json(lit(json.dumps(records)), schema))
    )
    return _with_nearest_centre(
        exploded, list(z_scores), [list(map(col, centre)) for centre in centre_fields]
    )


def measure(
    points: DataFrame, models: Sequence[ClusterModel], weight: Column | None = None
) -> list[KMeansFit]:
    """Compute cluster statistics for several models in one pass. An empty cluster uses its centre as its mean.

    `weight` is the number of points that each row represents.
    """
    weight = lit(1) if weight is None else weight
    sums = [F.sum(col(name) * weight) for name in ("Cost", *models[0].scaling.columns)]
    rows = (
        _assign_clusters_per_model(points, models)
        .groupBy("model", "Cluster")
        .agg(F.sum(weight), *sums)
        .collect()
    )
    clusters = {
        (model_id, cluster_id): Cluster(size, cost, [total / size for total in totals])
        for model_id, cluster_id, size, cost, *totals in rows
    }
    return [
        KMeansFit(
            model,
            [
                clusters.get((model_id, cluster_id), Cluster(0, 0.0, centre))
                for cluster_id, centre in enumerate(model.centres)
            ],
        )
        for model_id, model in enumerate(models)
    ]


def _refine_model(
    points: DataFrame, fit: KMeansFit, k: int, tolerance: float
) -> ClusterModel | None:
    """Return the model for the next iteration, or None once the fit has converged with `k` non-empty clusters."""
    updated = fit.model.moved_to(
        cluster.mean for cluster in fit.clusters if cluster.size
    )
    scaling = updated.scaling
    if len(updated.centres) < k:
        farthest = (
            updated.assign(points)
            .orderBy(desc("Cost"), *scaling.columns)
            .select(scaling.columns)
            .first()
        )
        return updated.moved_to([*updated.centres, farthest])
    max_shift = np.abs(
        scaling.standardise(updated.centres) - scaling.standardise(fit.model.centres)
    ).max()
    return updated if max_shift > tolerance else None


def fit_kmeans(
    points: DataFrame,
    scaling: Scaling,
    k_values: Sequence[int],
    *,
    seed: int = 42,
    restarts: int = 20,
    tolerance: float = 0.003,
    max_passes: int = 300,
) -> list[KMeansFit]:
    """Fit k-means for each of `k_values`, sharing passes over `points`, which must not be empty.

    Each `k` is capped at the number of distinct points. A fit converges when every centre is within
    `tolerance` standard deviations of its cluster's mean. Raises `ConvergenceError` if any fit has
    not converged after `max_passes`.
    """
    points = points.select(scaling.columns)
    grid = build_grid(points, scaling)
    max_k = (
        max(k_values)
        if len(grid.cells) >= max(k_values)
        else points.distinct().limit(max(k_values)).count()
    )
    empty_model = ClusterModel(scaling, [])
    capped_k_values = [min(k, max_k) for k in k_values]
    pending = {
        k: empty_model.moved_to(scaling.restore(seed_centres(grid, k, seed, restarts)))
        for k in set(capped_k_values)
    }
    fits = {}
    for _ in range(max_passes):
        fits.update(zip(pending, measure(points, list(pending.values())), strict=True))
        pending = {
            k: model
            for k in pending
            if (model := _refine_model(points, fits[k], k, tolerance))
        }
        if not pending:
            return [fits[k] for k in capped_k_values]
    raise ConvergenceError(
        f"k-means had not settled for k in {sorted(pending)} after {max_passes} passes"
    )


def run_lloyd_iterations(
    points: DataFrame,
    model: ClusterModel,
    iterations: int,
    weight: Column | None = None,
) -> KMeansFit:
    """Return the fit after `iterations` Lloyd steps. Centres keep their indices; empty clusters keep their centres."""
    fit = measure(points, [model], weight)[0]
    for _ in range(iterations - 1):
        if fit.means == fit.model.centres:
            break
        fit = measure(points, [replace(model, centres=fit.means)], weight)[0]
    return fit
