"""Z-score standardisation: subtract each column's mean and divide by its population standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct

_STABLE_DIGITS = 9


@dataclass(frozen=True)
class Scaling:
    """Statistics used to standardise `columns`. A constant column has standard deviation 0 and standardises to 0."""

    columns: list[str]
    rows: int
    means: list[float]
    deviations: list[float]
    lows: list[float]
    highs: list[float]

    def scores(self) -> list[Column]:
        """Return a z-score expression for each column."""
        return [
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(
                self.columns, self.means, self.deviations, strict=True
            )
        ]

    def standardise(self, points: np.ndarray | list) -> np.ndarray:
        centred = np.asarray(points) - self.means
        return np.divide(
            centred,
            self.deviations,
            out=np.zeros_like(centred),
            where=np.array(self.deviations) > 0,
        )

    def restore(self, z_scores: np.ndarray) -> np.ndarray:
        return z_scores * self.deviations + self.means

    def round_off(self, point: Sequence[float]) -> tuple[float, ...]:
        """Round a point to remove the floating-point noise that summation order introduces into a mean."""
        return tuple(
            (
                round(float(value), _STABLE_DIGITS - int(np.log10(stddev))) + 0.0
                if stddev
                else mean
            )
            for value, mean, stddev in zip(
                point, self.means, self.deviations, strict=True
            )
        )

    def blended(self, other: "Scaling", current_weight: float) -> "Scaling":
        """Merge with `other`, weighting the current statistics as `current_weight` rows."""
        fraction = other.rows / (other.rows + current_weight)
        mean_delta = np.subtract(other.means, self.means)
        variances = (1 - fraction) * (
            np.square(self.deviations) + fraction * mean_delta**2
        ) + fraction * np.square(other.deviations)
        mins = np.minimum(self.lows, other.lows)
        maxs = np.maximum(self.highs, other.highs)
        statistics = (
            self.means + fraction * mean_delta,
            np.sqrt(variances),
            mins,
            maxs,
        )
        return Scaling(
            self.columns,
            self.rows + other.rows,
            *(values.tolist() for values in statistics)
        )

    def unit(self) -> "Scaling":
        """Return the identity scaling for the same columns after standardisation."""
        mins, maxs = self.standardise([self.lows, self.highs]).tolist()
        return Scaling(
            self.columns, self.rows, [0.0] * len(mins), [1.0] * len(mins), mins, maxs
        )


def column_statistics(columns: Sequence[str]) -> Column:
    """Build an aggregate expression for the statistics that `scaling_from_statistics` needs, ignoring nulls."""
    aggregates = {"means": avg, "deviations": stddev_pop, "lows": F.min, "highs": F.max}
    return struct(
        *[
            array(*map(aggregate, columns)).alias(name)
            for name, aggregate in aggregates.items()
        ]
    )


def scaling_from_statistics(
    statistics: Row, columns: Sequence[str], row_count: int
) -> Scaling:
    is_constant = [
        minimum == maximum
        for minimum, maximum in zip(statistics.lows, statistics.highs, strict=True)
    ]
    means = np.where(is_constant, statistics.lows, statistics.means).tolist()
    stddevs = np.where(is_constant, 0.0, statistics.deviations).tolist()
    return Scaling(
        list(columns), row_count, means, stddevs, statistics.lows, statistics.highs
    )


def fit_scaling(points: DataFrame, columns: Sequence[str]) -> Scaling:
    """Compute scaling statistics in one pass. MLlib's scaler would use the sample standard deviation instead."""
    statistics, row_count = points.agg(column_statistics(columns), count("*")).first()
    return scaling_from_statistics(statistics, columns, row_count)
