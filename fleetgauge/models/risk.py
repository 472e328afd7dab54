"""Risk labels: k-means on the vehicles' safety scores.

Labels are relative and assigned in ascending order of cluster score, so two clusters are High and
Medium Risk, and if all vehicles have the same score they are all High Risk. A single vehicle is Unknown.

Scores range from 0 to 100 in steps of 0.01, so any fleet reduces to a histogram of at most 10,001 bins.
"""

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from fleetgauge.functions.numbers import indicator, round_half_even
from fleetgauge.models import breaks
from fleetgauge.models.breaks import natural_breaks
from fleetgauge.operators.skew import skew_aware_join
from fleetgauge.sources.workspace import checkpoint

RISK_LABELS = ["High Risk", "Medium Risk", "Low Risk"]
UNKNOWN_RISK = "Unknown"

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(breaks)


def _rounded_safety_score() -> Column:
    return round_half_even(col("Safety_Score"), 2)


def _histograms(scored: DataFrame, *group_columns: str) -> DataFrame:
    """Return each group's distinct `scores` (ascending), their `counts`, and a single-vehicle flag, `alone`."""
    bins = (
        scored.groupBy(*group_columns, _rounded_safety_score().alias("score"))
        .count()
        .dropna(subset="score")
    )
    sorted_bins = sort_array(collect_list(struct("score", "count")))
    return bins.groupBy(*group_columns).agg(
        sorted_bins["score"].alias("scores"),
        sorted_bins["count"].alias("counts"),
        (F.sum("count") == 1).alias("alone"),
    )


def _with_labels(
    scored: DataFrame, thresholds: Column, is_singleton: Column
) -> DataFrame:
    cluster = indicator(_rounded_safety_score() >= get(thresholds, 0)) + indicator(
        _rounded_safety_score() >= get(thresholds, 1)
    )
    label = when(
        is_singleton | _rounded_safety_score().isNull(), UNKNOWN_RISK
    ).otherwise(lit(RISK_LABELS)[cluster])
    return scored.withColumns({"Risk_Cluster": cluster, "Risk_Label": label})


def label_risk(scored: DataFrame) -> DataFrame:
    """Add `Risk_Cluster`, numbered from 0 in ascending score order, and `Risk_Label`."""
    scored = checkpoint(scored)
    histogram = _histograms(scored).first()
    thresholds = lit(natural_breaks(histogram.scores, histogram.counts)).cast(
        "array<double>"
    )
    return _with_labels(scored, thresholds, lit(bool(histogram.alone)))


def label_risk_within(scored: DataFrame, group_column: str) -> DataFrame:
    """Add the same columns as `label_risk`, clustering separately for each non-null value of `group_column`."""

    @pandas_udf("array<double>")
    def compute_thresholds(scores: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series(list(map(natural_breaks, scores, counts)), dtype=object)

    scored = checkpoint(scored)
    thresholds = _histograms(scored, group_column).select(
        group_column, compute_thresholds("scores", "counts").alias("starts"), "alone"
    )
    labelled = _with_labels(
        skew_aware_join(scored, thresholds, [group_column], "inner"),
        col("starts"),
        col("alone"),
    )
    return labelled.select(*scored.columns, "Risk_Cluster", "Risk_Label")
