"""Per-vehicle safety scores: overall, over time and under alternative limits."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    datediff,
    explode,
    inline,
    lag,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from fleetgauge.functions.numbers import indicator, sum_columns
from fleetgauge.functions.safety import triggers_event, safety_score
from fleetgauge.functions.times import week_start
from fleetgauge.operators.events import (
    compute_partial_event_counts,
    sum_counts_by_vehicle,
)
from fleetgauge.operators.numbering import compute_block_offsets
from fleetgauge.operators.skew import skew_aware_join
from fleetgauge.rules import (
    COUNT_COLUMNS,
    DEFAULT_LIMITS,
    DEFAULT_WEIGHTS,
    OVERSPEED,
    Limits,
    Weights,
)
from fleetgauge.sources.workspace import checkpoint


def with_scores(counts: DataFrame, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Add `Safety_Score` and its denominator, `Records`, to a table of event counts.

    Null or missing counts default to 0. `Records` is `Total_Records`, or 1 if that is 0 or missing.
    """
    existing_columns = set(counts.columns)
    count_exprs = {
        name: zeroifnull(name) if name in existing_columns else lit(0).cast("long")
        for name in (*COUNT_COLUMNS, "Total_Records")
    }
    total = count_exprs.pop("Total_Records")
    filled_counts = counts.withColumns(
        {**count_exprs, "Records": when(total == 0, 1).otherwise(total)}
    )
    return filled_counts.withColumn(
        "Safety_Score", safety_score(col("Records"), weights)
    )


def safety_summary(
    readings: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Compute each vehicle's event counts and safety score."""
    return with_scores(
        sum_counts_by_vehicle(compute_partial_event_counts(readings, limits)), weights
    )


def compute_rolling_scores(
    safety_daily: DataFrame, window_days: int = 7, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Score each vehicle-day and the combined counts of the `window_days` calendar days ending on it."""
    rolling_window = (
        Window.partitionBy("VehicleID")
        .orderBy(unix_date("Date"))
        .rangeBetween(1 - window_days, 0)
    )
    score = safety_score(col("Records"), weights)
    rolling_sums = {
        name: F.sum(name).over(rolling_window) for name in (*COUNT_COLUMNS, "Records")
    }
    return safety_daily.withColumns({"Day_Score": score, **rolling_sums}).select(
        "VehicleID",
        "Date",
        "Day_Score",
        col("Records").alias("Window_Records"),
        score.alias("Rolling_Score"),
    )


def compute_weekly_changes(
    safety_daily: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute each vehicle's weekly score, rank and score change from the previous calendar week.

    Ranks are derived from each week's vehicle count per score, as there are at most 10,001 distinct scores.
    """
    week_window = Window.partitionBy("VehicleID").orderBy("Week")
    is_consecutive_week = datediff("Week", lag("Week").over(week_window)) == 7
    weekly_scores = checkpoint(
        safety_daily.groupBy("VehicleID", week_start(col("Date")).alias("Week"))
        .agg(*sum_columns(*COUNT_COLUMNS, "Records"))
        .select(
            "VehicleID",
            "Week",
            safety_score(col("Records"), weights).alias("Safety_Score"),
        )
        .withColumn(
            "Previous_Score",
            when(is_consecutive_week, lag("Safety_Score").over(week_window)),
        )
    )
    return skew_aware_join(
        weekly_scores,
        compute_block_offsets(weekly_scores, ["Week"], "Safety_Score"),
        ["Week", "Safety_Score"],
    ).select(
        "VehicleID",
        "Week",
        "Safety_Score",
        (col("Rows_Before") + 1).alias("Week_Rank"),
        "Previous_Score",
        (col("Safety_Score") - col("Previous_Score")).alias("Score_Change"),
    )


def sweep_speed_limits(
    readings: DataFrame,
    speed_limits: Sequence[int],
    limits: Limits = DEFAULT_LIMITS,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """For each candidate speed limit, count the readings and vehicles above it and compute the mean score.

    All candidates are evaluated in a single pass over the readings.
    """
    column_by_limit = {
        limit: f"over_{index}" for index, limit in enumerate(speed_limits)
    }
    overspeed_flags = {
        name: indicator(triggers_event(OVERSPEED, replace(limits, overspeed=limit)))
        for limit, name in column_by_limit.items()
    }
    per_vehicle = (
        compute_partial_event_counts(readings, limits, overspeed_flags)
        .groupBy("VehicleID")
        .agg(*sum_columns(*COUNT_COLUMNS, "Records", *overspeed_flags))
    )
    candidates = [
        struct(lit(limit).alias("Speed_Limit"), col(name).alias("over"))
        for limit, name in column_by_limit.items()
    ]
    candidate_scores = per_vehicle.select("*", inline(array(*candidates))).select(
        "Speed_Limit",
        "over",
        safety_score(col("Records"), weights, {OVERSPEED: col("over")}).alias("score"),
    )
    # Placeholder rows keep every limit in the result when there are no readings.
    placeholders = readings.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(column_by_limit))).alias("Speed_Limit")
    )
    return (
        candidate_scores.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("Speed_Limit")
        .agg(
            zeroifnull(F.sum("over")).alias(OVERSPEED.count),
            count_if(col("over") > 0).alias("Vehicles_Over"),
            avg("score").alias("Avg_Safety_Score"),
        )
    )
