"""Backtest how well safety scores and risk labels predict subsequent repairs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    try_divide,
)

from fleetgauge.functions.numbers import sum_columns

REPAIR_REASONS = ("engine_fault", "brake_fault", "tyres", "bodywork")


def backtest_labels(
    labelled: DataFrame,
    visits: DataFrame,
    start_date: date,
    end_date: date,
    reasons: Sequence[str] = REPAIR_REASONS,
) -> DataFrame:
    """Count the vehicles `Affected` by a repair per risk label and `Reason`, from `start_date` to `end_date` inclusive.

    `Lift` is the label's repair `Rate` relative to that of all scored vehicles. `Score_AUC` is the exact probability
    that an affected vehicle scores lower than an unaffected one, with ties counted as half. It is computed from a
    running sum over at most 10,001 distinct scores, which avoids a pairwise join of vehicles.
    """
    repairs = visits.filter(
        col("visit_date").between(start_date, end_date) & col("reason").isin(*reasons)
    )
    repairs_by_vehicle = repairs.groupBy("VehicleID").agg(
        collect_set("reason").alias("repairs")
    )
    counts_by_score = (
        labelled.join(repairs_by_vehicle, "VehicleID", "left")
        .withColumn("Reason", explode(lit(list(reasons))))
        .groupBy("Reason", "Risk_Label", "Safety_Score")
        .agg(
            count("*").alias("Vehicles"),
            count_if(array_contains("repairs", col("Reason"))).alias("Affected"),
        )
    )
    window = Window.partitionBy("Reason")
    affected = col("Affected")
    unaffected = col("Vehicles") - col("Affected")
    affected_below = F.sum(affected).over(window.orderBy("Safety_Score")) - affected / 2
    total_pairs = F.sum(affected).over(window).cast("double") * F.sum(unaffected).over(
        window
    )
    fleet_metrics = {
        "fleet_rate": F.sum(affected).over(window) / F.sum("Vehicles").over(window),
        "Score_AUC": try_divide(F.sum("ordered_pairs").over(window), total_pairs),
    }
    rate = F.sum(affected) / F.sum("Vehicles")
    return (
        counts_by_score.withColumn("ordered_pairs", unaffected * affected_below)
        .withColumns(fleet_metrics)
        .groupBy("Risk_Label", "Reason")
        .agg(
            F.min("Safety_Score").alias("Min_Score"),
            F.max("Safety_Score").alias("Max_Score"),
            *sum_columns("Vehicles", "Affected"),
            rate.alias("Rate"),
            try_divide(rate, F.max("fleet_rate")).alias("Lift"),
            F.max("Score_AUC").alias("Score_AUC"),
        )
    )
