"""Fleet dashboard views, built from reports rather than raw readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    desc,
    inline,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    struct,
    translate,
    zeroifnull,
)

from fleetgauge.functions.numbers import round_half_even, sum_columns
from fleetgauge.operators.numbering import with_position
from fleetgauge.operators.summaries import get_grid_cell_columns
from fleetgauge.rules import COUNT_COLUMNS, HARSH_ACCEL, HARSH_BRAKE, OVERSPEED
from fleetgauge.schemas import READING

RISK_SORT_COLUMNS = ("Safety_Score", "VehicleID")
TREND_COUNT_COLUMNS = (OVERSPEED.count, HARSH_ACCEL.count, HARSH_BRAKE.count)


def _get_existing_columns(report: DataFrame, names: tuple[str, ...]) -> list[str]:
    """Return the `names` present in the report. Reports from older runs may lack some count columns."""
    return [name for name in names if name in report.columns]


def build_fleet_overview(
    daily_report: DataFrame, safety_summary: DataFrame
) -> DataFrame:
    """Return a single row with the vehicle count, vehicle-day count and average safety score."""
    days_per_vehicle = daily_report.groupBy("VehicleID").agg(count("*").alias("days"))
    metrics = days_per_vehicle.unionByName(
        safety_summary.select("Safety_Score"), allowMissingColumns=True
    ).agg(
        count("VehicleID").alias("Vehicles"),
        zeroifnull(F.sum("days")).alias("Daily_Rows"),
        avg("Safety_Score").alias("Avg_Safety_Score"),
    )
    score_text = col("Avg_Safety_Score").try_cast("decimal(18, 2)").cast("string")
    return metrics.withColumn("Avg_Safety_Score_Text", coalesce(score_text, lit("N/A")))


def vehicle_list(daily_report: DataFrame) -> DataFrame:
    """Return the distinct vehicle ids, numbered from 0 in code point order."""
    return with_position(daily_report.select("VehicleID").distinct(), "VehicleID")


def speed_trend(daily_summary: DataFrame, vehicle_id: str | None) -> DataFrame:
    """Return one vehicle's daily average and maximum speed, numbered from 0 in date order."""
    daily_speeds = daily_summary.filter(col("VehicleID") == vehicle_id).select(
        "Date", "Avg_Speed", "Max_Speed"
    )
    return with_position(daily_speeds, "Date").select(
        "Date", "Position", "Avg_Speed", "Max_Speed"
    )


def get_first_vehicle_ids(df: DataFrame, limit: int = 3) -> list[str]:
    """Return the first `limit` distinct vehicle ids in code point order."""
    return [
        row.VehicleID
        for row in df.select("VehicleID").distinct().orderBy("VehicleID").take(limit)
    ]


def speed_trends(daily_summary: DataFrame, vehicle_ids: list[str]) -> DataFrame:
    """Return the daily average and maximum speed for a short list of vehicles.

    `Trend_Key` is the id without slashes and spaces, for use in titles and file names. Keys can collide,
    so `Trend` also holds the vehicle's 1-based position in `vehicle_ids`.
    """
    id_array = lit(vehicle_ids).cast("array<string>")
    return daily_summary.filter(col("VehicleID").isin(vehicle_ids)).select(
        "VehicleID",
        "Date",
        translate("VehicleID", "/ ", "").alias("Trend_Key"),
        "Avg_Speed",
        "Max_Speed",
        array_position(id_array, col("VehicleID")).alias("Trend"),
    )


def safety_ranking(safety_summary: DataFrame) -> DataFrame:
    """Rank all vehicles from 0 by ascending safety score, breaking ties by id."""
    metric_columns = [
        *_get_existing_columns(safety_summary, (*COUNT_COLUMNS, "Total_Records")),
        "Safety_Score",
    ]
    ranked_df = with_position(
        safety_summary.select("VehicleID", *metric_columns), *RISK_SORT_COLUMNS
    )
    return ranked_df.select("VehicleID", "Position", *metric_columns)


def top_risky(safety_summary: DataFrame, limit: int = 10) -> DataFrame:
    """Return the vehicles with the lowest safety scores, breaking ties by id."""
    return (
        safety_summary.select("VehicleID", "Safety_Score")
        .orderBy(*RISK_SORT_COLUMNS)
        .limit(limit)
    )


def event_counts(safety_summary: DataFrame) -> DataFrame:
    """Unpivot the count columns to one row per vehicle and event type, including zero counts."""
    event_structs = [
        struct(lit(name), col(name).alias("Count"))
        for name in _get_existing_columns(safety_summary, COUNT_COLUMNS)
    ]
    event_array = array(*event_structs).cast(
        "array<struct<Event: string, Count: bigint>>"
    )
    return safety_summary.select("VehicleID", inline(event_array))


def event_trend(safety_daily: DataFrame) -> DataFrame:
    """Sum fleet-wide overspeed, harsh acceleration and harsh braking counts by date."""
    sum_exprs = sum_columns(*_get_existing_columns(safety_daily, TREND_COUNT_COLUMNS))
    return (
        safety_daily.groupBy("Date").agg(*sum_exprs)
        if sum_exprs
        else safety_daily.select("Date").distinct()
    )


def risk_distribution(labelled_scores: DataFrame) -> DataFrame:
    """Compute the vehicle count, percentage and score statistics per risk label, sorted by descending count."""
    label_stats = labelled_scores.groupBy("Risk_Label").agg(
        count("*").alias("Vehicles"),
        F.min("Safety_Score").alias("Min_Score"),
        avg("Safety_Score").alias("Mean_Score"),
        F.max("Safety_Score").alias("Max_Score"),
    )
    percent = round_half_even(
        100 * col("Vehicles") / labelled_scores.agg(count("*")).scalar(), 1
    )
    distribution = label_stats.select(
        "Risk_Label",
        "Vehicles",
        percent.alias("Percent"),
        "Min_Score",
        "Mean_Score",
        "Max_Score",
    )
    return distribution.orderBy(desc("Vehicles"), "Risk_Label")


def cluster_preview(driving_clusters: DataFrame, limit: int = 200) -> DataFrame:
    """Return the first `limit` readings with their cluster, numbered from 0.

    Rows are sorted by vehicle and timestamp. A report without those columns must be read directly from its files,
    and is sorted by file name and line order instead.
    """
    output_columns = sort_columns = _get_existing_columns(
        driving_clusters, tuple(READING.names)
    )
    if output_columns != READING.names:
        file_position = struct(
            input_file_name(), input_file_block_start(), monotonically_increasing_id()
        )
        driving_clusters = driving_clusters.withColumn("_stored", file_position)
        sort_columns = ["_stored"]
    preview_df = driving_clusters.orderBy(*sort_columns).limit(limit)
    return with_position(preview_df, *sort_columns).select(
        "Position", *output_columns, "Cluster"
    )


def cluster_scatter(driving_clusters: DataFrame) -> DataFrame:
    """Count readings per cluster and speed/rpm grid cell, so the scatter plot scales to any input size."""
    bin_columns = get_grid_cell_columns()
    return (
        driving_clusters.withColumns(bin_columns)
        .groupBy("Cluster", *bin_columns)
        .agg(count("*").alias("Records"))
    )


def join_daily_reports(daily_summary: DataFrame, safety_daily: DataFrame) -> DataFrame:
    """Full outer join the two daily reports on vehicle and date."""
    return daily_summary.join(
        safety_daily.drop("Records"), ["VehicleID", "Date"], "full"
    )


def compare_record_counts(
    daily_summary: DataFrame, safety_daily: DataFrame, safety_summary: DataFrame
) -> DataFrame:
    """Compare per-vehicle record counts across the three reports. Counts match for reports from the same run."""
    daily_counts = daily_summary.groupBy("VehicleID").agg(
        count("*").alias("Days"), F.sum("Records").alias("Daily_Records")
    )
    safety_counts = safety_daily.groupBy("VehicleID").agg(
        F.sum("Records").alias("Safety_Records")
    )
    scores = safety_summary.select("VehicleID", "Total_Records", "Safety_Score")
    return daily_counts.join(safety_counts, "VehicleID", "full").join(
        scores, "VehicleID", "full"
    )
