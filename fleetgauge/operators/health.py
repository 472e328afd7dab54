"""Data quality metrics for each telematics unit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from fleetgauge.functions.numbers import indicator, sum_columns
from fleetgauge.functions.safety import is_future_dated, is_late, seconds_since_previous
from fleetgauge.operators.cleaning import is_valid, typed_readings
from fleetgauge.operators.timeline import aggregate_slices, with_slices
from fleetgauge.rules import ON_TIME_SECONDS


def sensor_health(feed: DataFrame, on_time_seconds: int = ON_TIME_SECONDS) -> DataFrame:
    """Return invalid, duplicate, late and future-dated row counts and the longest gap per ID in a raw feed."""
    typed = typed_readings(feed, "received_at")
    # Duplicate readings are adjacent when sorted by time.
    is_duplicate = (
        (col("timestamp") == col("prev_timestamp"))
        & (col("gps_speed") == col("prev_gps_speed"))
        & (col("rpm") == col("prev_rpm"))
    )
    quality_flags = {
        "Repeated_Rows": indicator(is_duplicate),
        "Late_Rows": indicator(is_late(on_time_seconds)),
        "Future_Rows": indicator(is_future_dated()),
    }
    slice_metrics = aggregate_slices(
        with_slices(typed.filter(is_valid())),
        {"valid": lit(1), **quality_flags},
        {"gap": seconds_since_previous()},
    )
    vehicle_metrics = slice_metrics.groupBy("VehicleID").agg(
        *sum_columns("valid", *quality_flags), F.max("gap").alias("gap")
    )
    loaded_counts = (
        typed.filter(col("VehicleID") != "")
        .groupBy("VehicleID")
        .agg(count("*").alias("Loaded_Rows"))
    )
    return loaded_counts.join(vehicle_metrics, "VehicleID", "left").select(
        "VehicleID",
        "Loaded_Rows",
        (col("Loaded_Rows") - zeroifnull("valid")).alias("Invalid_Rows"),
        *[zeroifnull(name).alias(name) for name in quality_flags],
        col("gap").alias("Longest_Gap_Seconds"),
    )
