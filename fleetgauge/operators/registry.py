"""Join readings and scores with the vehicle registry: fleets, classes and workshop records."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    grouping_id,
    inline,
    least,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from fleetgauge.functions.numbers import nan_to_null, sum_columns
from fleetgauge.functions.safety import triggers_event, event_indicators
from fleetgauge.functions.times import start_of_day
from fleetgauge.operators.events import get_acceleration_column, sum_counts_by_vehicle
from fleetgauge.operators.scoring import with_scores
from fleetgauge.operators.skew import can_broadcast, skew_aware_join
from fleetgauge.operators.timeline import aggregate_slices, with_slices
from fleetgauge.operators.views import RISK_SORT_COLUMNS
from fleetgauge.rules import (
    COUNT_COLUMNS,
    DEFAULT_LIMITS,
    DEFAULT_WEIGHTS,
    EVENTS,
    HARSH_BRAKE,
    HIGH_RPM,
    OVERSPEED,
    Event,
    Limits,
    Weights,
)
from fleetgauge.sources.workspace import checkpoint


def with_class(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add `class_id`, which is null for an unregistered vehicle."""
    return skew_aware_join(
        readings, vehicles.select("VehicleID", "class_id"), ["VehicleID"]
    )


def get_fleet_scores(safety_summary: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return `VehicleID`, `fleet_id` and `Safety_Score` for scored vehicles that belong to a fleet."""
    fleet_vehicles = vehicles.select("VehicleID", "fleet_id").dropna()
    return fleet_vehicles.join(
        safety_summary.select("VehicleID", "Safety_Score"), "VehicleID"
    )


def build_scorecard(safety_summary: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate scores at each `Level`: `fleet_class`, `fleet`, `class` and `all`. Null IDs form their own groups."""
    level = lit(["fleet_class", "fleet", "class", "all"])[grouping_id().cast("int")]
    return (
        safety_summary.join(vehicles, "VehicleID", "left")
        .cube("fleet_id", "class_id")
        .agg(
            level.alias("Level"),
            count("*").alias("Vehicles"),
            F.sum("Total_Records").alias("Total_Records"),
            avg("Safety_Score").alias("Avg_Safety_Score"),
            F.min("Safety_Score").alias("Min_Safety_Score"),
        )
        .select(
            "Level",
            "fleet_id",
            "class_id",
            "Vehicles",
            "Total_Records",
            "Avg_Safety_Score",
            "Min_Safety_Score",
        )
    )


def top_risky_per_fleet(
    safety_summary: DataFrame, vehicles: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each fleet's `top_n` lowest-scoring vehicles, ranked from 0, with the fleet-wide mean score.

    Spark pushes the rank limit ahead of the shuffle, so no single task receives all of a large fleet's rows.
    """
    scores = checkpoint(get_fleet_scores(safety_summary, vehicles))
    rank = row_number().over(Window.partitionBy("fleet_id").orderBy(*RISK_SORT_COLUMNS))
    riskiest = scores.withColumn("rank", rank).filter(col("rank") <= top_n)
    fleet_averages = scores.groupBy("fleet_id").agg(
        avg("Safety_Score").alias("Fleet_Avg_Score")
    )
    position = (col("rank") - 1).cast("long").alias("Position")
    return riskiest.join(fleet_averages, "fleet_id").select(
        "fleet_id", position, "VehicleID", "Safety_Score", "Fleet_Avg_Score"
    )


def with_class_details(
    df: DataFrame, vehicles: DataFrame, classes: DataFrame
) -> DataFrame:
    """Add the vehicle's `fleet_id`, `class_id`, class name and class limits, or null where unknown."""
    enriched = skew_aware_join(
        df, vehicles.select("VehicleID", "fleet_id", "class_id"), ["VehicleID"]
    )
    return skew_aware_join(enriched, classes, ["class_id"])


def resolve_class_limits(defaults: Limits = DEFAULT_LIMITS) -> Limits:
    """Build limits from the `with_class_details` columns, falling back to `defaults` for null or NaN values."""
    return Limits(
        **{
            event.name: coalesce(nan_to_null(col(event.limit)), lit(defaults.of(event)))
            for event in EVENTS
        }
    )


def class_limit_scores(
    readings: DataFrame,
    vehicles: DataFrame,
    classes: DataFrame,
    defaults: Limits = DEFAULT_LIMITS,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Compute each vehicle's event counts and score using its class limits."""
    enriched = with_class_details(with_slices(readings), vehicles, classes)
    partial_counts = aggregate_slices(
        enriched,
        event_indicators(
            resolve_class_limits(defaults), get_acceleration_column(readings)
        ),
    )
    scores_with_class = skew_aware_join(
        with_scores(sum_counts_by_vehicle(partial_counts, "class_id"), weights),
        classes,
        ["class_id"],
    )
    return scores_with_class.select(
        "VehicleID", "class_name", *COUNT_COLUMNS, "Total_Records", "Safety_Score"
    )


def find_class_limit_violations(
    readings: DataFrame,
    vehicles: DataFrame,
    classes: DataFrame,
    defaults: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return one row for each class speed or RPM limit that a reading violates.

    Only readings above the lowest limit of any class are joined. A registry that is too large to broadcast is
    first filtered to the vehicles in those readings, at the cost of a second scan of the readings.
    """
    limits = resolve_class_limits(defaults)
    checked_events = (OVERSPEED, HIGH_RPM)
    min_limit_exprs = [
        least(F.min(limits.of(event)), lit(defaults.of(event))).alias(event.name)
        for event in checked_events
    ]
    min_limits = Limits(**classes.agg(*min_limit_exprs).first().asDict())
    candidates = readings.filter(
        triggers_event(OVERSPEED, min_limits) | triggers_event(HIGH_RPM, min_limits)
    )
    vehicle_lookup = vehicles.select("VehicleID", "fleet_id", "class_id")
    if not can_broadcast(vehicle_lookup):
        vehicle_lookup = vehicle_lookup.join(
            candidates.select("VehicleID").distinct(), "VehicleID", "left_semi"
        )

    def build_limit_check(event: Event) -> Column:
        return struct(
            triggers_event(event, limits).alias("broken"),
            lit(event.name).alias("Event"),
            col(event.measure).alias("Value"),
            limits.of(event).alias("Limit_Value"),
        )

    limit_checks = inline(array(*map(build_limit_check, checked_events)))
    checked = with_class_details(candidates, vehicle_lookup, classes).select(
        "VehicleID", "fleet_id", "timestamp", limit_checks
    )
    return checked.filter("broken").drop("broken")


def reconcile_registry(
    readings: DataFrame, vehicles: DataFrame, inactivity_cutoff: date
) -> DataFrame:
    """Classify every registered or reporting ID as `unregistered`, `never_reported`, `silent` or `active`."""
    activity = readings.groupBy("VehicleID").agg(
        count("*").alias("Records"), F.max("timestamp").alias("Last_Seen")
    )
    status = (
        when(col("registered").isNull(), "unregistered")
        .when(col("Last_Seen").isNull(), "never_reported")
        .when(col("Last_Seen") < start_of_day(inactivity_cutoff), "silent")
        .otherwise("active")
    )
    joined = vehicles.withColumn("registered", lit(True)).join(
        activity, "VehicleID", "full"
    )
    record_count = zeroifnull("Records").alias("Records")
    return joined.select(
        "VehicleID", "fleet_id", record_count, "Last_Seen", status.alias("Status")
    )


def compute_wear_since_service(
    safety_daily: DataFrame, vehicles: DataFrame, visits: DataFrame, as_of: date
) -> DataFrame:
    """Count each registered vehicle's high-RPM and harsh braking events after its last service, through `as_of`."""
    wear_columns = ("Records", HIGH_RPM.count, HARSH_BRAKE.count)
    latest_services = (
        visits.filter((col("reason") == "service") & (col("visit_date") <= as_of))
        .groupBy("VehicleID")
        .agg(F.max("visit_date").alias("Last_Service"))
    )
    is_after_service = col("Last_Service").isNull() | (
        col("Date") > col("Last_Service")
    )
    is_in_range = is_after_service & (col("Date") <= as_of)
    return (
        vehicles.select("VehicleID")
        .join(latest_services, "VehicleID", "left")
        .join(safety_daily, "VehicleID", "left")
        .withColumns(
            {name: when(is_in_range, col(name)).otherwise(0) for name in wear_columns}
        )
        .groupBy("VehicleID", "Last_Service")
        .agg(*sum_columns(*wear_columns))
    )
