"""Linear regression of rpm on speed, used to detect slipping clutches and faulty sensors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from fleetgauge.functions.numbers import pearson, has_multiple_values
from fleetgauge.functions.safety import triggers_event
from fleetgauge.operators.registry import with_class
from fleetgauge.operators.skew import skew_aware_join
from fleetgauge.rules import DEFAULT_LIMITS, IDLE, Limits
from fleetgauge.schemas import READING
from fleetgauge.sources.workspace import checkpoint_to_parquet

# Below this RMSE, the residuals are just floating-point noise.
_MIN_RMSE = 1e-6


def fit_rpm_regressions(readings: DataFrame, *group_columns: str) -> DataFrame:
    """Fit the least-squares regression `rpm = Intercept + Slope * gps_speed` for each group.

    `Scatter` is the root mean square error (RMSE). A group with constant speed gets null coefficients.
    """
    covariance = when(
        has_multiple_values("rpm"), covar_pop("gps_speed", "rpm")
    ).otherwise(0.0)
    slope = when(
        has_multiple_values("gps_speed"), try_divide(covariance, var_pop("gps_speed"))
    )
    mean_rpm = when(has_multiple_values("rpm"), avg("rpm")).otherwise(F.min("rpm"))
    return readings.groupBy(*group_columns).agg(
        count("*").alias("Records"),
        pearson("gps_speed", "rpm").alias("corr"),
        slope.alias("Slope"),
        (mean_rpm - slope * avg("gps_speed")).alias("Intercept"),
        sqrt(F.abs(var_pop("rpm") - slope * covariance)).alias("Scatter"),
    )


def rpm_anomalies(
    readings: DataFrame,
    vehicles: DataFrame,
    threshold: float = 3.0,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return non-idle readings whose absolute rpm residual exceeds `threshold` times their vehicle class's RMSE.

    Unregistered vehicles and those without a class share one regression.
    """
    # Wrap the class in a struct to make the join key null-safe.
    moving = with_class(
        readings.filter(~triggers_event(IDLE, limits)), vehicles
    ).withColumn("group", struct("class_id"))
    regressions = checkpoint_to_parquet(
        fit_rpm_regressions(moving, "group").filter(col("Scatter") >= _MIN_RMSE)
    )
    expected_rpm = col("Intercept") + col("Slope") * col("gps_speed")
    scored = skew_aware_join(moving, regressions, ["group"], "inner").select(
        *READING.names,
        "class_id",
        expected_rpm.alias("Expected_RPM"),
        ((col("rpm") - expected_rpm) / col("Scatter")).alias("Deviation"),
    )
    return scored.filter(F.abs("Deviation") > threshold)
