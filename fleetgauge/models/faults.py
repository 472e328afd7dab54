"""Predictive maintenance: engine fault probability and days until the next fault.

Each example holds a vehicle's point-in-time features as of a cutoff, built from the previous two weeks of
readings that had already arrived, the registry, and all earlier workshop visits. Models are trained at one
cutoff and applied at a later one, so they are always evaluated on unseen outcomes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import add, or_

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from fleetgauge.functions.numbers import clip, sum_columns
from fleetgauge.functions.times import start_of_day
from fleetgauge.models.scaling import fit_scaling
from fleetgauge.operators.events import compute_partial_event_counts
from fleetgauge.rules import COUNT_COLUMNS, EVENTS, HIGH_RPM

ENGINE_FAULT = "engine_fault"
BRAKE_FAULT = "brake_fault"
HISTORY_DAYS = 14
HORIZON_DAYS = 14

FEATURES = (
    *[event.rate for event in EVENTS],
    "Mean_RPM",
    "Age",
    "Engine_Faults",
    "Brake_Faults",
)


@dataclass(frozen=True)
class FaultSettings:
    """Feature engineering and regularisation settings. None of them filters out rows.

    Past faults decay with a half-life of `fault_half_life_days`, which keeps counts comparable across cutoffs.
    Saturated sensors report implausibly high values, so rpm is capped at `max_rpm`, and every feature is
    clipped to `max_deviations` standard deviations. The ridge penalty is `prior_examples` divided by the
    training set size, so it stabilises small fleets and has little effect on large ones.
    """

    fault_half_life_days: float = 45.0
    max_rpm: float = 9000.0
    max_deviations: float = 4.0
    prior_examples: float = 20.0


DEFAULT_SETTINGS = FaultSettings()


def _driving_features(
    readings: DataFrame, cutoffs: Sequence[date], max_rpm: float
) -> DataFrame:
    event_time = col("timestamp")
    cutoff_filters = {
        cutoff: (event_time >= start_of_day(cutoff - timedelta(HISTORY_DAYS)))
        & (event_time < start_of_day(cutoff))
        & (col("received_at") < start_of_day(cutoff))
        for cutoff in cutoffs
    }
    matching_cutoff = explode(
        array(
            *[when(condition, cutoff) for cutoff, condition in cutoff_filters.items()]
        )
    )
    history = (
        readings.filter(reduce(or_, cutoff_filters.values()))
        .withColumn("Cutoff", matching_cutoff)
        .dropna(subset="Cutoff")
    )
    # Key timelines by vehicle and cutoff, so that deltas never use a previous reading unavailable at that cutoff.
    timelines = history.withColumn("VehicleID", struct("VehicleID", "Cutoff")).drop(
        "Cutoff"
    )
    partial_counts = compute_partial_event_counts(
        timelines, more={"rpm_sum": clip(col("rpm"), 0.0, max_rpm)}
    )
    totals = partial_counts.groupBy("VehicleID").agg(
        *sum_columns(*COUNT_COLUMNS, "Records", "rpm_sum")
    )
    return totals.select(
        "VehicleID.*",
        "Records",
        # Most rates are near 0 and a few near 1; the square root transform reduces that skew.
        *[
            sqrt(col(event.count) / col("Records")).alias(event.rate)
            for event in EVENTS
        ],
        (col("rpm_sum") / col("Records")).alias("Mean_RPM"),
    )


def build_examples(
    readings: DataFrame,
    vehicles: DataFrame,
    visits: DataFrame,
    cutoffs: Sequence[date],
    reasons: Sequence[str],
    settings: FaultSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build `FEATURES` and labels for each `Cutoff` and each vehicle that is registered or has recent readings.

    `Records` counts the recent readings, which must have `received_at`. `Had_Fault` flags a visit for one of
    `reasons` within the horizon, and `Fault_Day` is the number of days from the cutoff to the first such visit.
    Each input is scanned once, regardless of the number of cutoffs.
    """
    join_keys = ["VehicleID", "Cutoff"]
    exploded_cutoffs = explode(lit(sorted(set(cutoffs))))
    day_offset = datediff("visit_date", "Cutoff")
    reason = col("reason")
    decay_weight = when(
        day_offset < 0, F.pow(2.0, (day_offset + 1) / settings.fault_half_life_days)
    )
    distinct_visits = (
        visits.select("VehicleID", "visit_date", "reason")
        .distinct()
        .withColumn("Cutoff", exploded_cutoffs)
    )
    fault_stats = (
        distinct_visits.filter(day_offset < HORIZON_DAYS)
        .groupBy(join_keys)
        .agg(
            F.sum(when(reason == ENGINE_FAULT, decay_weight)).alias("Engine_Faults"),
            F.sum(when(reason == BRAKE_FAULT, decay_weight)).alias("Brake_Faults"),
            F.min(when((day_offset >= 0) & reason.isin(*reasons), day_offset)).alias(
                "Fault_Day"
            ),
        )
    )
    age = (year("Cutoff") - col("model_year").cast("double")).alias("Age")
    ages = vehicles.withColumn("Cutoff", exploded_cutoffs).select(*join_keys, age)
    driving_features = _driving_features(readings, cutoffs, settings.max_rpm)
    examples = driving_features.join(ages, join_keys, "full").join(
        fault_stats, join_keys, "left"
    )
    filled = examples.fillna(
        0,
        ["Records", "Engine_Faults", "Brake_Faults", *[event.rate for event in EVENTS]],
    )
    return filled.withColumn("Had_Fault", col("Fault_Day").isNotNull())


def _count_faults(examples: DataFrame) -> tuple[int, int]:
    """Count the examples with and without a fault, in that order."""
    return tuple(
        examples.agg(count_if("Had_Fault"), count_if(~col("Had_Fault"))).first()
    )


def _fit_linear_predictor(
    training: DataFrame, family: str, offset: Column, settings: FaultSettings
) -> Column:
    """Fit a generalised linear model of `Had_Fault` and return its linear predictor as an expression over `FEATURES`.

    Missing features are imputed with the training mean. The solver needs only a few passes over the examples.
    """
    scaling = fit_scaling(training, FEATURES)
    max_z_score = settings.max_deviations
    z_scores = [
        zeroifnull(clip(z_score, -max_z_score, max_z_score))
        for z_score in scaling.scores()
    ]
    model_input = training.select(
        array_to_vector(array(*z_scores)).alias("features"),
        col("Had_Fault").cast("double").alias("label"),
        offset.alias("offset"),
    )
    penalty = settings.prior_examples / scaling.rows
    model = GeneralizedLinearRegression(
        family=family, offsetCol="offset", regParam=penalty, tol=1e-3
    ).fit(model_input)
    terms = [
        z_score * weight
        for z_score, weight in zip(z_scores, model.coefficients.tolist(), strict=True)
    ]
    return reduce(add, terms, lit(model.intercept))


def fault_probabilities(
    training: DataFrame, examples: DataFrame, settings: FaultSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `Fault_Probability` to `examples`, using a logistic regression fitted on `training`.

    If all training examples have the same label, that label is the probability. An empty training set gives 0.
    """
    num_positive, num_negative = _count_faults(training)
    if num_positive and num_negative:
        probability = 1 / (
            1 + exp(-_fit_linear_predictor(training, "binomial", lit(0.0), settings))
        )
    else:
        probability = lit(1.0 if num_positive else 0.0)
    return examples.withColumn("Fault_Probability", probability)


def days_to_fault(
    training: DataFrame, examples: DataFrame, settings: FaultSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each example's `Daily_Hazard`, and the days until its cumulative fault probability reaches 10%
    (`Book_Within_Days`) and 50% (`Median_Days`). The days are null if `training` contains no faults.

    The model assumes a constant hazard per vehicle, fitted as a Poisson regression with days at risk as exposure.
    This accounts for right-censored vehicles, which had no fault by the end of the horizon.
    """
    num_positive, _ = _count_faults(training)
    log_exposure = log(coalesce(col("Fault_Day") + 0.5, lit(float(HORIZON_DAYS))))
    hazard = (
        exp(_fit_linear_predictor(training, "poisson", log_exposure, settings))
        if num_positive
        else lit(0.0)
    )
    quantiles = {"Book_Within_Days": 0.1, "Median_Days": 0.5}
    return examples.withColumn("Daily_Hazard", hazard).withColumns(
        {
            name: try_divide(lit(-math.log1p(-quantile)), "Daily_Hazard")
            for name, quantile in quantiles.items()
        }
    )


def ranking_quality(predictions: DataFrame, risk_column: str) -> dict:
    """Return the class counts and the ROC AUC of `risk_column` and of a baseline using only the high-rpm rate.

    Each ROC AUC is None unless both classes are present.
    """
    num_positive, num_negative = _count_faults(predictions)
    labelled = predictions.withColumn("label", col("Had_Fault").cast("double"))

    def roc_auc(column: str) -> float | None:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=column, numBins=0)
        return evaluator.evaluate(labelled) if num_positive and num_negative else None

    return {
        "faulty": num_positive,
        "sound": num_negative,
        "roc_auc": roc_auc(risk_column),
        "high_rpm_roc_auc": roc_auc(HIGH_RPM.rate),
    }
