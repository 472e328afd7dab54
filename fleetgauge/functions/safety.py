"""Acceleration, event conditions and the safety score."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from fleetgauge.functions.numbers import clip, indicator, round_half_even
from fleetgauge.functions.times import follows_within, seconds_between
from fleetgauge.rules import (
    DEFAULT_LIMITS,
    DEFAULT_WEIGHTS,
    EVENTS,
    HARSH_ACCEL,
    HARSH_BRAKE,
    HIGH_RPM,
    IDLE,
    ON_TIME_SECONDS,
    OVERSPEED,
    Event,
    Limits,
    Weights,
)

MPS_PER_KMH = 1000.0 / 3600.0

# Floating-point addition is not associative, so reordering these terms can change published scores.
_PENALTY_TERMS = (OVERSPEED, HARSH_ACCEL, HARSH_BRAKE, HIGH_RPM, IDLE)


def kmh_to_mps(kmh: Column) -> Column:
    return kmh * MPS_PER_KMH


def seconds_since_previous() -> Column:
    """Return the whole seconds elapsed since the previous reading, using `prev_timestamp`."""
    return seconds_between("prev_timestamp", "timestamp")


def mean_acceleration(seconds: Column, from_kmh: Column, to_kmh: Column) -> Column:
    """Compute the mean acceleration between two speeds, in m/s^2; null if the elapsed time is zero."""
    return try_divide(kmh_to_mps(to_kmh) - kmh_to_mps(from_kmh), seconds)


def acceleration_since_previous() -> Column:
    """Compute the acceleration since the previous reading, using the `prev_` columns."""
    return mean_acceleration(
        seconds_since_previous(), col("prev_gps_speed"), col("gps_speed")
    )


def exceeds_limit(
    event: Event, value: Column, limits: Limits = DEFAULT_LIMITS
) -> Column:
    """Check whether `value` breaches the event's upper or lower limit."""
    return value < limits.of(event) if event.below else value > limits.of(event)


def triggers_event(
    event: Event, limits: Limits = DEFAULT_LIMITS, acceleration: Column | None = None
) -> Column:
    """Check whether a reading triggers `event`. Harsh events use the `acceleration` column unless overridden."""
    use_override = acceleration is not None and event.measure == "acceleration"
    return exceeds_limit(
        event, acceleration if use_override else col(event.measure), limits
    )


def first_triggered_event(
    events: Iterable[Event],
    limits: Limits = DEFAULT_LIMITS,
    acceleration: Column | None = None,
) -> Column:
    """Return the name of the first event in `events` that a reading triggers, or null if there is none."""
    return coalesce(
        *[
            when(triggers_event(event, limits, acceleration), event.name)
            for event in events
        ]
    )


def event_indicators(
    limits: Limits = DEFAULT_LIMITS, acceleration: Column | None = None
) -> dict[str, Column]:
    """Return a 0/1 indicator for each event count column, plus a constant 1 for `Records`."""
    indicators = {
        event.count: indicator(triggers_event(event, limits, acceleration))
        for event in EVENTS
    }
    return {**indicators, "Records": lit(1)}


def safety_score(
    record_count: Column,
    weights: Weights = DEFAULT_WEIGHTS,
    counts: Mapping[Event, Column] | None = None,
) -> Column:
    """Compute a score from 0 (worst) to 100, rounded to two decimals, from each event's share of `record_count`.

    Event counts are read from their default columns unless overridden in `counts`.
    """
    counts = {event: col(event.count) for event in EVENTS} | dict(counts or {})
    penalty = reduce(
        add,
        [
            weights.of(event) * (counts[event] / record_count)
            for event in _PENALTY_TERMS
        ],
    )
    return round_half_even(
        clip(100.0 - weights.points_per_penalty * penalty, 0.0, 100.0), 2
    )


def is_future_dated() -> Column:
    """Check whether a reading's event time is later than its arrival time."""
    return col("timestamp") > col("received_at")


def is_late(seconds: int = ON_TIME_SECONDS) -> Column:
    return ~follows_within("timestamp", "received_at", seconds)


def is_on_time(seconds: int = ON_TIME_SECONDS) -> Column:
    return ~is_future_dated() & ~is_late(seconds)
