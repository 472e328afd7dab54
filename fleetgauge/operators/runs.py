"""Runs of consecutive readings with the same state (gaps and islands): event episodes and frozen sensors."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from fleetgauge.functions.numbers import indicator
from fleetgauge.functions.safety import exceeds_limit
from fleetgauge.functions.times import follows_within
from fleetgauge.operators.numbering import compute_block_offsets
from fleetgauge.operators.timeline import (
    READING_ORDER,
    SLICE,
    with_slices,
    within_slice_window,
)
from fleetgauge.rules import (
    DEFAULT_LIMITS,
    IDLE,
    INSTANT_EVENTS,
    TRIP_GAP_SECONDS,
    Event,
    Limits,
)
from fleetgauge.sources.workspace import checkpoint

# Maps a column prefix to that reading's state. A null state excludes the reading from any run.
StateExpression = Callable[[str], Column]


def _is_within_gap(earlier: Column, later: Column, gap_seconds: int | None) -> Column:
    return (
        lit(True)
        if gap_seconds is None
        else follows_within(earlier, later, gap_seconds)
    )


def _with_neighbours(readings: DataFrame) -> DataFrame:
    """Add the row number (`rank`), a last-row flag (`closes`) and lag/lead columns within each slice."""
    window = within_slice_window()
    return with_slices(readings).select(
        "*",
        row_number().over(window).alias("rank"),
        lead(SLICE).over(window).isNull().alias("closes"),
        *[lag(name).over(window).alias(f"prev_{name}") for name in READING_ORDER],
        *[lead(name).over(window).alias(f"next_{name}") for name in READING_ORDER],
    )


def _find_partial_runs(
    readings: DataFrame,
    states: Mapping[str, StateExpression],
    gap_seconds: int | None,
    min_times: int,
) -> DataFrame:
    """Find the partial runs within each slice. `piece` is the rank of a partial run's first reading.

    The last reading of a slice always produces a partial run, even with a null state, because it determines
    whether a run continues into the next slice.
    """
    running_window = within_slice_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    timestamp = col("timestamp")
    prev_timestamp = col("prev_timestamp")
    rank = col("rank")
    run_structs, any_relevant = [], lit(False)
    for kind, get_state in states.items():
        state = get_state("")
        continues_run = (get_state("prev_") == state) & _is_within_gap(
            prev_timestamp, timestamp, gap_seconds
        )
        can_extend = continues_run | (get_state("next_") == state) | (rank == 1)
        is_relevant = col("closes") | (
            state.isNotNull() & (can_extend | (min_times <= 1))
        )
        start_rank = F.max(when(continues_run, None).otherwise(rank)).over(
            running_window
        )
        fields = {
            "Kind": lit(kind),
            "state": state,
            "piece": start_rank,
            "matters": is_relevant,
        }
        run_structs.append(
            struct([value.alias(name) for name, value in fields.items()])
        )
        any_relevant |= is_relevant
    is_new_timestamp = (rank == col("piece")) | (timestamp != prev_timestamp)
    return (
        _with_neighbours(readings)
        .filter(any_relevant)
        .withColumn("members", array(*run_structs))
        .select("*", inline("members"))
        .filter("matters")
        .groupBy("VehicleID", SLICE, "Kind", "piece", "state")
        .agg(
            F.min(timestamp).alias("Start"),
            F.max(timestamp).alias("End"),
            count("*").alias("Records"),
            count_if(is_new_timestamp).alias("Distinct_Times"),
            F.max("gps_speed").alias("Max_Speed"),
            F.max("rpm").alias("Max_RPM"),
            F.max("closes").alias("closes"),
        )
    )


def find_runs(
    readings: DataFrame,
    states: Mapping[str, StateExpression],
    gap_seconds: int | None = None,
    min_times: int = 1,
) -> DataFrame:
    """Find each vehicle's maximal runs of consecutive readings with the same non-null state.

    `states` maps each `Kind` of run to a state expression; all must have the same data type. A gap longer than
    `gap_seconds` ends a run, and runs with fewer than `min_times` distinct timestamps are dropped. `SLICE`
    and `piece` define the order of the runs.
    """
    starts_slice = col("piece") == 1
    is_at_boundary = starts_slice | col("closes")
    meets_min_length = col("Distinct_Times") >= min_times
    # Only runs at a slice boundary can merge, so they share a window partition. The rest are partitioned by slice.
    merge_window = Window.partitionBy("VehicleID", "Kind", "lane").orderBy(
        SLICE, "piece"
    )
    previous_end = lag("End").over(merge_window)
    continues_run = (
        starts_slice
        & (lag("state").over(merge_window) == col("state"))
        & _is_within_gap(previous_end, col("Start"), gap_seconds)
    )
    return (
        _find_partial_runs(readings, states, gap_seconds, min_times)
        .filter(is_at_boundary | meets_min_length)
        .withColumn("lane", when(~is_at_boundary, col(SLICE)))
        .withColumns(
            {
                "joins": indicator(continues_run),
                "shared_time": indicator(
                    continues_run & (previous_end == col("Start"))
                ),
            }
        )
        .filter(col("state").isNotNull())
        .withColumn("run", F.sum(1 - col("joins")).over(merge_window))
        .groupBy("VehicleID", "Kind", "lane", "run")
        .agg(
            F.min(SLICE).alias(SLICE),
            min_by("piece", SLICE).alias("piece"),
            F.min("Start").alias("Start"),
            F.max("End").alias("End"),
            F.sum("Records").alias("Records"),
            F.sum(col("Distinct_Times") - col("shared_time")).alias("Distinct_Times"),
            F.max("Max_Speed").alias("Max_Speed"),
            F.max("Max_RPM").alias("Max_RPM"),
        )
        .filter(meets_min_length)
        .drop("lane", "run")
    )


def event_episodes(
    readings: DataFrame,
    gap_seconds: int = TRIP_GAP_SECONDS,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Find continuous overspeed, idling and high-RPM episodes, numbered from 1 per vehicle and event."""

    def get_event_state(event: Event, prefix: str) -> Column:
        return when(exceeds_limit(event, col(prefix + event.measure), limits), True)

    states = {event.name: partial(get_event_state, event) for event in INSTANT_EVENTS}
    runs = checkpoint(find_runs(readings, states, gap_seconds).drop("Distinct_Times"))
    group_keys = ["VehicleID", "Kind"]
    rank_in_slice = row_number().over(
        Window.partitionBy(*group_keys, SLICE).orderBy("piece")
    )
    return runs.join(
        compute_block_offsets(runs, group_keys, SLICE), [*group_keys, SLICE], "left"
    ).select(
        "VehicleID",
        col("Kind").alias("Event"),
        (col("Rows_Before") + rank_in_slice).alias("Episode"),
        col("Start").alias("Episode_Start"),
        col("End").alias("Episode_End"),
        "Records",
        "Max_Speed",
        "Max_RPM",
    )


def find_frozen_runs(
    readings: DataFrame, min_times: int = 5, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Find runs where a moving vehicle reports identical speed and RPM for at least `min_times` distinct timestamps."""

    def get_sensor_state(prefix: str) -> Column:
        speed = col(f"{prefix}gps_speed")
        rpm = col(f"{prefix}rpm")
        return when(
            ~exceeds_limit(IDLE, speed, limits),
            struct(speed.alias("speed"), rpm.alias("rpm")),
        )

    return find_runs(
        readings, {"frozen": get_sensor_state}, min_times=min_times
    ).select(
        "VehicleID",
        col("Start").alias("Run_Start"),
        col("End").alias("Run_End"),
        col("Max_Speed").alias("gps_speed"),
        col("Max_RPM").alias("rpm"),
        "Distinct_Times",
        "Records",
    )
