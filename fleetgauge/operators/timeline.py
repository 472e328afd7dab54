"""Exact, skew-resistant window operations over each vehicle's timeline.

A window partitioned by `VehicleID` would send every reading for a hot key to a single task. Instead, the
timeline is partitioned into slices. Rows are sorted within each slice, and a second window over one or two
rows per slice propagates values across slice boundaries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    unix_seconds,
    when,
    zeroifnull,
)

from fleetgauge.functions.times import SECONDS_PER_HOUR, period_number
from fleetgauge.operators.skew import (
    LOAD,
    find_skewed_groups,
    get_max_group_rows,
    with_load_factor,
)
from fleetgauge.sources.workspace import checkpoint, staged

SortOrder = Sequence[Column | str]

# Speed and rpm break timestamp ties, so results do not depend on arrival order.
READING_ORDER = ("timestamp", "gps_speed", "rpm")
SLICE = "_slice"
_MAX_SLICES_PER_SECOND = 1_000_000
# Target slice size when splitting a skewed period, as a fraction of the per-task row limit.
_TARGET_LOAD_FACTOR = 0.5


def with_slices(
    df: DataFrame,
    order: SortOrder = READING_ORDER,
    seconds: int = SECONDS_PER_HOUR,
    group_bound: float = math.inf,
) -> DataFrame:
    """Add a `SLICE` column that is non-decreasing per vehicle in `order`, which must start with a timestamp.

    By default a slice is one period of `seconds`. Periods too large for one task are split into the fewest equal
    intervals expected to fit. Intervals that are still too large (e.g. due to a stuck clock) are range-partitioned
    by `order`. Other periods are not split, so a vehicle has one slice per period plus a few per task's worth of rows.
    `group_bound` is an upper bound on the row count per vehicle and period.
    """
    period = period_number(order[0], seconds)
    skewed_periods = find_skewed_groups(
        df, "VehicleID", period, group_bound=group_bound
    )
    if skewed_periods is None:
        return df.withColumn(SLICE, period)
    epoch_seconds = unix_seconds(order[0])
    slice_seconds = coalesce(
        ceil(seconds * _TARGET_LOAD_FACTOR / col(LOAD)), lit(seconds)
    )
    slice_id = (
        epoch_seconds - pmod(epoch_seconds, seconds) % slice_seconds
    ) * _MAX_SLICES_PER_SECOND
    sliced_df = (
        with_load_factor(df, skewed_periods, "VehicleID", period)
        .withColumn(SLICE, slice_id)
        .drop(LOAD)
    )
    skewed_slices = find_skewed_groups(sliced_df, "VehicleID", SLICE)
    if skewed_slices is None:
        return sliced_df
    flagged_df = with_load_factor(sliced_df, skewed_slices, "VehicleID", SLICE)
    is_skewed = col(LOAD).isNotNull()
    return (
        flagged_df.filter(~is_skewed)
        .drop(LOAD)
        .unionByName(
            _range_partition_slices(flagged_df.filter(is_skewed).drop(LOAD), order)
        )
    )


def _range_partition_slices(sliced_df: DataFrame, order: SortOrder) -> DataFrame:
    """Subdivide slices by range partitioning, using a row id so that even identical rows can be split.

    Row ids and range boundaries are non-deterministic, so both are materialised before use.
    """
    with staged(
        sliced_df.withColumn("_row", monotonically_increasing_id())
    ) as indexed_df:
        num_partitions = min(
            1 + 2 * indexed_df.count() // get_max_group_rows(sliced_df),
            _MAX_SLICES_PER_SECOND,
        )
        partitioned_df = indexed_df.repartitionByRange(
            num_partitions, "VehicleID", *order, "_row"
        ).drop("_row")
        return checkpoint(
            partitioned_df.withColumn(SLICE, col(SLICE) + spark_partition_id())
        )


def within_slice_window(order: SortOrder = READING_ORDER) -> WindowSpec:
    return Window.partitionBy("VehicleID", SLICE).orderBy(*order)


def cross_slice_window(*tiebreakers: str) -> WindowSpec:
    """Return a per-vehicle window ordered by slice.

    Intended for tables with a fixed number of rows per slice, which stay small as `with_slices` creates few slices.
    """
    return Window.partitionBy("VehicleID").orderBy(SLICE, *tiebreakers)


def _build_lag_columns(window: WindowSpec, prefix: str = "") -> dict[str, Column]:
    return {f"prev_{name}": lag(prefix + name).over(window) for name in READING_ORDER}


def _with_previous_in_slice(readings: DataFrame, order: SortOrder) -> DataFrame:
    """Add lag columns within each slice, and flag its first (`_opens`) and last (`_closes`) readings."""
    window = within_slice_window(order)
    window_columns = {
        **_build_lag_columns(window),
        "_closes": lead(SLICE).over(window).isNull(),
    }
    return (
        with_slices(readings, order)
        .withColumns(window_columns)
        .withColumn("_opens", isnull("prev_timestamp"))
    )


def with_previous(readings: DataFrame, order: SortOrder = READING_ORDER) -> DataFrame:
    """Add `prev_timestamp`, `prev_gps_speed` and `prev_rpm` from the vehicle's previous reading, regardless of age."""
    lagged_df = _with_previous_in_slice(readings, order)
    first_rows = (
        lagged_df.filter("_opens OR _closes")
        .withColumns(_build_lag_columns(cross_slice_window("_closes")))
        .filter("_opens")
    )
    return (
        lagged_df.filter("NOT _opens")
        .unionByName(first_rows)
        .drop(SLICE, "_opens", "_closes")
    )


def filter_with_previous(readings: DataFrame, condition: Column) -> DataFrame:
    """Return the rows of `with_previous` that match a highly selective condition, using one sort instead of two."""
    is_boundary = col("_opens") | col("_closes")
    # Boundary rows share a partition to look up their predecessors; other rows stay partitioned by slice.
    boundary_window = Window.partitionBy(
        "VehicleID", when(~is_boundary, col(SLICE))
    ).orderBy(SLICE, "_closes")
    return (
        _with_previous_in_slice(readings, READING_ORDER)
        .filter(is_boundary | condition)
        .withColumns(
            {
                name: coalesce(name, lag_value)
                for name, lag_value in _build_lag_columns(boundary_window).items()
            }
        )
        .filter(condition)
        .drop(SLICE, "_opens", "_closes")
    )


def aggregate_slices(
    sliced_df: DataFrame,
    sum_exprs: Mapping[str, Column],
    max_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute per-slice sums and maxima of expressions over a reading and its `prev_` columns.

    Equivalent to aggregating `with_previous`, but sorts the readings only once. The first reading of each
    slice is added to the aggregate after its predecessor is resolved. The result includes that reading's values
    and `prev_` columns, plus the slice's last reading in the `last_` columns.
    """
    max_exprs = max_exprs or {}
    window = within_slice_window()
    rank = col("_rank")
    has_previous = rank > 1
    slice_aggregates = (
        sliced_df.withColumns(
            {**_build_lag_columns(window), "_rank": row_number().over(window)}
        )
        .groupBy("VehicleID", SLICE)
        .agg(
            *[
                min_by(name, rank).alias(name)
                for name in sliced_df.columns
                if name not in ("VehicleID", SLICE)
            ],
            *[max_by(name, rank).alias(f"last_{name}") for name in READING_ORDER],
            *[
                F.sum(when(has_previous, expr)).alias(name)
                for name, expr in sum_exprs.items()
            ],
            *[
                F.max(when(has_previous, expr)).alias(name)
                for name, expr in max_exprs.items()
            ],
        )
    )
    return slice_aggregates.withColumns(
        _build_lag_columns(cross_slice_window(), "last_")
    ).withColumns(
        {name: zeroifnull(name) + zeroifnull(expr) for name, expr in sum_exprs.items()}
        | {name: greatest(name, expr) for name, expr in max_exprs.items()}
    )


def with_running_max(
    df: DataFrame, exprs: Mapping[str, Column], order: SortOrder = READING_ORDER
) -> DataFrame:
    """Add the running maximum of each of `exprs` over the vehicle's preceding rows, ignoring nulls.

    The maxima at the last row of each slice are propagated to later slices. Both sides of the join reuse one
    shuffle as long as they have the same filters and required columns; ordering by all columns ensures the latter.
    """
    sliced_df = with_slices(df, order).filter(
        col("VehicleID").isNotNull() & col(SLICE).isNotNull()
    )
    window = within_slice_window(
        [
            *order,
            *(
                name
                for name in df.columns
                if name not in ("VehicleID", *map(str, order))
            ),
        ]
    )
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_slices = cross_slice_window().rowsBetween(Window.unboundedPreceding, -1)
    running_maxima = {
        name: F.max(expr).over(preceding_rows) for name, expr in exprs.items()
    }
    carry_names = {name: f"_carried_{name}" for name in exprs}
    carry_columns = [
        F.max(greatest(name, exprs[name]))
        .over(preceding_slices)
        .alias(carry_names[name])
        for name in exprs
    ]
    last_rows = sliced_df.withColumns(
        {**running_maxima, "_closes": lead(SLICE).over(window).isNull()}
    ).filter("_closes")
    return (
        sliced_df.withColumns(running_maxima)
        .join(
            last_rows.select("VehicleID", SLICE, *carry_columns),
            ["VehicleID", SLICE],
            "left",
        )
        .withColumns({name: greatest(name, carry_names[name]) for name in exprs})
        .drop(SLICE, *carry_names.values())
    )
