"""Descriptive statistics of speed and rpm."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fleetgauge.functions.numbers import (
    pearson,
    round_down,
    sum_columns,
    has_multiple_values,
)
from fleetgauge.functions.times import utc_date
from fleetgauge.operators.events import aggregate_with_vehicle_count

MEASURES = ("gps_speed", "rpm")

# 2^14 registers give a relative standard error of 0.8%.
_SKETCH_BITS = 14
# Limits the relative rank error of quantiles to 1/5000.
_QUANTILE_ACCURACY = 5000
# A single task merges all partial sketches for a group, so cap the number of input partitions.
_MAX_PARTIAL_SKETCHES = 20_000


def merge_daily_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from `compute_daily_totals` by vehicle and date."""
    return partial_totals.groupBy("VehicleID", "Date").agg(
        (F.sum("Speed_Sum") / F.sum("Records")).alias("Avg_Speed"),
        F.max("Max_Speed").alias("Max_Speed"),
        (F.sum("RPM_Sum") / F.sum("Records")).alias("Avg_RPM"),
        F.max("Max_RPM").alias("Max_RPM"),
        *sum_columns("Records", "Speed_Sum", "RPM_Sum"),
    )


def compute_daily_totals(readings: DataFrame) -> DataFrame:
    """Compute the daily summary, including the sums needed to update its averages incrementally."""
    speed, rpm = col("gps_speed"), col("rpm")
    initial_totals = {
        "Speed_Sum": speed,
        "Max_Speed": speed,
        "RPM_Sum": rpm,
        "Max_RPM": rpm,
        "Records": lit(1),
    }
    return merge_daily_totals(
        readings.withColumns({"Date": utc_date(), **initial_totals})
    )


def daily_summary(readings: DataFrame) -> DataFrame:
    """Compute the average and maximum speed and rpm per vehicle and date, weighting all readings equally."""
    return compute_daily_totals(readings).drop("Speed_Sum", "RPM_Sum")


def build_correlation_array(columns: Sequence[str] = MEASURES) -> Column:
    """Build an aggregate expression that returns the rows of `compute_correlation_matrix` as an array."""
    cells = [
        struct(
            lit(x).alias("var_x"),
            lit(y).alias("var_y"),
            (
                when(has_multiple_values(x), 1.0)
                if x == y
                else pearson(*sorted((x, y)))
            ).alias("corr"),
        )
        for x in columns
        for y in columns
    ]
    return array(*cells)


def compute_correlation_matrix(
    readings: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of columns.

    `corr` is null if either column is constant. Empty input produces no rows.
    """
    matrix = readings.agg(
        count("*").alias("rows"), build_correlation_array(columns).alias("cells")
    )
    return matrix.filter(col("rows") > 0).select(inline("cells"))


def get_grid_cell_columns(
    speed_step: float = 5.0, rpm_step: float = 250.0
) -> dict[str, Column]:
    """Return expressions for the lower bounds of a reading's speed and rpm bins."""
    return {
        "Speed_From": round_down(col("gps_speed"), speed_step),
        "RPM_From": round_down(col("rpm"), rpm_step),
    }


def compute_density_grid(
    readings: DataFrame, speed_step: float = 5.0, rpm_step: float = 250.0
) -> DataFrame:
    """Compute the reading count, vehicle count and share of all readings per non-empty speed/rpm grid cell."""
    bin_columns = get_grid_cell_columns(speed_step, rpm_step)
    cells = aggregate_with_vehicle_count(
        readings.withColumns({**bin_columns, "Records": lit(1)}),
        list(bin_columns),
        "Records",
    )
    share = col("Records") / cells.agg(F.sum("Records")).scalar()
    return cells.select(*bin_columns, "Records", "Vehicles", share.alias("Share"))


def estimate_active_vehicles(readings: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active vehicle counts for each date with readings.

    Only per-date HyperLogLog sketches are shuffled; weekly counts come from unions of those sketches.
    """
    daily_sketches = readings.groupBy(utc_date().alias("Day")).agg(
        count("*").alias("Records"),
        hll_sketch_agg("VehicleID", _SKETCH_BITS).alias("sketch"),
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("Day", "days_later").alias("Date"))
        .agg(
            F.max(when(is_same_day, col("Records"))).alias("Records"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "Vehicles_Day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("Vehicles_Week"),
        )
        .filter(col("Records").isNotNull())
    )


def estimate_quantiles_by_group(
    readings: DataFrame,
    group_column: str,
    percentiles: Sequence[int] = (50, 85, 95, 99),
) -> DataFrame:
    """Compute approximate speed and rpm percentiles per group. Every estimate is an observed value."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles_df = (
        readings.coalesce(_MAX_PARTIAL_SKETCHES)
        .groupBy(group_column)
        .agg(
            count("*").alias("Records"),
            *[
                percentile_approx(name, fractions, _QUANTILE_ACCURACY).alias(name)
                for name in MEASURES
            ],
        )
    )
    percentile_columns = [
        col("values")[i].alias(f"P{percentile}")
        for i, percentile in enumerate(percentiles)
    ]
    unpivoted_df = quantiles_df.unpivot(
        [group_column, "Records"], list(MEASURES), "Measure", "values"
    )
    return unpivoted_df.select(group_column, "Measure", "Records", *percentile_columns)


def sample_uniformly(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample `size` rows uniformly without replacement, or return all rows if there are fewer.

    Sampling hashes entire rows, so it is independent of row order and partitioning; duplicate rows need a
    distinguishing column. Each task filters on a hash threshold first, so only a few candidates are shuffled.
    """
    row_hash = xxhash64(lit(seed), *df.columns)
    # Oversample to an expected 2 * size + 100 rows so that enough pass the threshold.
    threshold = try_divide(lit(2.0 * size + 100), df.agg(count("*")).scalar())
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= threshold).orderBy(row_hash).limit(size)
    )
