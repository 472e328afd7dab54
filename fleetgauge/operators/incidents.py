"""Speed statistics before and after each harsh braking event detected from GPS speed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from fleetgauge.functions.safety import triggers_event, acceleration_since_previous
from fleetgauge.functions.times import MICROS_PER_SECOND, period_number
from fleetgauge.operators.skew import skew_aware_join
from fleetgauge.operators.timeline import filter_with_previous
from fleetgauge.rules import DEFAULT_LIMITS, HARSH_BRAKE, Limits
from fleetgauge.sources.workspace import checkpoint_to_parquet

_BRAKE_EVENT_COLUMNS = ("VehicleID", "timestamp", "gps_speed", "acceleration")
_BLOCK_KEYS = ["VehicleID", "block"]
_AGGREGATES = {"readings": F.sum, "fastest": F.max, "slowest": F.min}


def _build_range_probes(brake_events: DataFrame, window_seconds: int) -> DataFrame:
    """Build four range probes per event. Each covers a block from `at` if `onward` is true, else up to `at`."""
    block = period_number("timestamp", window_seconds)
    event_micros = unix_micros("timestamp")
    window_micros = window_seconds * MICROS_PER_SECOND

    def build_probe(
        before: bool, block_offset: int, offset_micros: int, onward: bool
    ) -> Column:
        return struct(
            lit(before).alias("before"),
            (block + block_offset).alias("block"),
            (event_micros + offset_micros).alias("at"),
            lit(onward).alias("onward"),
        )

    probes = array(
        build_probe(
            before=True, block_offset=-1, offset_micros=-window_micros, onward=True
        ),
        build_probe(before=True, block_offset=0, offset_micros=-1, onward=False),
        build_probe(before=False, block_offset=0, offset_micros=1, onward=True),
        build_probe(
            before=False, block_offset=1, offset_micros=window_micros, onward=False
        ),
    )
    return brake_events.select("*", inline(probes))


def harsh_brake_context(
    readings: DataFrame, window_seconds: int = 30, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the maximum speed before and minimum speed after each harsh braking event, with reading counts.

    Time is bucketed into blocks of `window_seconds`, so each window covers the end of one block and the start
    of the next. Running aggregates within each block give both parts. This avoids a range join between
    events and readings, which would cause a row explosion on dense timelines.
    """
    harsh_readings = filter_with_previous(
        readings, triggers_event(HARSH_BRAKE, limits, acceleration_since_previous())
    )
    brake_events = checkpoint_to_parquet(
        harsh_readings.withColumn("acceleration", acceleration_since_previous()).select(
            *_BRAKE_EVENT_COLUMNS
        )
    )
    probes = _build_range_probes(brake_events, window_seconds)
    bucketed = readings.select(
        "VehicleID",
        period_number("timestamp", window_seconds).alias("block"),
        unix_micros("timestamp").alias("at"),
        "gps_speed",
    )
    timestamp_stats = (
        skew_aware_join(
            bucketed, probes.select(_BLOCK_KEYS).distinct(), _BLOCK_KEYS, "left_semi"
        )
        .groupBy(*_BLOCK_KEYS, "at")
        .agg(
            count("*").alias("readings"),
            F.max("gps_speed").alias("fastest"),
            F.min("gps_speed").alias("slowest"),
        )
    )
    prefix_window, suffix_window = (
        Window.partitionBy(_BLOCK_KEYS).orderBy(order)
        for order in (asc("at"), desc("at"))
    )
    running_aggregates = {
        name: when(col("onward"), agg_func(name).over(suffix_window)).otherwise(
            agg_func(name).over(prefix_window)
        )
        for name, agg_func in _AGGREGATES.items()
    }
    is_before = col("before")
    is_after = ~col("before")
    return (
        probes.unionByName(timestamp_stats, allowMissingColumns=True)
        .withColumns(running_aggregates)
        .filter(is_before.isNotNull())
        .groupBy(*_BRAKE_EVENT_COLUMNS)
        .agg(
            zeroifnull(F.sum(when(is_before, col("readings")))).alias(
                "Readings_Before"
            ),
            F.max(when(is_before, col("fastest"))).alias("Max_Speed_Before"),
            zeroifnull(F.sum(when(is_after, col("readings")))).alias("Readings_After"),
            F.min(when(is_after, col("slowest"))).alias("Min_Speed_After"),
        )
    )
