"""Event-time aggregations over on-time readings, with state size bounded by a watermark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    session_window,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetgauge import schemas
from fleetgauge.functions.safety import is_on_time, triggers_event
from fleetgauge.functions.times import utc_date
from fleetgauge.operators.cleaning import is_valid, typed_readings, valid_readings
from fleetgauge.rules import (
    DEFAULT_LIMITS,
    INSTANT_EVENTS,
    ON_TIME_SECONDS,
    OVERSPEED,
    TRIP_GAP_SECONDS,
    Limits,
)
from fleetgauge.schemas import DATE, DOUBLE, LONG, TEXT, TIME
from fleetgauge.session import configured
from fleetgauge.sources.incremental import MergeTable
from fleetgauge.sources.tables import read_or_empty, force_full_scan
from fleetgauge.sources.workspace import cached
from fleetgauge.streaming.job import StreamJob

# Spark drops rows exactly at the watermark; the extra second keeps readings right at the lateness limit.
_WATERMARK_DELAY = f"{ON_TIME_SECONDS + 1} seconds"
_MERGE_SESSIONS_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)

_WINDOW_SCHEMA = schemas.columns(
    Window_Start=TIME,
    Window_End=TIME,
    Records=LONG,
    **{event.count: LONG for event in INSTANT_EVENTS},
    Avg_Speed=DOUBLE,
    Date=DATE,
)
_TRIP_SCHEMA = schemas.columns(
    VehicleID=TEXT,
    Trip_Start=TIME,
    Trip_End=TIME,
    Records=LONG,
    Avg_Speed=DOUBLE,
    Max_Speed=DOUBLE,
    OverSpeed_Count=LONG,
)


class EventWindowStream(StreamJob):
    """Counts fleet-wide overspeed, idling and high-rpm events in one-hour windows that slide every 15 minutes.

    A window is written as soon as it has a reading and is updated until the watermark passes it.
    """

    def __init__(self, spark: SparkSession, root: str, limits: Limits = DEFAULT_LIMITS):
        super().__init__(spark, root)
        self.limits = limits
        self._windows = MergeTable(spark, root, _WINDOW_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        windows_df = (
            valid_readings(stream, "received_at")
            .filter(is_on_time())
            .withWatermark("timestamp", _WATERMARK_DELAY)
            .groupBy(window("timestamp", "1 hour", "15 minutes"))
            .agg(
                count("*").alias("Records"),
                *[
                    count_if(triggers_event(event, self.limits)).alias(event.count)
                    for event in INSTANT_EVENTS
                ],
                avg("gps_speed").alias("Avg_Speed"),
            )
            .withColumns(
                {"Window_Start": col("window.start"), "Window_End": col("window.end")}
            )
            .withColumn("Date", utc_date("Window_Start"))
            .select(_WINDOW_SCHEMA.names)
        )
        return windows_df.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        if self._windows.has_applied(batch_id):
            # Spark commits the state of a replayed batch only if all of its rows are consumed.
            force_full_scan(updates_df)
            return
        with cached(updates_df):
            self._windows.upsert(updates_df, batch_id, ["Window_Start"])

    def read(self) -> DataFrame:
        return self._windows.stored().drop("Date")


class TripStream(StreamJob):
    """Sessionizes each vehicle's readings into trips, writing each trip once, when no on-time reading can extend it.

    Even invalid or late messages advance the watermark via `received_at`, so `send_heartbeat` closes the last trips.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap_seconds: int = TRIP_GAP_SECONDS,
        limits: Limits = DEFAULT_LIMITS,
    ):
        super().__init__(spark, root)
        self.gap_seconds = gap_seconds
        self.limits = limits

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_event_time = when(is_valid() & is_on_time(), col("timestamp"))
        trips_df = (
            typed_readings(stream, "received_at")
            .withColumns(
                {
                    "counted_at": valid_event_time,
                    "clock": coalesce(valid_event_time, "received_at"),
                }
            )
            .withWatermark("clock", _WATERMARK_DELAY)
            # Use a null-safe comparison on `clock` so that Spark cannot push the filter below the watermark.
            .filter(col("clock").eqNullSafe(col("counted_at")))
            .groupBy(
                "VehicleID", session_window("clock", f"{self.gap_seconds} seconds")
            )
            .agg(
                F.min("counted_at").alias("Trip_Start"),
                F.max("counted_at").alias("Trip_End"),
                count("*").alias("Records"),
                avg("gps_speed").alias("Avg_Speed"),
                F.max("gps_speed").alias("Max_Speed"),
                count_if(triggers_event(OVERSPEED, self.limits)).alias(OVERSPEED.count),
            )
            .select(_TRIP_SCHEMA.names)
        )
        return trips_df.writeStream.format("parquet").option(
            "path", f"{self.root}/data"
        )

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # Merge sessions within each partition first, so that a hot key shuffles only a few rows.
        with configured(stream.sparkSession, {_MERGE_SESSIONS_BEFORE_SHUFFLE: "true"}):
            return super().start(stream, trigger_interval)

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/data", _TRIP_SCHEMA)
