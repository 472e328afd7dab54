"""Write, backfill and read the date-partitioned table of daily event counts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import schemas
from fleetgauge.operators.events import safety_daily
from fleetgauge.operators.late import compute_safety_daily_between
from fleetgauge.rules import DEFAULT_LIMITS, Limits
from fleetgauge.sources import files
from fleetgauge.sources.incremental import partitions_of
from fleetgauge.sources.tables import read_or_empty, write_partitioned
from fleetgauge.sources.workspace import checkpoint


def table_path(folder: str) -> str:
    return f"{folder}/safety_by_date"


def write_safety_daily(
    readings: DataFrame, folder: str, limits: Limits = DEFAULT_LIMITS
) -> None:
    """Overwrite the whole table."""
    write_partitioned(safety_daily(readings, limits), table_path(folder), "Date")


def backfill_safety_daily(
    readings: DataFrame,
    folder: str,
    start_date: date,
    end_date: date,
    limits: Limits = DEFAULT_LIMITS,
) -> None:
    """Overwrite the partitions from `start_date` to `end_date` inclusive, leaving all others untouched.

    `readings` should include data before the range, since each vehicle's first reading is compared to its previous one.
    """
    if end_date < start_date:
        raise ValueError(
            f"The range ends on {end_date}, before it starts on {start_date}"
        )
    path = table_path(folder)
    daily_counts = checkpoint(
        compute_safety_daily_between(readings, start_date, end_date, limits)
    )
    write_partitioned(daily_counts, path, "Date", keep_others=True)
    backfill_dates = {
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    }
    empty_partitions = {
        f"Date={day}"
        for day in backfill_dates.difference(partitions_of(daily_counts, "Date"))
    }
    for partition in empty_partitions.intersection(
        files.list_names(readings.sparkSession, path)
    ):
        daily_counts.limit(0).drop("Date").write.mode("overwrite").parquet(
            f"{path}/{partition}"
        )


def read_safety_daily(spark: SparkSession, folder: str) -> DataFrame:
    return read_or_empty(spark, table_path(folder), schemas.SAFETY_DAILY)
