"""Tests for incremental tables with late, duplicate, out-of-order and interrupted batches."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from fleetgauge import schemas
from fleetgauge.jobs import backfill
from fleetgauge.operators import skew
from fleetgauge.operators.cleaning import valid_readings
from fleetgauge.operators.events import safety_daily
from fleetgauge.operators.scoring import safety_summary
from fleetgauge.operators.summaries import daily_summary
from fleetgauge.session import configured
from tests.support import timestamp_at, list_data_files, collect_sorted_rows

SECONDS_PER_DAY = 86_400


@pytest.fixture
def batch(table):
    """Return a factory that builds one vehicle's readings from a mapping of offset in seconds to speed."""

    def make_batch(speeds, received_offset=0):
        rows = [
            ("A", timestamp_at(offset), speed, 900, timestamp_at(received_offset))
            for offset, speed in speeds.items()
        ]
        return table(rows, schemas.READINGS)

    return make_batch


@pytest.fixture
def samples(spark, monkeypatch):
    """Record the DataFrames sampled for hot keys, with a 20-row group limit and auto-broadcast joins disabled."""
    sampled_dfs = []
    original_thin_sample = skew.thin_sample

    def thin_sample_spy(df):
        sampled_dfs.append(df)
        return original_thin_sample(df)

    monkeypatch.setattr(skew, "thin_sample", thin_sample_spy)
    with configured(
        spark, {skew.MAX_GROUP_ROWS: "20", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield sampled_dfs


def test_backfill_overwrites_only_partitions_in_date_range(spark, batch, tmp_path):
    path = str(tmp_path)
    backfill.write_safety_daily(
        valid_readings(
            batch(
                {
                    -SECONDS_PER_DAY: 50,
                    5: 50,
                    SECONDS_PER_DAY: 50,
                    2 * SECONDS_PER_DAY: 50,
                }
            )
        ),
        path,
    )
    out_of_range_files = {
        name
        for name in list_data_files(path)
        if "Date=2024-03-14" in name or "Date=2024-03-17" in name
    }
    assert len(out_of_range_files) == 2
    readings_df = valid_readings(
        batch({-9: 10, -1: 70, 0: 10, 2 * SECONDS_PER_DAY: 99, 3 * SECONDS_PER_DAY: 99})
    )
    for _ in range(2):
        backfill.backfill_safety_daily(
            readings_df, path, date(2024, 3, 15), date(2024, 3, 16)
        )
    stored_rows = collect_sorted_rows(
        backfill.read_safety_daily(spark, path),
        "Date",
        "OverSpeed_Count",
        "Harsh_Brake_Count",
        "Records",
    )
    assert [(day.day, *counts) for day, *counts in stored_rows] == [
        (14, 0, 0, 1),
        (15, 0, 1, 1),
        (17, 0, 0, 1),
    ]
    assert out_of_range_files <= list_data_files(path)


@pytest.mark.parametrize(
    "speeds", [{-9 * SECONDS_PER_DAY: 1e9, 0: 10}, {-9 * SECONDS_PER_DAY: 10, 0: 1e9}]
)
def test_backfill_extends_lookback_for_vehicle_with_outlier_speed(
    spark, batch, tmp_path, speeds
):
    backfill.backfill_safety_daily(
        valid_readings(batch(speeds)),
        str(tmp_path),
        date(2024, 3, 15),
        date(2024, 3, 15),
    )
    daily_row = backfill.read_safety_daily(spark, str(tmp_path)).first()
    assert daily_row.Harsh_Accel_Count + daily_row.Harsh_Brake_Count == 1
