"""Tests for the command-line interface."""

import pytest

from fleetgauge import schemas
from fleetgauge.cli import main
from fleetgauge.jobs.backfill import read_safety_daily
from fleetgauge.plans.usage import DAILY_SUMMARY_REPORT_SQL
from tests.support import timestamp_at, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed.csv").write_text(
        "deviceID,timeStamp,gps_speed,rpm\nA,15-03-2024,60,900\nA,16-03-2024,40,900\n"
    )
    return str(tmp_path / "feed.csv")


def test_dashboard_reads_report_output(spark, feed, tmp_path):
    assert (
        main(
            [
                "report",
                feed,
                f"{tmp_path}/reports",
                "--overspeed",
                "50",
                "--store",
                f"{tmp_path}/store",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "dashboard",
                f"{tmp_path}/reports",
                f"{tmp_path}/views",
                "--store",
                f"{tmp_path}/store",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/views/overview")) == [
        (1, 2, 70.0, "70.00")
    ]


def test_dashboard_populates_all_views_with_default_collections(
    spark, sample_tables, tmp_path
):
    store_args = ["--store", f"{tmp_path}/store"]
    assert (
        main(
            [
                "report",
                f"{sample_tables}/readings.parquet",
                f"{tmp_path}/reports",
                "--format=parquet",
                *store_args,
            ]
        )
        == 0
    )
    assert (
        main(["dashboard", f"{tmp_path}/reports", f"{tmp_path}/views", *store_args])
        == 0
    )
    assert [
        spark.read.parquet(str(view)).isEmpty()
        for view in (tmp_path / "views").iterdir()
    ] == [False] * 10


@pytest.mark.parametrize("content", [None, "", "VehicleID,timestamp,gps_speed\n"])
def test_invalid_input_fails_before_writing_output(tmp_path, content):
    if content is not None:
        (tmp_path / "feed.csv").write_text(content)
    assert main(["report", f"{tmp_path}/feed.csv", f"{tmp_path}/reports"]) == 1
    assert not (tmp_path / "reports").exists()


def test_backfill_writes_only_requested_dates(spark, feed, tmp_path):
    assert (
        main(["backfill", feed, f"{tmp_path}/daily", "2024-03-16", "2024-03-20"]) == 0
    )
    assert [
        day.day
        for (day,) in collect_sorted_rows(
            read_safety_daily(spark, f"{tmp_path}/daily"), "Date"
        )
    ] == [16]


def test_lists_and_runs_queries(sample_tables, capsys):
    assert main(["queries"]) == 0
    assert "The ten vehicles that drive least safely." in capsys.readouterr().out
    assert main(["query", "vehicle_list", sample_tables]) == 0
    assert "VH-000000" in capsys.readouterr().out


def test_query_accepts_parameters(spark, sample_tables, tmp_path):
    output_path = f"{tmp_path}/result"
    cutoff_arg = "--silent-before=2030-01-01"
    assert (
        main(
            [
                "query",
                "registry_reconciliation",
                sample_tables,
                cutoff_arg,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).filter("Status = 'active'").isEmpty()
    assert (
        main(
            [
                "query",
                "daily_summary_report",
                sample_tables,
                "--files",
                f"{tmp_path}/files",
            ]
        )
        == 0
    )
    assert (tmp_path / "files" / "daily_summary").is_dir()


def test_merge_and_stream_apply_limits_and_finish_closes_trips(spark, table, tmp_path):
    landing_dir = f"{tmp_path}/landing"
    table(
        [("A", timestamp_at(0), 60, 900, timestamp_at(0))], schemas.READINGS
    ).write.parquet(landing_dir)
    assert (
        main(
            [
                "merge",
                "vehicle-status",
                landing_dir,
                f"{tmp_path}/status",
                "--batch-id=1",
                "--overspeed=50",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "read",
                "vehicle-status",
                f"{tmp_path}/status",
                "--output",
                f"{tmp_path}/export",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/export"), "State") == [
        ("overspeed",)
    ]
    assert (
        main(
            [
                "stream",
                "trips",
                landing_dir,
                f"{tmp_path}/trips",
                "--overspeed=50",
                "--finish",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/trips/data"), "Records", "OverSpeed_Count"
    ) == [(1, 1)]
