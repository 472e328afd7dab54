"""Compare streaming jobs with row-by-row reference implementations, restarting between batches and replaying one batch."""

from collections import defaultdict
from datetime import timedelta
from pathlib import Path
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from fleetgauge import schemas
from fleetgauge.operators.cleaning import valid_readings
from fleetgauge.operators.scoring import safety_summary
from fleetgauge.operators.summaries import daily_summary
from fleetgauge.sources.csv_files import write_csv
from fleetgauge.sources.tables import load_table
from fleetgauge.streaming.ingest import ExportIngestStream
from fleetgauge.streaming.styles import DriftingStylesTable
from fleetgauge.streaming.windows import EventWindowStream, TripStream
from tests.support import assert_same_table, timestamp_at, collect_sorted_rows
from tests.tables import make_arrow_table, make_edge_case_readings

SECONDS_PER_DAY = 86_400
RAW_READINGS = make_edge_case_readings()
BATCHES = [
    [row for row in RAW_READINGS if row[4] < timestamp_at(-12.5 * SECONDS_PER_DAY)],
    [
        row
        for row in RAW_READINGS
        if timestamp_at(-12.5 * SECONDS_PER_DAY)
        <= row[4]
        < timestamp_at(-4 * SECONDS_PER_DAY)
    ],
    [row for row in RAW_READINGS if timestamp_at(-4 * SECONDS_PER_DAY) <= row[4]],
]


@pytest.fixture
def arrivals(table):
    """Return the valid rows of `RAW_READINGS` sorted by arrival time."""
    valid_rows = collect_sorted_rows(
        valid_readings(table(RAW_READINGS, schemas.READINGS), "received_at")
    )
    return sorted(valid_rows, key=lambda row: (row[4], *row[1:4]))


@pytest.fixture
def on_time(arrivals):
    return [
        row for row in arrivals if timedelta(0) <= row[4] - row[1] <= timedelta(hours=1)
    ]


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def delete_checkpoint_commit(job, batch_id):
    """Delete a batch's commit log entry to simulate a crash between writing and committing the batch."""
    for filename in (str(batch_id), f".{batch_id}.crc"):
        Path(job.root, "checkpoint", "commits", filename).unlink()


def catch_up(job, landing_dir, repeat_last=False):
    job.catch_up(job.source(str(landing_dir)))
    if repeat_last:
        delete_checkpoint_commit(
            job,
            max(
                int(path.name)
                for path in Path(job.root).glob("checkpoint/commits/[0-9]*")
            ),
        )
        job.catch_up(job.source(str(landing_dir)))


def run_batches(job, landing_dir, batches=BATCHES):
    for batch_index, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table(rows, schemas.READINGS),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        catch_up(job, landing_dir, repeat_last=batch_index == 1)
    return job.read()


def compute_expected_alerts(arrivals):
    latest_by_vehicle, alerts = {}, []
    for vehicle_id, event_time, speed, _, received_at in arrivals:
        if event_time > received_at or (
            vehicle_id in latest_by_vehicle
            and event_time <= latest_by_vehicle[vehicle_id][0]
        ):
            continue
        prev_time, prev_speed = latest_by_vehicle.get(vehicle_id, (event_time, speed))
        latest_by_vehicle[vehicle_id] = (event_time, speed)
        elapsed_seconds = (
            event_time.replace(microsecond=0) - prev_time.replace(microsecond=0)
        ).total_seconds()
        acceleration = (
            (speed * (1000 / 3600) - prev_speed * (1000 / 3600)) / elapsed_seconds
            if elapsed_seconds
            else 0
        )
        if abs(acceleration) > 2.5:
            alerts.append(
                (
                    vehicle_id,
                    event_time,
                    received_at,
                    speed,
                    acceleration,
                    "harsh_accel" if acceleration > 0 else "harsh_brake",
                )
            )
    return sorted(alerts)


def test_event_windows_match_reference(spark, root, landing, on_time):
    windows = defaultdict(list)
    for _, event_time, speed, rpm, _ in on_time:
        latest_window_start = event_time.replace(
            minute=event_time.minute // 15 * 15, second=0, microsecond=0
        )
        for slide_offset in range(4):
            windows[latest_window_start - timedelta(minutes=15 * slide_offset)].append(
                (1, speed > 80, speed < 5, rpm > 4000, speed)
            )
    expected = []
    for window_start, window_rows in sorted(windows.items()):
        *counts, speeds = zip(*window_rows, strict=True)
        expected.append(
            (
                window_start,
                window_start + timedelta(hours=1),
                *map(sum, counts),
                pytest.approx(fmean(speeds)),
            )
        )
    assert (
        collect_sorted_rows(run_batches(EventWindowStream(spark, root), landing))
        == expected
    )


def test_reading_at_lateness_threshold_merges_two_trips(spark, root, landing):
    def make_reading(event_seconds, received_seconds):
        return (
            "A",
            timestamp_at(event_seconds),
            50,
            900,
            timestamp_at(received_seconds),
        )

    job = TripStream(spark, root)
    assert (
        collect_sorted_rows(
            run_batches(
                job,
                landing,
                [
                    [
                        make_reading(0, 0),
                        make_reading(1200, 1200),
                        make_reading(4200, 4200),
                    ]
                ],
            )
        )
        == []
    )
    closed_trips_df = run_batches(
        job, landing, [[make_reading(600, 4200), make_reading(6000, 6000)]]
    )
    assert collect_sorted_rows(
        closed_trips_df, "Trip_Start", "Trip_End", "Records"
    ) == [(timestamp_at(0), timestamp_at(1200), 3)]


def test_export_ingest(spark, awkward_tables, root, landing):
    export_df = load_table(spark, awkward_tables, "device_export")
    job = ExportIngestStream(spark, root)
    for batch_index in range(2):
        write_csv(
            export_df.filter(f"pmod(hash(deviceID), 2) = {batch_index}"),
            str(landing / str(batch_index)),
        )
        catch_up(job, landing, repeat_last=True)
    assert_same_table(job.read().drop("Date"), valid_readings(export_df))
    assert job.read().count() + job.table.quarantined().count() == export_df.count()
    assert list(Path(root).glob("data/Outcome=valid/Date=2024-03-05"))


def test_small_batches_are_fully_labelled_and_update_centroids_incrementally(
    spark, table, root
):
    kmeans_table = DriftingStylesTable(spark, root)
    baseline_speeds = [15, 45, 75, 105] * 15
    for batch_id, speeds in enumerate(
        [[15, 45, 75], [105, 15, 45], baseline_speeds, baseline_speeds, [0, 1, 2, 3]]
    ):
        kmeans_table.apply(
            table(
                [
                    ("A", timestamp_at(batch_id), speed, 900, timestamp_at(batch_id))
                    for speed in speeds
                ],
                schemas.READINGS,
            ),
            batch_id,
        )
        if batch_id == 0:
            assert collect_sorted_rows(kmeans_table.read(), "gps_speed", "Cluster") == [
                (15, None),
                (45, None),
                (75, None),
            ]
    assert (
        kmeans_table.read().filter("Cluster IS NOT NULL").count()
        == kmeans_table.read().count()
        == 130
    )
    latest_centroids_df = kmeans_table.centre_history().filter("Model_Version = 4")
    assert collect_sorted_rows(
        latest_centroids_df, "Cluster", "Centre_Speed", "Records"
    ) == [(0, pytest.approx(13.5, abs=0.01), 4)]
