"""Tests for reading, cleaning and storing feeds. The dirty rows are synthetic test data."""

import math
from datetime import date, datetime

import pytest

from fleetgauge import schemas
from fleetgauge.jobs import ingest
from fleetgauge.operators.cleaning import (
    MissingColumnsError,
    union_feeds,
    ingest_counts,
    valid_readings,
)
from fleetgauge.sources.csv_files import read_csv, read_text_tables, write_csv
from fleetgauge.sources.tables import load_table
from tests.support import assert_same_table, timestamp_at, collect_sorted_rows
from tests.tables import VEHICLE_IDS


@pytest.fixture
def csv_feed(spark, tmp_path):
    def make_feed(text, multiline=False):
        (tmp_path / "feed.csv").write_text(text)
        return union_feeds(
            read_text_tables(spark, str(tmp_path / "feed.csv"), multiline)
        )

    return make_feed


@pytest.mark.parametrize(
    "text",
    [
        "deviceID,timeStamp,gps_speed,rpm\n007,15-03-2024,0,-1",
        "\ufeffrpm,extra,gps_speed,timestamp,VehicleID\r\n-1,x,0,15-03-2024,007\r\n",
        "deviceID,VehicleID,timestamp,timeStamp,gps_speed,rpm\nX,007,01-01-2020,15-03-2024,0,-1",
        ',"VehicleID",timestamp,gps_speed,rpm,rpm,a.b\n0,007,15-03-2024,0,-1,5,x',
        "VehicleID,timestamp,gps_speed,rpm\n007,15-03-2024,0,-1\nA,15-03-2024,fast,1\nA,15-03-2024,1\n\nA,soon,1,1",
    ],
    ids=["aliases", "other order", "both aliases", "odd names", "bad rows"],
)
@pytest.mark.parametrize("multiline", [False, True])
def test_csv_columns_are_resolved_by_header_name(csv_feed, text, multiline):
    assert collect_sorted_rows(valid_readings(csv_feed(text, multiline))) == [
        ("007", timestamp_at(0), 0.0, -1.0)
    ]


def test_required_column_names_must_match_exactly(csv_feed):
    with pytest.raises(MissingColumnsError, match=r"\['VehicleID', 'rpm'\]"):
        valid_readings(csv_feed("vehicleid,timestamp,gps_speed\n"))


def test_missing_timestamp_column_warns_and_returns_no_rows(csv_feed, caplog):
    assert (
        collect_sorted_rows(valid_readings(csv_feed("VehicleID,gps_speed,rpm\nA,1,2")))
        == []
    )
    assert "no timeStamp or timestamp column" in caplog.text


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    contents = [
        "VehicleID,timestamp,gps_speed,rpm\nA,15-03-2024,50,2000",
        "\nrpm,gps_speed,timeStamp,deviceID,acceleration\n2000,50,15-03-2024,A,9",
        "VehicleID,timeStamp,timestamp,gps_speed,rpm\nA,15-03-2024,x,50,2000",
        "VehicleID,timestamp,timeStamp,rpm,gps_speed\nA,x,15-03-2024,2000,50",
        "",
    ]
    for index, content in enumerate(contents):
        (tmp_path / f"100% [{index}].csv").write_text(content)
    feed_df = union_feeds(read_text_tables(spark, str(tmp_path)))
    assert (
        collect_sorted_rows(valid_readings(feed_df))
        == [("A", timestamp_at(0), 50.0, 2000.0)] * 4
    )


def test_acceleration_parses_only_decimal_numbers_and_infinity(csv_feed):
    raw_values = ["5d", "0x1p3", "NaN", " -2.5e0 ", "Infinity", "-Infinity"]
    lines = [
        f"A,15-03-2024,{speed},900,{value}" for speed, value in enumerate(raw_values)
    ]
    readings_df = valid_readings(
        csv_feed("\n".join(["VehicleID,timestamp,gps_speed,rpm,acceleration", *lines]))
    )
    assert [row[-1] for row in collect_sorted_rows(readings_df)] == [
        None,
        None,
        None,
        -2.5,
        math.inf,
        -math.inf,
    ]


@pytest.mark.parametrize(
    ("kind", "time"),
    [("timestamp_ntz", datetime(2024, 3, 15)), ("date", date(2024, 3, 15))],
)
def test_typed_feeds_are_widened_and_read_as_utc(table, kind, time):
    feed_df = table(
        [(7, time, 40, 1500.5)],
        f"deviceID long, timestamp {kind}, gps_speed int, rpm float",
    )
    assert collect_sorted_rows(valid_readings(feed_df)) == [
        ("7", timestamp_at(0), 40.0, 1500.5)
    ]


def test_invalid_row_is_counted_under_first_rejection_reason(table):
    feed_df = table(
        [
            (None, None, None, None),
            ("", timestamp_at(0), 1.0, 1.0),
            ("A", None, math.nan, None),
            ("A", timestamp_at(0), -math.inf, 1.0),
            ("A", None, -1.0, math.inf),
            ("A", None, -1.0, 1.0),
            ("A", timestamp_at(0), -0.1, 1.0),
            (" ", timestamp_at(0), 0.0, -1.0),
        ]
    )
    assert collect_sorted_rows(
        ingest_counts({"dirty": feed_df, "empty": table([])})
    ) == [
        ("dirty", 8, 2, 2, 1, 1, 1, 1),
        ("empty", 0, 0, 0, 0, 0, 0, 0),
    ]


def test_csv_round_trip_preserves_all_values(spark, table, tmp_path):
    vehicle_ids = [
        *VEHICLE_IDS,
        None,
        "",
        '""',
        "null",
        "cr\rlf\r\n",
        "\ttab",
        "VehicleID",
        "\ufeffA",
        "nul\0",
        "x" * 30_000,
    ]
    vehicle_ids.append("\uffff\ufffe")
    speeds = [0.1 + 0.2, 1e-320, 1e308, math.nan, math.inf, -math.inf, None]
    readings_df = table(
        [
            (vehicle_id, timestamp_at(-1e10 + 0.000002), speed, -1.0)
            for vehicle_id in vehicle_ids
            for speed in speeds
        ]
    )
    write_csv(readings_df, str(tmp_path))
    assert_same_table(read_csv(spark, str(tmp_path), schemas.READING), readings_df)


def test_write_clean_readings_partitions_by_date_and_is_idempotent(
    spark, table, tmp_path
):
    path = str(tmp_path)
    ingest.write_clean_readings(
        table([("stale", timestamp_at(-90_000), 1.0, 1.0)]), path
    )
    feed_df = table(
        [
            ("A", timestamp_at(-0.5), 1.0, 1.0),
            ("A", timestamp_at(0), 1.0, 1.0),
            ("A", None, 1.0, 1.0),
        ]
    )
    result = ingest.write_clean_readings(feed_df, path)
    assert (result.loaded_rows, result.cleaned_rows) == (3, 2)
    assert {partition.name for partition in tmp_path.glob("clean_readings/Date=*")} == {
        "Date=2024-03-14",
        "Date=2024-03-15",
    }
    assert_same_table(
        ingest.write_clean_readings(result.table, str(tmp_path / "again")).table,
        result.table,
    )


def test_rejected_export_rows_are_quarantined_unchanged(
    spark, awkward_tables, tmp_path
):
    export_df = load_table(spark, awkward_tables, "device_export")
    result = ingest.ingest_export(export_df, str(tmp_path))
    rejected_df = result.quarantined().drop("Reason")
    assert result.valid().count() + rejected_df.count() == export_df.count()
    assert rejected_df.exceptAll(export_df).isEmpty()
    assert valid_readings(rejected_df).isEmpty()
    assert result.quarantined().select("Reason").distinct().count() == 5


def test_malformed_counter_messages_are_quarantined(table, tmp_path):
    result = ingest.ingest_counters(
        table([(1, "{}"), (2, "[]"), (3, None)], schemas.COUNTER_DOCS), str(tmp_path)
    )
    assert collect_sorted_rows(result.valid(), "message_id") == [(1,)]
    assert collect_sorted_rows(result.quarantined()) == [
        (2, "[]", "Not_An_Object"),
        (3, None, "Not_An_Object"),
    ]


def test_nested_id_does_not_affect_counts_and_trailing_json_is_rejected(
    table, tmp_path
):
    payloads = [
        '{"VehicleID":{"x":{"a":1,"a":2},"Idle_Count":7,"VehicleID":"inner"},"Total_Records":3}',
        '{"VehicleID":"A","Idle_Count":1}],[{"x":2}',
    ]
    result = ingest.ingest_counters(
        table(list(enumerate(payloads)), schemas.COUNTER_DOCS), str(tmp_path)
    )
    assert collect_sorted_rows(
        result.valid(), "message_id", "VehicleID", "Idle_Count", "Total_Records"
    ) == [(0, None, None, 3)]


def test_upload_ingest_reports_file_statuses_and_row_counts(
    spark, awkward_tables, tmp_path
):
    result = ingest.ingest_uploads(
        load_table(spark, awkward_tables, "csv_uploads"), str(tmp_path)
    )
    assert (result.loaded_rows, result.cleaned_rows) == (7, 4)
    unaccepted_df = spark.read.parquet(str(tmp_path / "upload_status")).filter(
        "Status <> 'accepted'"
    )
    statuses = dict(collect_sorted_rows(unaccepted_df, "upload_id", "Status"))
    assert statuses == {
        0: "empty",
        1: "empty",
        2: "rejected",
        4: "rejected",
        5: "no_time",
    }
