"""Tests for event flags, counts, safety scores and usage metrics against hand-computed results."""

from datetime import date

import pytest

from fleetgauge import Limits, Weights, schemas
from fleetgauge.models.risk import label_risk
from fleetgauge.operators import events, incidents, runs, scoring, shifts, usage, views
from fleetgauge.operators.cleaning import valid_readings
from fleetgauge.rules import EVENTS
from tests.support import timestamp_at, collect_sorted_rows

# (vehicle ID, seconds from midnight, speed, rpm, expected acceleration, expected events)
EVENT_FLAG_CASES = [
    ("A", -4, 0, 700, None, {"idle"}),
    ("A", -2, 36, 4000, 5.0, {"harsh_accel"}),
    ("A", 0, 80, 3000, 55 / 9, {"harsh_accel"}),
    ("A", 0, 90, 4001, None, {"overspeed", "high_rpm"}),
    ("A", 5, 5, 900, -85 / 18, {"harsh_brake"}),
    ("B", 6, 0, 800, None, {"idle"}),
    ("B", 8, 18, 1500, 2.5, set()),
    ("B", 10, 0, 800, -2.5, {"idle"}),
    ("C", 0.1, 100, 5000, None, {"overspeed", "high_rpm"}),
    ("C", 0.9, 150, 5000, None, {"overspeed", "high_rpm"}),
    ("C", 1, 114, 5000, -10.0, {"overspeed", "high_rpm", "harsh_brake"}),
    ("D", 43_200, 50, 2000, None, set()),
]


@pytest.fixture
def example(table):
    return table(
        [
            (vehicle_id, timestamp_at(second), speed, rpm)
            for vehicle_id, second, speed, rpm, *_ in reversed(EVENT_FLAG_CASES)
        ]
    )


@pytest.fixture
def drive(table):
    """Return a factory that builds one vehicle's readings from a {second: speed} mapping."""
    return lambda speeds: table(
        [("A", timestamp_at(second), speed, 2000) for second, speed in speeds.items()]
    )


def test_computes_acceleration_and_event_flags(example):
    flagged_rows = collect_sorted_rows(events.flag_events(example))
    assert [row[4] for row in flagged_rows] == pytest.approx(
        [row[4] for row in EVENT_FLAG_CASES]
    )
    actual_events = [
        {event.name for event, flag in zip(EVENTS, row[5:], strict=True) if flag}
        for row in flagged_rows
    ]
    assert actual_events == [row[5] for row in EVENT_FLAG_CASES]


def test_computes_event_counts_scores_and_risk_labels(example):
    assert collect_sorted_rows(label_risk(scoring.safety_summary(example))) == [
        ("A", 1, 1, 1, 2, 1, 5, 5, 26.8, 1, "Medium Risk"),
        ("B", 0, 2, 0, 0, 0, 3, 3, 89.33, 2, "Low Risk"),
        ("C", 3, 0, 3, 0, 1, 3, 3, 0.0, 0, "High Risk"),
        ("D", 0, 0, 0, 0, 0, 1, 1, 100.0, 2, "Low Risk"),
    ]


def test_event_spanning_midnight_is_assigned_to_later_date(example):
    daily_df = events.safety_daily(example)
    assert collect_sorted_rows(views.event_trend(daily_df)) == [
        (date(2024, 3, 14), 0, 1, 0),
        (date(2024, 3, 15), 4, 1, 2),
    ]
    overview_df = views.build_fleet_overview(daily_df, scoring.safety_summary(example))
    assert collect_sorted_rows(overview_df) == [(4, 5, pytest.approx(54.0325), "54.03")]


def test_missing_supplied_acceleration_is_not_imputed(table):
    accelerations = [3.0, -3.0, None, float("nan"), 2.5]
    feed_df = table(
        [
            ("A", timestamp_at(i), i % 2 * 70, 900, accel)
            for i, accel in enumerate(accelerations)
        ],
        schemas.ACCEL_READINGS,
    )
    flagged_rows = collect_sorted_rows(
        events.flag_events(valid_readings(feed_df)),
        "timestamp",
        "is_harsh_accel",
        "is_harsh_brake",
    )
    assert [row[1:] for row in flagged_rows] == [(1, 0), (0, 1), (0, 0), (0, 0), (0, 0)]


def test_limits_and_weights_are_configurable(drive):
    summary_df = scoring.safety_summary(
        drive({0: 50, 60: 51}), Limits(overspeed=50), Weights(overspeed=1)
    )
    assert collect_sorted_rows(summary_df, "OverSpeed_Count", "Safety_Score") == [
        (1, 90.0)
    ]


@pytest.mark.parametrize(
    ("counts", "score"),
    [
        ({"OverSpeed_Count": 1, "Total_Records": 10}, 94.0),
        ({"Idle_Count": 1, "Total_Records": 10}, 98.4),
        ({"HighRPM_Count": 1, "Total_Records": 10}, 96.0),
        ({"Harsh_Accel_Count": 1, "Total_Records": 10}, 92.0),
        ({"Harsh_Brake_Count": 1, "Total_Records": 10}, 91.0),
        ({"OverSpeed_Count": 5, "Total_Records": 32}, 90.62),
        ({"OverSpeed_Count": 1, "Total_Records": 0}, 40.0),
        ({"OverSpeed_Count": -1, "Idle_Count": None, "Total_Records": 4}, 100.0),
        ({"Idle_Count": 1}, 84.0),
    ],
)
def test_score_handles_incomplete_counts(table, counts, score):
    counts_df = table(
        [tuple(counts.values())], ", ".join(f"{name} long" for name in counts)
    )
    assert collect_sorted_rows(scoring.with_scores(counts_df), "Safety_Score") == [
        (score,)
    ]


def test_gap_over_ten_minutes_starts_new_trip(drive):
    trips_df = usage.sessionize_trips(drive({-300: 30, 300: 42, 900.000001: 60}))
    assert collect_sorted_rows(trips_df, "Trip_Start", "Trip_End", "Distance_Km") == [
        (timestamp_at(-300), timestamp_at(300), 6.0),
        (timestamp_at(900.000001), timestamp_at(900.000001), 0.0),
    ]


def test_episodes_span_hour_boundaries_but_split_on_gaps(drive):
    episodes_df = runs.event_episodes(
        drive({3500: 90, 3700: 95, 3800: 0, 3900: 85, 4501: 85})
    )
    assert collect_sorted_rows(
        episodes_df, "Event", "Episode", "Episode_Start", "Records", "Max_Speed"
    ) == [
        ("idle", 1, timestamp_at(3800), 1, 0.0),
        ("overspeed", 1, timestamp_at(3500), 2, 95.0),
        ("overspeed", 2, timestamp_at(3900), 1, 85.0),
        ("overspeed", 3, timestamp_at(4501), 1, 85.0),
    ]


def test_frozen_run_is_not_split_by_time_gaps(drive):
    frozen_runs_df = runs.find_frozen_runs(
        drive({-5: 41, **{day * 86_400: 40 for day in range(5)}})
    )
    assert collect_sorted_rows(frozen_runs_df) == [
        ("A", timestamp_at(0), timestamp_at(4 * 86_400), 40.0, 2000.0, 5, 5)
    ]


def test_brake_context_covers_exactly_thirty_seconds_before_and_after(drive):
    speeds = {-20.500001: 99, -20.5: 70, 8: 60, 9.5: 20, 39.5: 10, 39.500001: 1}
    assert [
        row[4:]
        for row in collect_sorted_rows(incidents.harsh_brake_context(drive(speeds)))
    ] == [(2, 70.0, 1, 10.0)]


def test_superseded_shift_does_not_resume(table, drive):
    shift_rows = [
        (1, 10, "A", timestamp_at(0), None),
        (2, 20, "A", timestamp_at(7200), timestamp_at(9000)),
        (3, 30, "A", timestamp_at(7200), timestamp_at(7300)),
    ]
    readings_df = drive(dict.fromkeys([-1, 0, 7199, 7200, 7300, 7301], 30))
    attributed_df = shifts.with_drivers(
        readings_df, table(shift_rows * 2, schemas.DRIVER_SHIFTS)
    )
    assert [
        driver_id
        for _, driver_id in collect_sorted_rows(attributed_df, "timestamp", "driver_id")
    ] == [None, 10, 10, 30, 30, None]
