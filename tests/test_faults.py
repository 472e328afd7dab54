"""Tests for the fault models, evaluated on held-out outcomes."""

import json
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from fleetgauge import schemas
from fleetgauge.models import faults
from fleetgauge.models.backtest import backtest_labels
from fleetgauge.plans import maintenance
from fleetgauge.sources.tables import load_table
from tests.support import (
    assert_same_table,
    timestamp_at,
    collect_sorted_rows,
    run_sql,
    get_sample_dir,
    to_pandas,
)
from tests.tables import write_tables

SECONDS_PER_DAY = 86_400
CUTOFF = date(2024, 3, 15)


def roc_auc(scores, labels):
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


def test_predictions_outperform_high_rpm_baseline(spark, tmp_path):
    predictions = to_pandas(
        maintenance.engine_fault_prediction(
            spark, get_sample_dir("sf0.1"), output=str(tmp_path)
        )
    )
    metrics = json.loads((tmp_path / "quality.json").read_text())
    auc = roc_auc(predictions.Fault_Probability, predictions.Had_Fault)
    assert metrics["roc_auc"] == pytest.approx(auc, abs=1e-9)
    assert auc > max(0.65, metrics["high_rpm_roc_auc"])
    assert predictions.Fault_Probability.mean() == pytest.approx(
        predictions.Had_Fault.mean(), abs=0.04
    )


def test_days_to_next_fault_ranks_vehicles_and_predicts_fault_count(spark):
    estimates = to_pandas(
        maintenance.days_to_next_fault(spark, get_sample_dir("sf0.1"))
    )
    had_fault = estimates.Fault_Day.notna()
    assert roc_auc(-estimates.Median_Days, had_fault) > 0.65
    expected_faults = (1 - np.exp(-faults.HORIZON_DAYS * estimates.Daily_Hazard)).sum()
    assert expected_faults == pytest.approx(had_fault.sum(), rel=0.2)
    assert (estimates.Book_Within_Days < estimates.Median_Days).all()


def test_estimates_are_valid_for_edge_case_tables(spark, awkward_tables):
    assert (
        to_pandas(maintenance.engine_fault_prediction(spark, awkward_tables))
        .Fault_Probability.between(0, 1)
        .all()
    )
    estimates = to_pandas(
        maintenance.days_to_next_fault(spark, awkward_tables)
    ).set_index("VehicleID")
    assert np.isfinite(estimates.Median_Days).all()
    assert estimates.Records["parked"] == 0


def test_examples_and_outcomes_match_sql(spark, awkward_tables):
    outcomes_df = maintenance.engine_fault_prediction(spark, awkward_tables).drop(
        "Fault_Probability"
    )
    assert_same_table(
        outcomes_df, run_sql(maintenance.ENGINE_FAULT_OUTCOMES_SQL, awkward_tables)
    )


def test_features_do_not_leak_post_cutoff_data(table):
    included_readings = [
        (
            "A",
            timestamp_at(-14 * SECONDS_PER_DAY),
            50,
            4500,
            timestamp_at(-SECONDS_PER_DAY),
        ),
        ("A", timestamp_at(-5), 50, 900, timestamp_at(-0.000001)),
    ]
    excluded_readings = [
        (
            "A",
            timestamp_at(-14 * SECONDS_PER_DAY - 1),
            99,
            900,
            timestamp_at(-SECONDS_PER_DAY),
        ),
        ("A", timestamp_at(-4), 0, 900, timestamp_at(0)),
        ("B", timestamp_at(0), 1, 1, timestamp_at(-1)),
    ]
    prior_visits = [
        (n, "A", CUTOFF - timedelta(1), "engine_fault", None) for n in (1, 2)
    ]

    def make_examples(readings, fault_days):
        visits = prior_visits + [
            (3, "A", CUTOFF + timedelta(day), "engine_fault", None)
            for day in fault_days
        ]
        inputs = (
            table(readings, schemas.READINGS),
            table([], schemas.VEHICLES),
            table(visits, schemas.WORKSHOP_VISITS),
        )
        return faults.build_examples(*inputs, [CUTOFF], ["engine_fault"])

    no_fault_df = make_examples(included_readings, [14])
    fault_df = make_examples(included_readings + excluded_readings, [0, 13])
    assert collect_sorted_rows(
        no_fault_df, "Records", "Engine_Faults", "Had_Fault"
    ) == [(2, 1, False)]
    assert collect_sorted_rows(fault_df, "Had_Fault", "Fault_Day") == [(True, 0)]
    assert_same_table(
        no_fault_df.select(*faults.FEATURES), fault_df.select(*faults.FEATURES)
    )


def test_multiple_cutoffs_use_single_scan_and_match_separate_runs(spark, tmp_path):
    offsets_and_delays = [
        (-20 * SECONDS_PER_DAY, 0),
        (-14 * SECONDS_PER_DAY - 1, 0),
        (-14 * SECONDS_PER_DAY, 0),
        (-9 * SECONDS_PER_DAY, 5 * SECONDS_PER_DAY),
        (-9 * SECONDS_PER_DAY + 1, 0),
        (-SECONDS_PER_DAY, 0),
    ]
    readings = [
        ("A", timestamp_at(offset), 90.0 * (n % 2), 900.0, timestamp_at(offset + delay))
        for n, (offset, delay) in enumerate(offsets_and_delays)
    ]
    visits = [(1, "A", CUTOFF - timedelta(3), "engine_fault", None)]
    data_dir = write_tables(tmp_path, readings=readings, workshop_visits=visits)
    inputs = [
        load_table(spark, data_dir, name)
        for name in ("readings", "vehicles", "workshop_visits")
    ]
    cutoffs = [CUTOFF - timedelta(7), CUTOFF]
    combined_df = faults.build_examples(*inputs, cutoffs, ["engine_fault"])
    assert (
        combined_df._jdf.queryExecution().optimizedPlan().collectLeaves().size()
        == len(inputs)
    )
    assert collect_sorted_rows(combined_df, "Cutoff", "Records", "Fault_Day") == [
        (cutoffs[0], 4, 4),
        (cutoffs[1], 4, None),
    ]
    earlier_df, later_df = (
        faults.build_examples(*inputs, [cutoff], ["engine_fault"]) for cutoff in cutoffs
    )
    assert_same_table(combined_df, earlier_df.union(later_df))


def test_past_fault_weight_decays_with_age(table):
    visits = [
        (age, str(age), CUTOFF - timedelta(age), "engine_fault", None)
        for age in (1, 91)
    ]
    vehicles = [(vehicle_id, None, None, None) for vehicle_id in ("1", "91", "sound")]
    inputs = (
        table([], schemas.READINGS),
        table(vehicles, schemas.VEHICLES),
        table(visits, schemas.WORKSHOP_VISITS),
    )
    examples_df = faults.build_examples(*inputs, [CUTOFF], ["engine_fault"])
    assert collect_sorted_rows(examples_df, "VehicleID", "Engine_Faults") == [
        ("1", 1.0),
        ("91", 0.25),
        ("sound", 0.0),
    ]


@pytest.mark.parametrize(
    ("faulty", "probability"), [("", 0.0), ("AB", 1.0), ("A", 0.5)]
)
def test_identical_features_predict_training_base_rate(
    spark, tmp_path, faulty, probability
):
    readings = [
        (
            vehicle_id,
            timestamp_at(day * SECONDS_PER_DAY),
            50.0,
            900.0,
            timestamp_at(day * SECONDS_PER_DAY),
        )
        for vehicle_id in "AB"
        for day in (-15, 0)
    ]
    visits = [
        (n, vehicle_id, date(2024, 3, 5), "engine_fault", None)
        for n, vehicle_id in enumerate(faulty)
    ]
    data_dir = write_tables(tmp_path, readings=readings, workshop_visits=visits)
    predictions_df = maintenance.engine_fault_prediction(spark, data_dir)
    assert collect_sorted_rows(predictions_df) == [
        (vehicle_id, 1, pytest.approx(probability, abs=1e-3), False)
        for vehicle_id in "AB"
    ]


def test_backtest_matches_pandas_reference(table):
    rng = np.random.default_rng(1)
    fleet = pd.DataFrame(
        {"score": rng.integers(0, 9, 200) * 10.0, "hit": rng.random(200) < 0.3}
    )
    fleet["label"] = np.where(fleet.score < 40, "High Risk", "Low Risk")
    visits = [
        (0, str(n), CUTOFF + timedelta(n % 2 * 13), "tyres", None)
        for n in fleet.index[fleet.hit]
    ] * 2
    visits += [
        (0, str(n), day, "bodywork", None)
        for n in range(9)
        for day in (None, CUTOFF + timedelta(14))
    ]
    rows = [(str(n), row.score, row.label) for n, row in fleet.iterrows()]
    labelled_df = table(
        rows, "VehicleID string, Safety_Score double, Risk_Label string"
    )
    end_date = CUTOFF + timedelta(13)
    reasons = ["tyres", "bodywork"]
    backtest_df = backtest_labels(
        labelled_df, table(visits, schemas.WORKSHOP_VISITS), CUTOFF, end_date, reasons
    )
    expected = []
    for label, group in fleet.groupby("label"):
        score_stats = (group.score.min(), group.score.max(), len(group))
        metrics = (
            group.hit.mean(),
            group.hit.mean() / fleet.hit.mean(),
            roc_auc(-fleet.score, fleet.hit),
        )
        expected.append((label, "bodywork", *score_stats, 0, 0.0, None, None))
        expected.append(
            (
                label,
                "tyres",
                *score_stats,
                group.hit.sum(),
                *map(pytest.approx, metrics),
            )
        )
    assert collect_sorted_rows(backtest_df) == expected
