"""Tests for risk labels and driving style clusters against brute-force reference implementations."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.models import risk, styles
from fleetgauge.models.breaks import natural_breaks
from fleetgauge.models.kmeans import ClusterModel, ConvergenceError, fit_kmeans
from fleetgauge.models.scaling import fit_scaling
from fleetgauge.plans import clustering, dashboard, fleets
from fleetgauge.plans.safety import SAFETY_SUMMARY_REPORT_SQL
from fleetgauge.rules import EVENTS
from fleetgauge.schemas import READING
from tests import brute_force
from tests.support import (
    timestamp_at,
    collect_sorted_rows,
    run_sql,
    to_pandas,
    load_expected_readings,
)

FEATURES = ["gps_speed", "rpm"]
CENTRE_COLUMNS = ["Centre_Speed", "Centre_RPM"]


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def points(table):
    return lambda pairs: table(
        [("A", timestamp_at(n), speed, rpm) for n, (speed, rpm) in enumerate(pairs)]
    )


def assert_optimal_risk_clusters(vehicles):
    scores = vehicles.Safety_Score.to_numpy()
    clusters = vehicles.Risk_Cluster.to_numpy()
    k = min(3, len(set(scores)))
    assert set(clusters) == set(range(k))
    assert vehicles.sort_values("Safety_Score").Risk_Cluster.is_monotonic_increasing
    assert brute_force.cost(scores, clusters) == pytest.approx(
        brute_force.optimal_1d_kmeans_cost(scores, k)
    )
    expected_labels = (
        [risk.RISK_LABELS[cluster] for cluster in clusters]
        if len(vehicles) > 1
        else ["Unknown"]
    )
    assert list(vehicles.Risk_Label) == expected_labels


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 10_000), st.integers(1, 40), min_size=1, max_size=12)
)
def test_natural_breaks_are_optimal(histogram):
    values, counts = np.array(sorted(histogram.items())).T
    scores = np.repeat(values / 100, counts)
    labels = np.searchsorted(natural_breaks(values / 100, counts), scores, side="right")
    optimal_cost = brute_force.optimal_1d_kmeans_cost(scores, min(3, len(values)))
    assert brute_force.cost(scores, labels) == pytest.approx(optimal_cost, abs=1e-6)


def test_risk_labels_for_small_fleets(table):
    expected = {
        (70,): ["Unknown"],
        (40, 90): ["High", "Medium"],
        (95, 95, 95): ["High"] * 3,
        (10, 12, 50, 52, 90, 92): ["High", "High", "Medium", "Medium", "Low", "Low"],
        (0, 0, 96, 96, 100, 100): ["High", "High", "Medium", "Medium", "Low", "Low"],
    }
    rows = [
        (n, score) for n, fleet_scores in enumerate(expected) for score in fleet_scores
    ]
    scores_df = table(rows, "fleet int, Safety_Score double")
    grouped_rows = collect_sorted_rows(risk.label_risk_within(scores_df, "fleet"))
    assert [row[-1].split()[0] for row in grouped_rows] == [
        label for labels in expected.values() for label in labels
    ]
    rows_by_fleet = [
        collect_sorted_rows(risk.label_risk(scores_df.where(scores_df.fleet == n)))
        for n in range(len(expected))
    ]
    assert [row for fleet_rows in rows_by_fleet for row in fleet_rows] == grouped_rows


def test_risk_buckets_are_optimal_and_match_distribution(spark, data_dir):
    vehicles = to_pandas(clustering.risk_buckets(spark, data_dir))
    safety_summary = run_sql(
        f"{SAFETY_SUMMARY_REPORT_SQL} ORDER BY VehicleID", data_dir
    ).to_pandas()
    assert vehicles[["VehicleID", "Safety_Score"]].equals(
        safety_summary[["VehicleID", "Safety_Score"]]
    )
    assert_optimal_risk_clusters(vehicles)
    expected = []
    for label, scores in vehicles.groupby("Risk_Label").Safety_Score:
        percent = pytest.approx(100 * len(scores) / len(vehicles), abs=0.051)
        expected.append(
            (
                label,
                len(scores),
                percent,
                scores.min(),
                pytest.approx(scores.mean()),
                scores.max(),
            )
        )
    assert collect_sorted_rows(dashboard.risk_distribution(spark, data_dir)) == expected


def test_risk_buckets_are_optimal_per_fleet(spark, data_dir):
    vehicles = to_pandas(fleets.risk_buckets_per_fleet(spark, data_dir))
    fleet_vehicles_sql = f"FROM ({SAFETY_SUMMARY_REPORT_SQL}) JOIN vehicles USING (VehicleID) WHERE fleet_id IS NOT NULL"
    assert len(vehicles) == run_sql(fleet_vehicles_sql, data_dir).num_rows
    for _, fleet in vehicles.groupby("fleet_id"):
        assert_optimal_risk_clusters(fleet)


@pytest.mark.parametrize(
    ("pairs", "clusters"),
    [
        (
            [
                (5 + 35 * n + d, 800 + 1200 * n + 20 * d)
                for n in range(4)
                for d in (-1, 0, 1)
            ],
            np.repeat(range(4), 3),
        ),
        ([(1, 1), (2, 2), (3, 3)], []),
        ([(0.1, 0.1)] * 7, [0] * 7),
        ([(9, 900), (1, 900), (9, 900), (1, 900)], [1, 0, 1, 0]),
        (
            [(0.1, 4000)] * 3 + [(0.1, 100)] * 7 + [(0.1, 2000), (50, 900)],
            [2] * 3 + [0] * 7 + [1, 3],
        ),
        (
            [(1, 900), (1.001, 900), (1.0011, 900), (1.003, 900), (1e6, 900)],
            [0, 1, 1, 2, 3],
        ),
        ([(1, 900), (1 + 1e-13, 900), (1 + 2e-13, 900), (9, 900)], [0, 1, 2, 3]),
    ],
    ids=[
        "four blobs",
        "too few",
        "one point",
        "two points",
        "equal speeds",
        "one grid cell",
        "last digits",
    ],
)
def test_driving_clusters_for_small_inputs(points, pairs, clusters):
    assert [
        row[-1] for row in collect_sorted_rows(styles.driving_clusters(points(pairs)))
    ] == list(clusters)


def test_driving_cluster_cost_is_close_to_best_of_ten_restarts(spark, data_dir):
    report = to_pandas(clustering.driving_clusters_report(spark, data_dir))
    expected = load_expected_readings(data_dir)
    assert sorted(report[READING.names].itertuples(False)) == sorted(
        expected[READING.names].itertuples(False)
    )
    z_scores = brute_force.standardise(report[FEATURES].to_numpy())
    labels = report.Cluster.to_numpy()
    assert brute_force.cost(z_scores, labels) <= 1.01 * brute_force.best_kmeans_cost(
        z_scores, 4
    )
    centres = np.array(
        [z_scores[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert centres.tolist() == sorted(centres.tolist())
    assert (
        brute_force.squared_distances(z_scores, centres).argmin(axis=1) == labels
    ).mean() >= 0.99


def test_clustering_is_independent_of_partitioning(points):
    readings_df = points(
        np.random.default_rng(3).gamma(2, [20, 900], (2000, 2)).tolist()
    )
    assert collect_sorted_rows(
        styles.driving_clusters(readings_df)
    ) == collect_sorted_rows(styles.driving_clusters(readings_df.repartition(5)))


def test_preview_scatter_and_mix_match_clusters_report(spark, data_dir):
    report = to_pandas(clustering.driving_clusters_report(spark, data_dir))
    preview = to_pandas(dashboard.cluster_preview(spark, data_dir))
    assert list(preview.pop("Position")) == list(range(200))
    assert preview.equals(
        report.sort_values(READING.names, ignore_index=True).head(200)
    )

    cell_counts = report.groupby(
        ["Cluster", report.gps_speed // 5 * 5, report.rpm // 250 * 250]
    ).size()
    assert collect_sorted_rows(dashboard.cluster_scatter(spark, data_dir)) == [
        (*cell, count) for cell, count in cell_counts.items()
    ]

    mix = to_pandas(clustering.vehicle_driving_mix(spark, data_dir)).set_index(
        ["VehicleID", "Cluster"]
    )
    counts = report.groupby(["VehicleID", "Cluster"]).size().unstack(fill_value=0)
    assert mix.Records.unstack().equals(counts)
    assert np.allclose(mix.Share.unstack(), counts.div(counts.sum(axis=1), axis=0))


def test_fixed_initialisation_matches_reference_lloyd_kmeans(spark, data_dir):
    features = load_expected_readings(data_dir)[FEATURES].to_numpy()
    initial_centres = np.array([[n - 1.5] * 2 for n in range(4)])
    labels, centres = brute_force.run_lloyd_kmeans(
        brute_force.standardise(features), initial_centres, 20
    )
    actual = to_pandas(clustering.driving_centres_fixed_start(spark, data_dir))
    assert list(actual.Records) == list(np.bincount(labels, minlength=4))
    np.testing.assert_allclose(
        actual[CENTRE_COLUMNS],
        centres * features.std(axis=0) + features.mean(axis=0),
        1e-9,
    )


def test_fixed_initialisation_breaks_ties_by_lowest_cluster_id(points):
    centres_df = styles.centres_from_fixed_start(points([(30, 900)] * 5))
    assert collect_sorted_rows(centres_df) == [
        (cluster, 5 * (cluster == 1), 30.0, 900.0) for cluster in range(4)
    ]


def test_sweep_costs_are_correct_and_near_optimal(spark, data_dir):
    features = load_expected_readings(data_dir)[FEATURES].to_numpy()
    z_scores = brute_force.standardise(features)
    sweep = to_pandas(clustering.cluster_count_sweep(spark, data_dir))
    assert sweep.groupby("K").size().to_dict() == {k: k for k in range(2, 9)}
    for k, fit in sweep.groupby("K"):
        centres = fit[CENTRE_COLUMNS].to_numpy()
        assert centres.tolist() == sorted(centres.tolist())
        distances = brute_force.squared_distances(
            z_scores, (centres - features.mean(axis=0)) / features.std(axis=0)
        )
        assert list(fit.Records) == list(np.bincount(distances.argmin(axis=1)))
        assert np.allclose(
            fit.Cost, np.bincount(distances.argmin(axis=1), distances.min(axis=1))
        )
        assert fit.Cost.sum() <= 1.03 * brute_force.best_kmeans_cost(z_scores, k)


def test_sweep_skips_k_above_distinct_point_count(points):
    sweep_df = styles.sweep_cluster_counts(points([(1, 1), (1, 1), (2, 5), (9, 9)]))
    assert collect_sorted_rows(sweep_df, "K", "Cluster") == [
        (2, 0),
        (2, 1),
        (3, 0),
        (3, 1),
        (3, 2),
    ]


def test_saved_model_labels_new_feed_using_training_scaling(spark, data_dir, tmp_path):
    predictions = to_pandas(
        clustering.driving_model_apply(spark, data_dir, str(tmp_path))
    )
    centres = np.array(
        ClusterModel.load(spark, str(tmp_path / "driving_styles.json")).centres
    )
    training_std = load_expected_readings(data_dir)[FEATURES].to_numpy().std(axis=0)
    distances = brute_force.squared_distances(
        predictions[FEATURES].to_numpy() / training_std, centres / training_std
    )
    assert list(predictions.Cluster) == list(distances.argmin(axis=1))
    assert np.allclose(predictions.Distance, np.sqrt(distances.min(axis=1)))
    assert np.array_equal(predictions[CENTRE_COLUMNS], centres[predictions.Cluster])


def test_behaviour_segments_cluster_vehicles_by_event_rates(spark, data_dir):
    segments = to_pandas(clustering.vehicle_behaviour_segments(spark, data_dir))
    safety_summary = run_sql(
        f"{SAFETY_SUMMARY_REPORT_SQL} ORDER BY VehicleID", data_dir
    ).to_pandas()
    rates = np.column_stack(
        [safety_summary[event.count] / safety_summary.Total_Records for event in EVENTS]
    )
    assert np.array_equal(segments[[event.rate for event in EVENTS]], rates)
    assert set(segments.Segment) == {0, 1, 2, 3}
    z_scores = brute_force.standardise(rates)
    assert brute_force.cost(
        z_scores, segments.Segment.to_numpy()
    ) <= 1.03 * brute_force.best_kmeans_cost(z_scores, 4)


def test_fit_kmeans_raises_when_not_converged(spark):
    points_df = spark.range(20_000).selectExpr(
        "pow(id % 1009, 3) AS gps_speed", "sqrt(id) AS rpm"
    )
    with pytest.raises(ConvergenceError):
        fit_kmeans(
            points_df,
            fit_scaling(points_df, FEATURES),
            [4],
            restarts=1,
            tolerance=1e-12,
            max_passes=1,
        )


def test_merged_scaling_matches_full_dataset_scaling(table):
    rows = [("A", timestamp_at(0), n**2, 900) for n in range(10)]
    first_scaling, second_scaling, expected = (
        fit_scaling(table(batch), FEATURES) for batch in (rows[:3], rows[3:], rows)
    )
    merged = first_scaling.blended(second_scaling, first_scaling.rows)
    assert merged.means + merged.deviations == pytest.approx(
        expected.means + expected.deviations
    )
