"""Tests for sketches and sampling against exact results."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from fleetgauge.plans import fleets, usage
from fleetgauge.schemas import READING
from fleetgauge.session import configured
from tests.support import (
    timestamp_at,
    collect_sorted_rows,
    get_sample_dir,
    to_pandas,
    load_expected_readings,
)
from tests.tables import write_tables


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, awkward_tables):
    """Return the sample or edge-case directory. Use the largest sample, since sketches are exact on small inputs."""
    return get_sample_dir("sf0.1") if request.param == "large" else awkward_tables


def test_approx_active_vehicle_counts_are_within_five_percent(spark, data_dir):
    ids_by_day = load_expected_readings(data_dir).groupby("Date").VehicleID
    active_ids = ids_by_day.agg(set).to_dict()
    expected = [
        (
            day,
            record_count,
            pytest.approx(len(active_ids[day]), rel=0.05),
            pytest.approx(
                len(
                    set().union(
                        *[active_ids.get(day - timedelta(lag), ()) for lag in range(7)]
                    )
                ),
                rel=0.05,
            ),
        )
        for day, record_count in ids_by_day.size().items()
    ]
    assert (
        collect_sorted_rows(usage.approx_active_vehicles(spark, data_dir)) == expected
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    readings_by_class = dict(
        list(
            load_expected_readings(data_dir)
            .fillna({"class_id": -1})
            .groupby("class_id")
        )
    )
    estimates = collect_sorted_rows(
        fleets.approx_speed_rpm_quantiles(spark, data_dir).fillna(-1, "class_id")
    )
    assert len(estimates) == 2 * len(readings_by_class)
    for class_id, measure, count, *percentiles in estimates:
        values = readings_by_class[class_id][measure]
        assert count == len(values)
        for quantile, value in zip((0.5, 0.85, 0.95, 0.99), percentiles, strict=True):
            min_rank = (values < value).sum() + 1
            max_rank = (values <= value).sum()
            assert min_rank <= max_rank
            assert (
                abs(np.clip(quantile * count, min_rank, max_rank) - quantile * count)
                <= 0.001 * count + 1
            )


def test_sample_matches_input_distribution(spark, data_dir):
    readings = load_expected_readings(data_dir)[READING.names]
    sample = to_pandas(usage.scatter_sample(spark, data_dir))
    assert len(sample) == min(5000, len(readings))
    assert Counter(sample.itertuples(False)) <= Counter(readings.itertuples(False))
    for column in ("gps_speed", "rpm", "timestamp"):
        for threshold in readings[column].quantile(np.linspace(0, 1, 21)):
            sample_cdf, population_cdf = (
                (df[column] <= threshold).mean() for df in (sample, readings)
            )
            assert sample_cdf == pytest.approx(population_cdf, abs=0.03)


def test_sample_is_independent_of_input_splits(spark):
    expected = collect_sorted_rows(usage.scatter_sample(spark, get_sample_dir("sf0.1")))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert (
            collect_sorted_rows(usage.scatter_sample(spark, get_sample_dir("sf0.1")))
            == expected
        )


def test_duplicate_readings_are_sampled_independently(spark, tmp_path):
    rows = [("copy", timestamp_at(0), 1.0, 1.0, timestamp_at(0))] * 5000 + [
        ("other", timestamp_at(n), 1.0, 1.0, timestamp_at(n)) for n in range(10_000)
    ]
    sample = to_pandas(
        usage.scatter_sample(spark, write_tables(tmp_path, readings=rows), size=3000)
    )
    assert (sample.VehicleID == "copy").mean() == pytest.approx(1 / 3, abs=0.03)
