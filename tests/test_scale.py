"""Tests for query plan properties that determine scalability on a large cluster."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import count, spark_partition_id

from fleetgauge.operators.cleaning import merge_feeds, valid_readings
from fleetgauge.operators.late import compute_safety_daily_between
from fleetgauge.operators.numbering import with_position
from fleetgauge.operators.registry import find_class_limit_violations
from fleetgauge.operators.skew import (
    MAX_GROUP_ROWS,
    find_skewed_groups,
    skew_aware_join,
)
from fleetgauge.operators.timeline import SLICE, with_slices
from fleetgauge.plans.catalog import QUERIES
from fleetgauge.plans.inputs import load_readings
from fleetgauge.session import configured
from fleetgauge.sources.tables import load_table, get_row_count_upper_bound, save_table
from fleetgauge.sources.workspace import generate_temp_path
from tests.support import collect_sorted_rows

NUM_ROWS = 30_000


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .rsplit("== Initial Plan ==", 1)[0]
        )


@pytest.mark.parametrize(
    "name",
    [
        "acceleration_source_agreement",
        "derived_acceleration",
        "frozen_sensor_runs",
        "safety_flags",
        "top_risky_vehicles",
        "trip_summary",
    ],
)
def test_timeline_queries_scan_once_and_shuffle_once_by_slice(
    spark, sample_tables, name
):
    plan = get_executed_plan(QUERIES[name](spark, sample_tables))
    assert plan.count("FileScan") == 1
    assert (
        len(re.findall(r"- Exchange hashpartitioning\(VehicleID#\d+, _slice", plan))
        == 1
    )
    assert "received_at" not in plan
    assert "Python" not in plan


def test_driver_attribution_scans_readings_and_shifts_once(spark, sample_tables):
    assert (
        get_executed_plan(QUERIES["driver_safety_scores"](spark, sample_tables)).count(
            "FileScan"
        )
        == 2
    )


def test_backfill_limits_lookback_to_previous_day(spark, sample_tables):
    plan = get_executed_plan(
        compute_safety_daily_between(
            load_readings(spark, sample_tables), date(2024, 3, 4), date(2024, 3, 10)
        )
    )
    assert plan.count("FileScan") == 1
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(timestamp,2024-03-0[23]", plan
    )


def test_class_alerts_push_down_filters_and_skip_salting(spark, sample_tables):
    registry_dfs = [
        load_table(spark, sample_tables, name)
        for name in ("vehicles", "vehicle_classes")
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            find_class_limit_violations(
                load_readings(spark, sample_tables), *registry_dfs
            )
        )
    assert re.search(r"PushedFilters: \[[^]]*Or\(GreaterThan\(gps_speed", plan)
    assert "_salt" not in plan


def test_class_alerts_scan_once_without_shuffle_for_small_registry(
    spark, sample_tables
):
    registry_dfs = [
        load_table(spark, sample_tables, name)
        for name in ("vehicles", "vehicle_classes")
    ]
    plan = get_executed_plan(
        find_class_limit_violations(load_readings(spark, sample_tables), *registry_dfs)
    )
    assert plan.count("readings.parquet") == 1
    assert "Exchange hashpartitioning" not in plan


def test_filters_are_pushed_down_to_scan(spark, sample_tables, monkeypatch):
    # A checkpoint would hide the scan from the final plan.
    monkeypatch.setattr("fleetgauge.operators.numbering.checkpoint", lambda df: df)
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]",
        get_executed_plan(QUERIES["vehicle_speed_trend"](spark, sample_tables)),
    )
    assert "EqualTo(VehicleID,VH-000000)" in pushed_filters[1]
    assert "GreaterThanOrEqual(gps_speed,0.0)" in pushed_filters[1]


def test_timestamp_strings_are_parsed_once(spark, sample_tables):
    plan = get_executed_plan(
        valid_readings(load_table(spark, sample_tables, "device_export"))
    )
    assert plan.count("as timestamp_ntz") == 1


def test_top_risky_per_fleet_applies_group_limit_before_shuffle(spark, sample_tables):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES["top_risky_per_fleet"](spark, sample_tables)),
    )


@pytest.mark.parametrize(
    ("seconds", "speed"),
    [("id * 10", "id % 90"), ("id / 10", "id % 90"), ("0", "id % 90"), ("0", "50")],
    ids=["long history", "dense hour", "stuck clock", "identical copies"],
)
def test_hot_key_slices_stay_within_row_limit(spark, seconds, speed):
    readings_df = spark.range(NUM_ROWS).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 500)) AS VehicleID",
        f"timestamp_seconds({seconds}) AS timestamp",
        f"double({speed}) AS gps_speed",
        "900d AS rpm",
    )
    with configured(spark, {MAX_GROUP_ROWS: "2000"}):
        slice_sizes = [
            row["count"]
            for row in with_slices(readings_df)
            .groupBy("VehicleID", SLICE)
            .count()
            .collect()
        ]
    assert sum(slice_sizes) == NUM_ROWS
    assert max(slice_sizes) <= 2000


@pytest.mark.parametrize("burst", ["id / 10", "0"], ids=["dense hour", "stuck second"])
def test_readings_outside_burst_keep_hourly_slices(spark, burst):
    seconds = f"if(id < 6000, {burst}, id * 5)"
    readings_df = spark.range(NUM_ROWS).selectExpr(
        "'hot' AS VehicleID",
        f"timestamp_seconds({seconds}) AS timestamp",
        "id % 90d AS gps_speed",
        "900d AS rpm",
    )
    with configured(spark, {MAX_GROUP_ROWS: "2000"}):
        slice_sizes = [
            row["count"]
            for row in with_slices(readings_df).groupBy(SLICE).count().collect()
        ]
    assert max(slice_sizes) <= 2000
    # Cross-slice windows process at most two rows per slice, so the slice count bounds their size.
    assert len(slice_sizes) <= NUM_ROWS * 5 / 3600 + 10


def test_hot_key_is_split_regardless_of_compression_ratio(spark, tmp_path):
    duplicates_df = spark.range(NUM_ROWS, numPartitions=1).selectExpr(
        "'hot' AS VehicleID",
        "timestamp_seconds(0) AS timestamp",
        "50d AS gps_speed",
        "900d AS rpm",
    )
    readings_df = valid_readings(
        save_table(duplicates_df, str(tmp_path / "with a space"))
    )
    assert get_row_count_upper_bound(readings_df) == NUM_ROWS
    with configured(spark, {MAX_GROUP_ROWS: "5000"}):
        assert (
            with_slices(readings_df)
            .groupBy(SLICE)
            .count()
            .filter("count > 5000")
            .isEmpty()
        )


def test_detects_all_skewed_keys(spark, crowded):
    assert (
        find_skewed_groups(
            spark.range(NUM_ROWS).selectExpr("id % 1200 AS key"), "key"
        ).count()
        == 1200
    )


def test_hot_join_key_is_salted_when_table_is_too_large_to_broadcast(spark, crowded):
    facts_df = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = skew_aware_join(
        facts_df, spark.range(NUM_ROWS).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    partition_sizes = collect_sorted_rows(
        joined_df.groupBy(spark_partition_id().alias("part")).agg(
            count("value").alias("rows")
        )
    )
    assert sum(row_count for _, row_count in partition_sizes) == NUM_ROWS
    assert max(row_count for _, row_count in partition_sizes) < NUM_ROWS / 4


def make_hot_key_readings(spark, num_rows, seconds="id", speed="50d"):
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "'hot' AS VehicleID",
        f"timestamp_seconds({seconds}) AS timestamp",
        f"{speed} AS gps_speed",
        "900d AS rpm",
    )


@pytest.mark.parametrize("rows", [NUM_ROWS // 10, NUM_ROWS])
def test_merge_partition_size_stays_bounded_as_feeds_grow(spark, rows):
    with configured(spark, {MAX_GROUP_ROWS: "2000"}):
        merged_df = merge_feeds(
            {
                "a": make_hot_key_readings(spark, rows, speed="0d"),
                "b": make_hot_key_readings(spark, rows, speed="double('-0')"),
            }
        )
        after_shuffle, before_shuffle = get_executed_plan(merged_df).split(
            "Exchange hashpartitioning"
        )
        partition_sizes = [
            row["count"]
            for row in merged_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert "Aggregate" in after_shuffle
    assert "Aggregate" not in before_shuffle
    assert max(partition_sizes) <= 2000
    assert collect_sorted_rows(merged_df.groupBy("a", "b").count()) == [(1, 1, rows)]


def test_skewed_duplicates_are_aggregated_before_shuffle(spark):
    feed_df = make_hot_key_readings(spark, NUM_ROWS, seconds="if(id % 3 = 0, 0, id)")
    with configured(spark, {MAX_GROUP_ROWS: "2000"}):
        merged_df = merge_feeds({"a": feed_df, "b": feed_df})
        plan = get_executed_plan(merged_df)
    unskewed_plan, skewed_plan = plan.split("Exchange hashpartitioning")[1:]
    assert "Aggregate" not in unskewed_plan[: unskewed_plan.index("isnull(_load")]
    assert "Aggregate" in skewed_plan[: skewed_plan.index("Join")]
    assert collect_sorted_rows(merged_df.groupBy("a", "b").count()) == [
        (1, 1, NUM_ROWS * 2 // 3),
        (NUM_ROWS // 3, NUM_ROWS // 3, 1),
    ]


def test_skewed_duplicates_merge_into_one_row_despite_signed_zeros(spark):
    skewed_df = make_hot_key_readings(
        spark, NUM_ROWS, seconds="if(id % 3 = 0, 0, id)", speed="0d"
    )
    with configured(spark, {MAX_GROUP_ROWS: "2000"}):
        merged_df = merge_feeds(
            {
                "a": skewed_df,
                "b": make_hot_key_readings(spark, NUM_ROWS, speed="double('-0')"),
            }
        )
        partition_sizes = [
            row["count"]
            for row in merged_df.groupBy(spark_partition_id()).count().collect()
        ]
    duplicate_counts = collect_sorted_rows(merged_df.groupBy("a", "b").count())
    assert duplicate_counts == [
        (0, 1, NUM_ROWS // 3 - 1),
        (1, 1, NUM_ROWS * 2 // 3),
        (NUM_ROWS // 3, 1, 1),
    ]
    assert max(partition_sizes) <= 2000


def test_positions_are_consecutive_across_partitions(spark, crowded):
    numbered_df = with_position(
        spark.range(NUM_ROWS).selectExpr(f"id * 7 % {NUM_ROWS} AS value"), "value"
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.filter("Position = value").count() == NUM_ROWS


def test_temp_path_is_under_shared_checkpoint_dir(spark):
    temp_path = generate_temp_path(spark)
    assert temp_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
