"""Tests that every named query with a SQL equivalent matches the DuckDB result."""

import sys

import pytest

from fleetgauge.plans.catalog import QUERIES
from tests.support import assert_same_table, run_sql

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}

# One representative query for each pattern of time-ordered window, hot-key join or hot-key aggregation.
SKEW_SENSITIVE_QUERIES = [
    "acceleration_source_agreement",
    "class_limit_scores",
    "derived_acceleration",
    "driver_safety_scores",
    "event_episodes",
    "frozen_sensor_runs",
    "harsh_brake_context",
    "merge_feeds",
    "rpm_anomalies",
    "sensor_health",
    "trip_summary",
    "vehicle_list",
    "weekly_score_change",
]


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_table(
        QUERIES[name](spark, data_dir), run_sql(SQL_STATEMENTS[name], data_dir)
    )


@pytest.mark.parametrize("name", SKEW_SENSITIVE_QUERIES)
def test_hot_key_splitting_preserves_results(spark, crowded, awkward_tables, name):
    expected = run_sql(SQL_STATEMENTS[name], awkward_tables)
    assert expected.num_rows
    assert_same_table(QUERIES[name](spark, awkward_tables), expected)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(SQL_STATEMENTS)))
def test_queries_without_sql_return_no_rows_for_empty_input(spark, empty_tables, name):
    assert QUERIES[name](spark, empty_tables).collect() == []
