"""Helpers for building small inputs and comparing results."""

import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

from fleetgauge.plans.sql_fragments import READING_COLUMNS_SQL, READINGS_CTES

START = datetime(2024, 3, 15, tzinfo=UTC)


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp the given number of seconds after `START`."""
    return START + timedelta(seconds=seconds)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls first. Timestamps are in UTC."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in selected_df.orderBy(selected_df.columns).toArrow().to_pylist()
    ]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Make timestamps timezone-naive and sort by the non-float columns, then by the rounded float columns."""
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    non_float_columns = [
        column for column in columns if not pa.types.is_floating(column.type)
    ]
    float_columns = [column for column in columns if pa.types.is_floating(column.type)]
    rounded_columns = [
        column.cast(pa.float32(), safe=False) for column in float_columns
    ]
    sort_keys = pa.table(
        {
            f"key{index}": column
            for index, column in enumerate(
                non_float_columns + rounded_columns + float_columns
            )
        }
    )
    sort_indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns, names=table.column_names).take(sort_indices)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing for floating-point summation error."""
    actual_table, expected_table = (
        _normalize_table(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert actual_table.schema == expected_table.schema
    assert actual_table.num_rows == expected_table.num_rows
    for name in actual_table.column_names:
        if pa.types.is_floating(actual_table[name].type):
            assert (
                actual_table[name].is_null().equals(expected_table[name].is_null())
            ), name
            np.testing.assert_allclose(
                actual_table[name].to_numpy(),
                expected_table[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        else:
            assert actual_table[name].equals(expected_table[name]), name


def load_expected_readings(data_dir: str) -> pd.DataFrame:
    """Load the main feed's valid readings using DuckDB, including their `Date` and `class_id`."""
    statement = f'{READINGS_CTES} SELECT {READING_COLUMNS_SQL}, "Date", class_id FROM valid LEFT JOIN vehicles USING (VehicleID)'
    return run_sql(statement, data_dir).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert to pandas with a deterministic row order and timezone-naive UTC timestamps."""
    return _normalize_table(df.toArrow()).to_pandas()


def list_data_files(directory: Path | str) -> set[str]:
    """Return the relative paths of all data files under a directory. File names are unique to each write."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("part-*")
    }


def read_csv_lines(directory: Path | str) -> list[str]:
    """Read the lines of all CSV files under a directory, in file name order."""
    return [
        line
        for name in sorted(list_data_files(directory))
        for line in Path(directory, name).read_text().splitlines()
    ]
