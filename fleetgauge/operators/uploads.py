"""Validation and parsing of CSV uploads. Each row holds one file, including its header, in `body`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    concat_ws,
    lit,
    posexplode,
    regexp_count,
    try_element_at,
    when,
    zeroifnull,
)

from fleetgauge.functions.numbers import parse_number
from fleetgauge.functions.text import csv_fields, csv_header, file_lines, unquote
from fleetgauge.functions.times import parse_timestamp
from fleetgauge.operators.cleaning import (
    COLUMN_ALIASES,
    REQUIRED_COLUMNS,
    is_valid,
    select_once,
)

ACCEPTED = "accepted"

# Matches a line break followed by a non-empty line.
_DATA_LINE_PATTERN = r"\n(?!\r?\n|\z)"


def _resolve_header_name(column: str) -> Column:
    """Return the first alias of the column found in the file's `header`, or null if there is none."""
    return coalesce(
        *[
            when(array_contains("header", alias), alias)
            for alias in COLUMN_ALIASES[column]
        ]
    )


def _with_status(uploads: DataFrame) -> DataFrame:
    missing_columns = concat_ws(
        ",",
        *[when(_resolve_header_name(name).isNull(), name) for name in REQUIRED_COLUMNS],
    )
    status = (
        when(col("body").isNull() | (col("body") == ""), "empty")
        .when(col("Missing") != "", "rejected")
        .when(_resolve_header_name("timestamp").isNull(), "no_time")
        .otherwise(ACCEPTED)
    )
    uploads_with_header = select_once(
        uploads, "upload_id", "body", csv_header(col("body")).alias("header")
    )
    return uploads_with_header.withColumn("Missing", missing_columns).withColumn(
        "Status", status
    )


def check_headers(uploads: DataFrame) -> DataFrame:
    """Validate headers, returning one row per upload with its status, detected columns and data line count.

    `Status` is `empty`, `rejected` (see `Missing`), `no_time` or `accepted`.
    """
    return _with_status(uploads).select(
        "upload_id",
        "Status",
        _resolve_header_name("VehicleID").alias("Id_Column"),
        _resolve_header_name("timestamp").alias("Time_Column"),
        _resolve_header_name("acceleration").isNotNull().alias("Has_Acceleration"),
        "Missing",
        zeroifnull(regexp_count("body", lit(_DATA_LINE_PATTERN)))
        .cast("long")
        .alias("Data_Lines"),
    )


def parse_upload_readings(uploads: DataFrame) -> DataFrame:
    """Parse accepted uploads and return the valid readings with their upload id and line number."""
    column_positions = [
        array_position("header", _resolve_header_name(name))
        .cast("int")
        .alias(f"{name}_at")
        for name in COLUMN_ALIASES
    ]
    raw_df = (
        _with_status(uploads)
        .filter(col("Status") == ACCEPTED)
        .select("upload_id", "body", *column_positions)
        .select("*", posexplode(file_lines(col("body"))).alias("index", "line"))
        .filter(col("index") > 0)
        .withColumn("fields", csv_fields(col("line")))
        .withColumns(
            {
                name: unquote(try_element_at("fields", f"{name}_at"))
                for name in COLUMN_ALIASES
            }
        )
    )
    typed_df = select_once(
        raw_df,
        "upload_id",
        (col("index") + 1).cast("long").alias("Line_Number"),
        "VehicleID",
        parse_timestamp(col("timestamp")).alias("timestamp"),
        *[
            parse_number(col(name)).alias(name)
            for name in ("gps_speed", "rpm", "acceleration")
        ],
    )
    return typed_df.filter(is_valid())
