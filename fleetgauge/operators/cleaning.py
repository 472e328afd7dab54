"""Parse and validate raw feeds, whether typed or all strings, into valid readings."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from fleetgauge.functions.numbers import (
    is_finite,
    nan_to_null,
    parse_number,
    parse_unbounded,
)
from fleetgauge.functions.times import as_utc_timestamp, parse_timestamp, utc_date
from fleetgauge.operators.skew import aggregate_high_cardinality, thin_sample
from fleetgauge.schemas import READING

log = logging.getLogger(__name__)

# Accepted source names for each canonical column, in order of preference.
COLUMN_ALIASES = {
    "VehicleID": ("VehicleID", "deviceID"),
    "timestamp": ("timeStamp", "timestamp"),
    "gps_speed": ("gps_speed",),
    "rpm": ("rpm",),
    "acceleration": ("acceleration",),
}
REQUIRED_COLUMNS = ("VehicleID", "gps_speed", "rpm")


class MissingColumnsError(ValueError):
    """Raised when a feed is missing a required column."""


def resolve_columns(names: Sequence[str]) -> dict[str, int]:
    """Map each canonical column that is present to its position in `names`. Matching is exact and case-sensitive."""
    positions = {}
    for column, aliases in COLUMN_ALIASES.items():
        present = [alias for alias in aliases if alias in names]
        if present:
            positions[column] = names.index(present[0])
    missing = [column for column in REQUIRED_COLUMNS if column not in positions]
    if missing:
        raise MissingColumnsError(
            f"Missing required columns {missing}; the feed has {list(names)}"
        )
    return positions


def union_feeds(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables whose columns differ in order or alias, using the canonical column names.

    Acceleration is either supplied or derived for a whole feed, so it is kept only if all tables have it.
    """
    renamed = []
    for table in tables:
        canonical_names = {
            index: column for column, index in resolve_columns(table.columns).items()
        }
        unique_names = [
            canonical_names.get(index, f"_unused_{index}")
            for index in range(len(table.columns))
        ]
        renamed.append(table.toDF(*unique_names).select(*canonical_names.values()))
    feed = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), renamed)
    partial_columns = [
        name
        for name in feed.columns
        if any(name not in table.columns for table in renamed)
    ]
    if partial_columns:
        log.warning(
            "Only some files of the feed have %s", " and ".join(partial_columns)
        )
    return feed.drop("acceleration") if "acceleration" in partial_columns else feed


def _cast_column(
    target_name: str, source_name: str, source_type: str, iso_times: bool
) -> Column:
    """Cast the column `source_name` from `source_type` to its canonical type and name it `target_name`."""
    value = col(source_name)
    if target_name == "acceleration":
        return (
            parse_unbounded(value)
            if source_type == "string"
            else nan_to_null(value.try_cast("double"))
        ).alias(target_name)
    target_type = READING[target_name].dataType.simpleString()
    if source_type == target_type:
        # Even a no-op alias can prevent Spark from reusing a shuffle.
        return value if source_name == target_name else value.alias(target_name)
    if target_type == "timestamp":
        is_naive = source_type in ("date", "timestamp_ntz")
        return (
            as_utc_timestamp(value)
            if is_naive
            else parse_timestamp(value.cast("string"), iso_times)
        ).alias(target_name)
    return (
        parse_number(value) if source_type == "string" else value.cast(target_type)
    ).alias(target_name)


def needs_parsing(feed: DataFrame) -> bool:
    """Return whether any timestamp or numeric column of the feed arrives as a string."""
    dtypes = feed.dtypes
    positions = resolve_columns(feed.columns)
    return any(
        dtypes[index][1] == "string"
        for column, index in positions.items()
        if column != "VehicleID"
    )


def select_once(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select expensive expressions while preventing Spark from re-evaluating them in each downstream filter."""
    return df.select(inline(array(struct(*columns))))


def typed_readings(
    feed: DataFrame, *extra_columns: str, iso_times: bool = False
) -> DataFrame:
    """Convert every row of a feed to the canonical names and types, passing `extra_columns` through.

    A value that cannot be converted becomes null. `acceleration` is included if the feed has it.
    """
    names, dtypes = zip(*feed.dtypes, strict=True)
    positions = resolve_columns(names)
    df = feed
    if len({name.lower() for name in names}) < len(names):
        # Spark cannot distinguish `timeStamp` from `timestamp`, so rename unused columns to avoid ambiguity.
        used_positions = {*positions.values(), *map(names.index, extra_columns)}
        df = feed.toDF(
            *[
                name if index in used_positions else f"_unused_{index}"
                for index, name in enumerate(names)
            ]
        )
    typed_columns = {
        column: _cast_column(column, names[index], dtypes[index], iso_times)
        for column, index in positions.items()
    }
    if "timestamp" not in typed_columns:
        log.warning(
            "The feed has no timeStamp or timestamp column, so none of its rows is valid"
        )
        typed_columns["timestamp"] = lit(None).cast("timestamp").alias("timestamp")
    columns = [
        *[
            typed_columns[column]
            for column in COLUMN_ALIASES
            if column in typed_columns
        ],
        *extra_columns,
    ]
    return select_once(df, *columns) if needs_parsing(feed) else df.select(columns)


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid reading must satisfy, keyed by rejection reason."""
    return {
        "No_Id": col("VehicleID") != "",
        "Bad_Speed": is_finite(col("gps_speed")),
        "Bad_RPM": is_finite(col("rpm")),
        "Bad_Time": col("timestamp").isNotNull(),
        "Negative_Speed": col("gps_speed") >= 0,
    }


def is_valid() -> Column:
    """Return a predicate matching typed rows with an ID, a timestamp, a finite rpm and a finite, non-negative speed."""
    return reduce(lambda left, right: left & right, _validation_rules().values())


def reject_reason() -> Column:
    """Return the name of the first validation rule that a typed row fails, or null for a valid reading."""
    return coalesce(
        *[
            when(~rule.eqNullSafe(True), reason)
            for reason, rule in _validation_rules().items()
        ]
    )


def valid_readings(
    feed: DataFrame, *extra_columns: str, iso_times: bool = False
) -> DataFrame:
    """Return the valid rows of `typed_readings`. Duplicates are preserved."""
    return typed_readings(feed, *extra_columns, iso_times=iso_times).filter(is_valid())


def validate_readings(feed: DataFrame) -> DataFrame:
    """Cast and validate every row of a feed. Valid rows get a `Date`; invalid rows a `Reason` and the `Original` row."""
    typed = typed_readings(feed.withColumn("Original", struct("*")), "Original")
    is_valid_row = col("Reason").isNull()
    return typed.withColumn("Reason", reject_reason()).withColumns(
        {
            "Date": when(is_valid_row, utc_date()),
            "Original": when(~is_valid_row, col("Original")),
        }
    )


def ingest_counts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per named feed with counts of loaded rows, rejected rows by reason, and valid rows."""
    reason = col("Reason")
    counts = [
        count("*").alias("Loaded_Rows"),
        *[count_if(reason == name).alias(name) for name in _validation_rules()],
        count_if(reason.isNull()).alias("Cleaned_Rows"),
    ]
    reason_expr = reject_reason().alias("Reason")
    summaries = [
        typed_readings(feed).select(reason_expr).agg(lit(name).alias("Feed"), *counts)
        for name, feed in feeds.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def merge_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Deduplicate valid readings across feeds, adding an occurrence count column for each key of `feeds`."""
    dedup_keys = ("VehicleID", "timestamp", "gps_speed", "rpm")

    def union_with_feed_index(tables: Iterable[DataFrame]) -> DataFrame:
        tagged = [
            valid_readings(feed).select(*dedup_keys, lit(index).alias("feed"))
            for index, feed in enumerate(tables)
        ]
        return reduce(DataFrame.unionByName, tagged)

    feed_counts = [
        count_if(col("feed") == index).alias(name) for index, name in enumerate(feeds)
    ]
    sample = union_with_feed_index(map(thin_sample, feeds.values()))
    return aggregate_high_cardinality(
        union_with_feed_index(feeds.values()), dedup_keys, *feed_counts, sample=sample
    )
