"""Consecutive row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from fleetgauge.sources.workspace import checkpoint


def with_position(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Add `Position`, a zero-based global row number ordered by `sort_columns`.

    The sort is distributed; only each partition's first ID and row count are collected to the driver.
    """
    helper_columns = {
        "_part": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*sort_columns).withColumns(helper_columns))
    partition_stats = sorted_df.groupBy("_part").agg(F.min("_id"), count("*")).collect()
    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    position = 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = position - first_id
        position += row_count
    return sorted_df.withColumn(
        "Position", col("_id") + lit(offsets)[col("_part")]
    ).drop(*helper_columns)


def compute_block_offsets(
    df: DataFrame, group_keys: Sequence[str], block_column: str
) -> DataFrame:
    """For each group and `block_column` value, count the group's rows with a lower value as `Rows_Before`."""
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy(block_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_counts = df.groupBy(*group_keys, block_column).count()
    return block_counts.select(
        *group_keys,
        block_column,
        zeroifnull(F.sum("count").over(preceding_window)).alias("Rows_Before")
    )
