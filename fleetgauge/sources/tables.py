"""Helpers for reading, writing and sizing Parquet tables."""

import math
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType

from fleetgauge.functions.times import as_utc_timestamp
from fleetgauge.sources import files

_SMALL_TABLE_BYTES = 16 * 2**20
_MAX_SMALL_TABLE_TASKS = 32
_MAX_FOOTERS_READ = 64


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the input table `<name>.parquet` (a file or folder), treating `timestamp_ntz` columns as UTC."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    utc_columns = {
        column: as_utc_timestamp(col(column))
        for column, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    return df.withColumns(utc_columns) if utc_columns else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is far too high after a join or without statistics."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_row_count_upper_bound(df: DataFrame) -> float:
    """Return an upper bound on the row count of `df` without running a job, or infinity if none is known.

    Size in bytes gives no bound because duplicate rows compress to almost nothing.
    For scans of only a few Parquet files, the row counts are read from the file footers.
    """

    def get_plan_bound(plan: JavaObject) -> float:
        node_name = plan.nodeName()
        if node_name in ("Project", "Filter", "Union"):
            children = plan.children()
            return sum(
                get_plan_bound(children.apply(i)) for i in range(children.size())
            )
        if node_name == "LogicalRelation" and plan.relation().toString() == "parquet":
            paths = plan.relation().inputFiles()
            in_limit = len(paths) <= _MAX_FOOTERS_READ
            return (
                sum(
                    files.read_parquet_row_count(df.sparkSession, path)
                    for path in paths
                )
                if in_limit
                else math.inf
            )
        return plan.maxRows().get() if plan.maxRows().isDefined() else math.inf

    return get_plan_bound(df._jdf.queryExecution().analyzed())


def _get_small_table_task_count(df: DataFrame) -> int | None:
    """Return the target task count for a table Spark would process in one or two tasks, or None for a larger one."""
    if estimate_size_bytes(df) > _SMALL_TABLE_BYTES:
        return None
    return min(df.sparkSession.sparkContext.defaultParallelism, _MAX_SMALL_TABLE_TASKS)


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a table with few input splits to increase parallelism before expensive per-row work."""
    num_tasks = _get_small_table_task_count(df)
    return df.repartition(num_tasks) if num_tasks else df


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few rows, such as a model's centroids, embedded as literals in the query plan."""
    if not rows:
        return create_empty_table(spark, schema)
    literals = [struct(*map(lit, row)).cast(schema) for row in rows]
    return spark.range(1, numPartitions=1).select(inline(array(*literals)))


def force_full_scan(df: DataFrame) -> DataFrame:
    """Scan all of `df` with a no-op write so that source errors surface immediately."""
    df.write.format("noop").mode("append").save()
    return df


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with the given schema, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return create_empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def write_partitioned(
    df: DataFrame, path: str, *partition_by: str, keep_others: bool = False
) -> None:
    """Overwrite a partitioned table. With `keep_others`, overwrite only the partitions present in `df`.

    Rebalancing produces a few well-sized files per partition and splits large partitions across tasks.
    It would coalesce a small table into a single task, so small tables are repartitioned explicitly instead.
    """
    num_tasks = _get_small_table_task_count(df)
    output_df = (
        df.repartition(num_tasks, *partition_by)
        if num_tasks
        else df.hint("rebalance", *partition_by)
    )
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    writer.partitionBy(*partition_by).parquet(path)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
