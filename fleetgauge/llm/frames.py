"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetgauge.llm.arrays import bounded_slices, row_sums, run_offsets
from fleetgauge.session import configured
from fleetgauge.sources import files
from fleetgauge.sources.workspace import generate_temp_path

Stage = Callable[[DataFrame], DataFrame]

# Shuffle files are not needed once a table is written. Split skewed joins even if that adds a shuffle.
_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def _write(df: DataFrame, path: str) -> DataFrame:
    with configured(df.sparkSession, _STAGE_SETTINGS):
        df.write.option("parquet.block.size", 16 * 2**20).parquet(
            path, compression="zstd"
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back. The files remain for later reads and survive executor loss."""
    return _write(df, generate_temp_path(df.sparkSession))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `materialize` whose staging tables are deleted when the `with` block exits."""
    temp_dir = generate_temp_path(spark)
    try:
        yield lambda df: _write(df, f"{temp_dir}/{uuid.uuid4().hex}")
    finally:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
        file_system.delete(hadoop_path, True)


def _temp_name() -> str:
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing existing columns of the same name."""
    temp_col = _temp_name()
    nested = df.withColumn(temp_col, struct)
    return nested.withColumns(
        {
            field: col(temp_col)[field]
            for field in nested.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_results(df: DataFrame, results: DataFrame, **join_keys: Column) -> DataFrame:
    """Left join `results` onto `df`, replacing existing non-key columns of the same name.

    `join_keys` maps key columns of `results` to expressions on `df`. The join is null-safe; unmatched rows get nulls.
    """
    temp_col = _temp_name()
    conditions = [
        expr.eqNullSafe(col(temp_col)[key]) for key, expr in join_keys.items()
    ]
    joined = df.join(results.select(F.struct("*").alias(temp_col)), conditions, "left")
    return joined.withColumns(
        {
            field: col(temp_col)[field]
            for field in results.columns
            if field not in join_keys
        }
    ).drop(temp_col)


def map_groups(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str, max_weight: int
) -> DataFrame:
    """Apply `func` to batches of complete groups, keyed by `group`, up to a total `weight` of `max_weight` per batch.

    Unlike one call per group, this stays fast with millions of tiny groups. The caller must bound each group's size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            table = pa.Table.from_batches(
                [*(pending.to_batches() if pending else []), batch]
            )
            group_offsets = run_offsets(table["group"].to_numpy())
            *complete, last = bounded_slices(
                row_sums(table["weight"].to_numpy(), group_offsets), max_weight
            )
            for chunk in complete:
                yield from func(
                    table[group_offsets[chunk.start] : group_offsets[chunk.stop]]
                ).to_batches()
            pending = table[group_offsets[last.start] :]
        if pending:
            yield from func(pending).to_batches()

    return (
        df.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(process_partition, schema)
    )
