"""Intermediate results, kept where they outlive any executor: in the folder `spark.checkpoint.dir` names."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.session import configured
from fleetgauge.sources import files
from fleetgauge.sources.tables import save_table

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder. Only local sessions fall back to a temporary folder if none is set."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
    if context.getCheckpointDir() is None:
        if not folder and not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach"
            )
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="fleetgauge-"))
    return folder or context.getCheckpointDir()


def generate_temp_path(spark: SparkSession) -> str:
    """Generate a unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/fleetgauge-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a reliable checkpoint to avoid recomputation when a plan reuses them."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` as a Parquet table, giving downstream joins accurate size statistics."""
    return save_table(rows, generate_temp_path(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` as a compact Parquet table of known size, deleting it when the `with` block exits."""
    spark = rows.sparkSession
    staging_path = generate_temp_path(spark)
    try:
        yield save_table(rows, staging_path)
    finally:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, staging_path)
        file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Spark recomputes any lost partitions."""
    # Let adaptive query execution size the cached partitions, as it does uncached ones.
    with configured(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
