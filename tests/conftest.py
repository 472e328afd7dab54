"""Fixtures shared by all tests."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgauge import build_session, schemas
from fleetgauge.operators.skew import MAX_GROUP_ROWS
from fleetgauge.session import configured
from tests.support import get_sample_dir
from tests.tables import make_arrow_table, write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a session in a time zone far from UTC, since results must not depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xmn1g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from tuples, using the reading schema by default."""

    def create_df(
        rows: list[tuple], schema: StructType | str = schemas.READING
    ) -> DataFrame:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return spark.createDataFrame(make_arrow_table(rows, schema), schema)

    return create_df


@pytest.fixture
def crowded(spark: SparkSession) -> Iterator[None]:
    """Force small tables through the code paths for hot keys and for tables too large to broadcast."""
    settings = {
        MAX_GROUP_ROWS: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
