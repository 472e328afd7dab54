"""Input and output helpers shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators.cleaning import valid_readings
from fleetgauge.operators.scoring import safety_summary
from fleetgauge.sources.reports import Report, ReportFolder
from fleetgauge.sources.tables import load_table
from fleetgauge.sources.workspace import generate_temp_path


def load_readings(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Load the valid readings from the main feed."""
    return valid_readings(load_table(spark, data_dir, "readings"), *extra_columns)


def load_accel_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid readings from devices with an accelerometer."""
    return valid_readings(load_table(spark, data_dir, "accel_readings"))


def load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the main feed and compute each vehicle's event counts and safety score."""
    return safety_summary(load_readings(spark, data_dir))


def publish_report(report: Report, df: DataFrame, output: str | None) -> DataFrame:
    """Overwrite a report in the `output` directory and read it back."""
    spark = df.sparkSession
    folder = ReportFolder(spark, output or generate_temp_path(spark))
    folder.write(report, df)
    return folder.read(report, df.columns)
