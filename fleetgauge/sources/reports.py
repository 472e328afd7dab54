"""Read and write published CSV reports and the status of the run that produced them."""

import logging
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from fleetgauge import schemas
from fleetgauge.sources import files
from fleetgauge.sources.csv_files import read_csv, read_header, write_csv
from fleetgauge.sources.tables import create_empty_table, force_full_scan
from fleetgauge.sources.workspace import checkpoint

log = logging.getLogger(__name__)

# Exception types raised in Python when a Spark read or write fails.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class Report:
    """A published table. `key` is its unique key and sort order; `essential` lists its other required columns."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    essential: tuple[str, ...] = ()

    def snapshot(self, df: DataFrame) -> DataFrame:
        """Checkpoint `df` so that a later run cannot overwrite its data.

        Reports without a key have one row per reading and are returned without checkpointing.
        """
        return checkpoint(df) if self.key else df


DAILY_SUMMARY = Report(
    "daily_summary",
    schemas.DAILY_SUMMARY,
    ("VehicleID", "Date"),
    ("Avg_Speed", "Max_Speed"),
)
SAFETY_DAILY = Report("safety_daily", schemas.SAFETY_DAILY, ("VehicleID", "Date"))
SAFETY_SUMMARY = Report(
    "safety_summary", schemas.SAFETY_SUMMARY, ("VehicleID",), ("Safety_Score",)
)
DRIVING_CLUSTERS = Report(
    "driving_clusters", schemas.DRIVING_CLUSTERS, (), ("gps_speed", "rpm")
)
CORRELATION = Report("correlation", schemas.CORRELATION, ("var_x", "var_y"))
SPEED_TRENDS = Report("speed_trends", schemas.SPEED_TRENDS, ("VehicleID", "Date"))


@dataclass(frozen=True)
class RunStatus:
    """The progress of a run. Runs with the same `fingerprint` have the same input and settings."""

    fingerprint: str
    planned: list[str]
    written: list[str]

    @property
    def finished(self) -> bool:
        return set(self.planned) <= set(self.written)


@dataclass(frozen=True)
class ReportFolder:
    """Stores each report as a folder of CSV files with headers."""

    spark: SparkSession
    root: str

    def path(self, report: Report) -> str:
        return f"{self.root}/{report.name}"

    def write(self, report: Report, df: DataFrame) -> None:
        """Overwrite a report. Rows are globally sorted by its key when the files are read in name order."""
        write_csv(df.orderBy(*report.key) if report.key else df, self.path(report))

    def write_trends(self, trends_df: DataFrame) -> None:
        """Overwrite the speed trends, writing one date-sorted file per `Trend` partition."""
        sorted_df = trends_df.repartition("Trend").sortWithinPartitions("Trend", "Date")
        write_csv(sorted_df, self.path(SPEED_TRENDS), "Trend")

    def read(self, report: Report, columns: list[str] | None = None) -> DataFrame:
        """Read a report that was written with `columns`, which defaults to all columns in its schema."""
        fields_by_name = {field.name: field for field in report.schema}
        fields = [
            fields_by_name.get(name, StructField(name, schemas.TEXT))
            for name in columns or fields_by_name
        ]
        return read_csv(self.spark, self.path(report), StructType(fields))

    def load(self, report: Report) -> DataFrame:
        """Load a report snapshot with the columns in its header, or an empty DataFrame if it is missing or unreadable.

        Only errors in the report's own files count as unreadable. Any other failure is raised.
        """
        path = self.path(report)
        if not files.exists(self.spark, path):
            return self._empty(report, "is missing")
        try:
            header = read_header(self.spark, path)
            if not {*report.key, *report.essential} <= set(header) or len(
                set(map(str.lower, header))
            ) < len(header):
                return self._empty(report, f"is unreadable: its header is {header}")
            df = force_full_scan(self.read(report, header))
        except SPARK_ERRORS as error:
            if "[FAILED_READ_FILE" not in str(error):
                raise
            return self._empty(report, f"is unreadable: {error}")
        return report.snapshot(df)

    def _empty(self, report: Report, reason: str) -> DataFrame:
        log.warning("Report %s %s", self.path(report), reason)
        return create_empty_table(self.spark, report.schema)

    @property
    def _status_path(self) -> str:
        return f"{self.root}/_run.json"

    def record(self, status: RunStatus) -> None:
        files.write_json(self.spark, self._status_path, asdict(status))

    def status(self) -> RunStatus | None:
        content = files.read_json(self.spark, self._status_path)
        return RunStatus(**content) if content else None

    def is_finished(self) -> bool:
        """Return whether the latest run completed. If not, the reports may come from different runs."""
        status = self.status()
        return status is not None and status.finished
