"""Jobs that ingest raw feeds into typed tables and quarantine invalid records."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import StructType

from fleetgauge import schemas
from fleetgauge.functions.times import utc_date
from fleetgauge.operators.cleaning import validate_readings, valid_readings
from fleetgauge.operators.counters import validate_counters
from fleetgauge.operators.uploads import ACCEPTED, check_headers, parse_upload_readings
from fleetgauge.sources.tables import read_or_empty, save_table, write_partitioned

log = logging.getLogger(__name__)

COUNTERS = schemas.columns(
    schemas.columns(message_id=schemas.LONG), schemas.VEHICLE_COUNTS
)


@dataclass(frozen=True)
class IngestResult:
    """An ingested table and its row counts before and after cleaning."""

    table: DataFrame
    loaded_rows: int
    cleaned_rows: int


@dataclass(frozen=True)
class ValidatedTable:
    """A table with typed rows in `Outcome=valid` and rejected rows, with a reason, in `Outcome=quarantined`.

    Both are partitions of one table, so the input is parsed once and they are committed together.
    """

    spark: SparkSession
    path: str
    schema: StructType
    feed_schema: StructType

    @staticmethod
    def with_outcome(validated: DataFrame) -> DataFrame:
        return validated.withColumn(
            "Outcome", when(col("Reason").isNull(), "valid").otherwise("quarantined")
        )

    def overwrite(self, validated: DataFrame) -> None:
        writer = (
            self.with_outcome(validated)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.partitionBy("Outcome").parquet(self.path)

    def valid(self) -> DataFrame:
        return self._read("valid", self.schema)

    def quarantined(self) -> DataFrame:
        """Return the rejected rows in their original form, each with its `Reason`."""
        df = self._read(
            "quarantined",
            schemas.columns(Original=self.feed_schema, Reason=schemas.TEXT),
        )
        return df.select("Original.*", "Reason")

    def _read(self, outcome: str, schema: StructType) -> DataFrame:
        df = read_or_empty(
            self.spark, self.path, schemas.columns(schema, Outcome=schemas.TEXT)
        )
        return df.filter(col("Outcome") == outcome).drop("Outcome")


def _build_ingest_result(table: DataFrame, loaded_rows: int, path: str) -> IngestResult:
    result = IngestResult(table, loaded_rows, table.count())
    log.info(
        "Loaded %d rows and stored %d valid readings in %s",
        loaded_rows,
        result.cleaned_rows,
        path,
    )
    return result


def write_clean_readings(feed: DataFrame, folder: str) -> IngestResult:
    """Overwrite `<folder>/clean_readings` with the feed's valid readings, partitioned by `Date`."""
    readings = valid_readings(feed).withColumn("Date", utc_date())
    path = f"{folder}/clean_readings"
    write_partitioned(readings, path, "Date")
    return _build_ingest_result(
        read_or_empty(feed.sparkSession, path, readings.schema), feed.count(), path
    )


def ingest_export(export: DataFrame, folder: str) -> ValidatedTable:
    """Overwrite `<folder>/export_readings` with the valid and quarantined rows of a string-typed export."""
    table = ValidatedTable(
        export.sparkSession,
        f"{folder}/export_readings",
        schemas.DATED_READING,
        export.schema,
    )
    table.overwrite(validate_readings(export))
    return table


def ingest_counters(messages: DataFrame, folder: str) -> ValidatedTable:
    """Overwrite `<folder>/counters` with typed counter documents, quarantining messages that are not JSON objects."""
    table = ValidatedTable(
        messages.sparkSession, f"{folder}/counters", COUNTERS, messages.schema
    )
    table.overwrite(validate_counters(messages))
    return table


def ingest_uploads(uploads: DataFrame, folder: str) -> IngestResult:
    """Overwrite `<folder>/upload_readings` with the valid readings of all uploads.

    `<folder>/upload_status` lists every file with its `Status`, which gives the reason for any rejection.
    """
    upload_status = save_table(check_headers(uploads), f"{folder}/upload_status")
    loaded_rows = 0
    for status, n_files, n_lines in (
        upload_status.groupBy("Status").agg(count("*"), F.sum("Data_Lines")).collect()
    ):
        if status == ACCEPTED:
            loaded_rows = n_lines
        else:
            log.warning(
                "%d uploads were not accepted (%s); see %s/upload_status",
                n_files,
                status,
                folder,
            )
    path = f"{folder}/upload_readings"
    return _build_ingest_result(
        save_table(parse_upload_readings(uploads), path), loaded_rows, path
    )
