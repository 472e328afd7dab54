"""Streaming ingestion and validation of device exports."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fleetgauge import schemas
from fleetgauge.jobs.ingest import ValidatedTable
from fleetgauge.operators.cleaning import validate_readings
from fleetgauge.streaming.job import StreamJob
from fleetgauge.streaming.landing import export_stream


class ExportIngestStream(StreamJob):
    """Appends the valid rows of each export file to a table partitioned by `Date` and quarantines invalid rows."""

    @property
    def table(self) -> ValidatedTable:
        return ValidatedTable(
            self.spark,
            f"{self.root}/data",
            schemas.DATED_READING,
            schemas.DEVICE_EXPORT,
        )

    def source(self, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
        return export_stream(self.spark, landing_dir, files_per_batch)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        df = ValidatedTable.with_outcome(validate_readings(stream))
        return (
            df.writeStream.format("parquet")
            .partitionBy("Outcome", "Date")
            .option("path", self.table.path)
        )

    def read(self) -> DataFrame:
        return self.table.valid()
