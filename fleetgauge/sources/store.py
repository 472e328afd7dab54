"""Document stores that serve reports as collections of flat documents."""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5, struct, to_json, uuid

from fleetgauge.sources import files
from fleetgauge.sources.reports import (
    DAILY_SUMMARY,
    SAFETY_SUMMARY,
    SPARK_ERRORS,
    Report,
)
from fleetgauge.sources.tables import create_empty_table, force_full_scan
from fleetgauge.sources.workspace import checkpoint

log = logging.getLogger(__name__)

# Reports included in every upload. Other reports are uploaded only on request.
STANDARD_COLLECTIONS = (DAILY_SUMMARY, SAFETY_SUMMARY)


class StoreError(RuntimeError):
    """The store could not be reached, read or written."""


class DocumentStore(ABC):
    """A store accessed through a Spark data source, so that executors read and write it in parallel."""

    format: str

    @abstractmethod
    def options(self, collection: str) -> dict[str, str]:
        """Return the data source options for a collection."""

    def replace(self, report: Report, df: DataFrame) -> bool:
        """Overwrite the report's collection with `df`. If `df` is empty, skip the write and return False.

        `_id` is derived from the report's key, so a retried task overwrites its own documents.
        """
        document_id = md5(to_json(struct(*report.key))) if report.key else uuid()
        # Materialize before overwriting so that an upstream failure cannot destroy the existing documents.
        documents_df = checkpoint(df.select(document_id.alias("_id"), "*"))
        if documents_df.isEmpty():
            log.warning("Skipped the upload of %s, which is empty", report.name)
            return False
        try:
            documents_df.write.format(self.format).options(
                **self.options(report.name)
            ).mode("overwrite").save()
        except SPARK_ERRORS as error:
            raise StoreError(f"Could not write {report.name} to {self}") from error
        return True

    def read(self, spark: SparkSession, report: Report) -> DataFrame:
        """Read a collection using the report's schema, which excludes `_id`."""
        return (
            spark.read.format(self.format)
            .schema(report.schema)
            .options(**self.options(report.name))
            .load()
        )

    def load(self, spark: SparkSession, report: Report) -> DataFrame:
        """Load a collection snapshot, scanning eagerly so that store errors surface here and not in a later job."""
        try:
            df = force_full_scan(self.read(spark, report))
        except SPARK_ERRORS as error:
            raise StoreError(f"Could not read {report.name} from {self}") from error
        return report.snapshot(df)


@dataclass(frozen=True)
class JsonFolderStore(DocumentStore):
    """Stores each collection as a folder of JSON Lines files under `root`."""

    root: str
    format = "json"

    def options(self, collection: str) -> dict[str, str]:
        return {
            "path": f"{self.root}/{collection}",
            "mode": "FAILFAST",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "timeZone": "UTC",
        }

    def read(self, spark: SparkSession, report: Report) -> DataFrame:
        if not files.exists(spark, self.root):
            raise StoreError(f"{self} does not exist")
        if not files.exists(spark, self.options(report.name)["path"]):
            return create_empty_table(spark, report.schema)
        return super().read(spark, report)


@dataclass(frozen=True)
class MongoStore(DocumentStore):
    """A MongoDB database. Requires the MongoDB connector, version 10 or later, on Spark's classpath."""

    uri: str = field(repr=False)
    database: str
    timeout_ms: int = 5000
    format = "mongodb"

    def options(self, collection: str) -> dict[str, str]:
        parsed_uri = urlsplit(self.uri)
        # The client's default timeout would delay the fallback to CSV by 30 seconds.
        if "serverselectiontimeoutms" not in parsed_uri.query.lower():
            query = (
                f"{parsed_uri.query}&serverSelectionTimeoutMS={self.timeout_ms}".lstrip(
                    "&"
                )
            )
            parsed_uri = parsed_uri._replace(path=parsed_uri.path or "/", query=query)
        return {
            "connection.uri": parsed_uri.geturl(),
            "database": self.database,
            "collection": collection,
        }
