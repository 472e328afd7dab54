"""Read and write CSV files with headers and RFC 4180 quoting. Round trips are lossless."""

import csv
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, min_by, monotonically_increasing_id
from pyspark.sql.types import StructType

from fleetgauge import schemas

CSV_OPTIONS = {"header": "true", "escape": '"', "timeZone": "UTC"}

_WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "lineSep": "\n",
    # Multiline CSV files are not splittable, so keep each one small enough for a single task.
    "maxRecordsPerFile": "2000000",
    "partitionOverwriteMode": "static",
}

# With a nullValue that never occurs in the data, unquoted empty fields read as null and quoted ones as empty strings.
_NULL_SENTINEL = uuid.uuid4().hex


def write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite a directory of CSV files. An empty, unpartitioned DataFrame produces a header-only file."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).partitionBy(*partition_by).csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by `write_csv`, failing on any row that does not match the schema."""
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, nullValue=_NULL_SENTINEL, mode="FAILFAST"
    )
    return reader.csv(path).select(schema.names)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or directory exactly as written, or an empty list if it is empty."""
    header_row = spark.read.text(path).filter("trim(value) <> ''").first()
    return next(csv.reader([header_row.value])) if header_row else []


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group the file paths under `path` by their first non-blank line, reading only each file's first split."""
    lines = spark.read.text(path).filter(
        "_metadata.file_block_start = 0 AND trim(value) <> ''"
    )
    numbered_lines = lines.select(
        "value", "_metadata.file_path", monotonically_increasing_id().alias("line")
    )
    headers = numbered_lines.groupBy("file_path").agg(
        min_by("value", "line").alias("header")
    )
    groups = headers.groupBy("header").agg(collect_list("file_path")).collect()
    return {
        header: [re.sub(r"([][{}*?\\])", r"\\\1", unquote(uri)) for uri in uris]
        for header, uris in sorted(groups)
    }


def read_text_tables(
    spark: SparkSession, path: str, multiline: bool = False
) -> list[DataFrame]:
    """Read a CSV file or directory into one DataFrame per distinct header, with all columns as strings.

    `multiline` allows line breaks inside quoted fields but limits parallelism to one task per file. Column names
    are applied after reading because Spark would reject names that are empty, duplicated or differ only in case.
    """
    tables = []
    for header_line, paths in _group_files_by_header(spark, path).items():
        header = next(csv.reader([header_line]))
        schema = schemas.columns(
            **{f"_c{index}": schemas.TEXT for index in range(len(header))}
        )
        tables.append(
            spark.read.schema(schema)
            .options(**CSV_OPTIONS, multiLine=multiline)
            .csv(paths)
            .toDF(*header)
        )
    if not tables:
        raise ValueError(f"{path} has no CSV header")
    return tables
