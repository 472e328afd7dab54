"""Helpers for small files and directories on any Hadoop-compatible file system."""

import json
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file. Return None if it is missing or malformed, such as after an incomplete write."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def read_parquet_row_count(spark: SparkSession, uri: str) -> int:
    """Read the row count from a Parquet file's footer."""
    _, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(
        reader_class.open(spark._jsc.hadoopConfiguration(), hadoop_path)
    ) as reader:
        return reader.getRecordCount()
