"""Driver-side helpers for small files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return str(fs.makeQualified(hadoop_path))


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small, indented JSON file, failing if it already exists."""
    write_text(spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n")


def publish_json(
    spark: SparkSession, path: str, document: Any, replace: bool = False
) -> None:
    """Write a JSON file atomically by renaming a temporary file. Overwrite an existing file only if ``replace``."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, document)
    hadoop = spark._jvm.org.apache.hadoop.fs
    source, target = (
        hadoop.Path(qualify_path(spark, name)) for name in (temp_path, path)
    )
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = (
        hadoop.Options.Rename.OVERWRITE if replace else hadoop.Options.Rename.NONE
    )
    hadoop.FileContext.getFileContext(
        target.toUri(), spark._jsc.hadoopConfiguration()
    ).rename(source, target, options)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path))
