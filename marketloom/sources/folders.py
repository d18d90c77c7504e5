"""Helpers for directories and small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def list_completed_outputs(spark: SparkSession, parent_dir: str) -> list[str]:
    """List the names of direct subdirectories of `parent_dir` that have a ``_SUCCESS`` marker."""
    return [
        marker.split("/")[0]
        for marker in list_matching_paths(spark, parent_dir, "*/_SUCCESS")
    ]


def list_matching_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths that match a glob `pattern`, relative to `directory`."""
    depth = pattern.count("/") + 1
    paths = (
        status.getPath().toString()
        for status in _glob_status(spark, directory, pattern)
    )
    return ["/".join(path.split("/")[-depth:]) for path in paths]


def get_partition_sizes(
    spark: SparkSession, table_dir: str, partition_col: str
) -> dict[int, int]:
    """Return a table's size in bytes for each value of the integer `partition_col`."""
    sizes = {}
    for status in _glob_status(spark, table_dir, f"{partition_col}=*/part-*"):
        value = int(
            status.getPath().toString().split("/")[-2].removeprefix(f"{partition_col}=")
        )
        sizes[value] = sizes.get(value, 0) + status.getLen()
    return sizes


def contains_only_spark_output(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` is missing, empty or contains only Spark output files."""
    entries = _glob_status(spark, directory, "*")
    return not entries or len(entries) == len(
        _glob_status(spark, directory, "{part-*,_*,.*}")
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in place. An interrupted write may leave it truncated."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically, raising `FileExistsError` rather than overwriting one."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} has been written by another job")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, directory: str, pattern: str) -> JavaArray | list:
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", directory)
    file_system, path = _resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    return file_system.globStatus(path) or []
