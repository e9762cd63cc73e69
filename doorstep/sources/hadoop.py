"""Hadoop FileSystem helpers that work on any storage Spark can write to."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths in ``folder`` that match the glob ``pattern``, or an empty list if the folder is missing."""
    fs, path = _get_filesystem_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def touch(spark: SparkSession, location: str) -> None:
    fs, path = _get_filesystem_and_path(spark, location)
    fs.createNewFile(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target``, which must not exist, creating parent directories as needed."""
    fs, path = _get_filesystem_and_path(spark, target)
    if fs.exists(path) or not (
        fs.mkdirs(path.getParent())
        and fs.rename(_get_filesystem_and_path(spark, source)[1], path)
    ):
        raise OSError(f"Could not move {source} to {target}")
