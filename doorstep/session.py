"""Helpers for creating and configuring a Spark session and running independent jobs concurrently."""

from __future__ import annotations

import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Only applies when Python launches the JVM. In local mode, the driver also holds the executors' data.
    "spark.driver.memory": "6g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join for partitions up to this size to avoid sorting IDs with a long common prefix.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A single job or micro-batch uses more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The JVM does not JIT-compile methods above this size, so wide plans run faster without whole-stage codegen.
CODEGEN_METHOD_LIMIT_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the launcher's setting."""
    builder = SparkSession.builder.appName("doorstep").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def distribute_package(spark: SparkSession) -> None:
    """Zip and distribute this package so executors can import it without installing it. Runs once per session."""
    archive_path = (
        Path(SparkFiles.getRootDirectory())
        / spark.sparkContext.applicationId
        / "doorstep.zip"
    )
    if archive_path.exists():
        return
    archive_path.parent.mkdir(parents=True, exist_ok=True)
    package_dir = Path(__file__).parent
    with zipfile.ZipFile(archive_path, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    spark.sparkContext.addPyFile(str(archive_path))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run ``jobs`` concurrently so small stages do not leave executors idle. Return results in input order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
