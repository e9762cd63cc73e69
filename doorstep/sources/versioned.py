"""Versioned job outputs with atomic commits.

Each write goes to a new numbered subdirectory and is committed once its ``_SUCCESS`` marker exists.
Readers therefore never see a partial write, a job can read a table while replacing it, and nothing is ever
deleted. Versions not listed by ``current`` are safe to remove; reads fail if a required version is missing.
Concurrent writers are not supported.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, element_at, rank, split
from pyspark.sql.types import StructType

from doorstep.operators.skew import broadcast_if_small
from doorstep.session import run_concurrently
from doorstep.sources import hadoop

log = logging.getLogger(__name__)

FOLD_WIDTH = 8
_VERSION_PATH_PATTERN = re.compile(r"/(\d{10})-(?:full|changes-since-(\d+))$")


class Version(NamedTuple):
    """A write covering versions ``since`` through ``number``; ``since=0`` marks a full snapshot."""

    number: int
    since: int
    path: str

    @property
    def span(self) -> int:
        return self.number - self.since + 1


class VersionedFolder:
    """Format-independent storage for the numbered versions of one output."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        # After its first write, this instance is the only writer and can cache versions to skip directory listings.
        self._written: list[Version] = []

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._written) or any(map(self._is_complete, self._newest_first()))

    def current(self) -> list[Version]:
        """Return the versions required to read the output: the latest full snapshot followed by its deltas."""
        if self._written:
            return self._written
        active_versions: list[Version] = []
        for version in self._newest_first():
            if (
                not active_versions or version.number == active_versions[0].since - 1
            ) and self._is_complete(version):
                active_versions.insert(0, version)
        if not active_versions:
            raise FileNotFoundError(
                f"Nothing has been completely written to {self.folder}"
            )
        if active_versions[0].since:
            raise FileNotFoundError(
                f"{self.folder} lacks version {active_versions[0].since - 1}, on which later ones build"
            )
        return active_versions

    def _publish(self, save: Callable[[str], None], since: int = 0) -> None:
        """Call ``save`` with a new version path. Version numbers are never reused, even after an interrupted write."""
        retained_versions = (
            [version for version in self.current() if version.number < since]
            if since
            else []
        )
        next_number = (
            max(
                (version.number for version in self._written or self._newest_first()),
                default=0,
            )
            + 1
        )
        path = f"{self.folder}/{next_number:010d}-{f'changes-since-{since}' if since else 'full'}"
        self._written = []
        save(path)
        self._written = [*retained_versions, Version(next_number, since, path)]
        log.info("Wrote %s", path)

    def _is_complete(self, version: Version) -> bool:
        return bool(hadoop.find(self.spark, version.path, "_SUCCESS"))

    def _newest_first(self) -> list[Version]:
        matches = filter(
            None,
            map(
                _VERSION_PATH_PATTERN.search, hadoop.find(self.spark, self.folder, "*")
            ),
        )
        return sorted(
            (Version(int(m[1]), int(m[2] or 0), self.folder + m[0]) for m in matches),
            reverse=True,
        )


class VersionedModel(VersionedFolder):
    """A saved Spark ML pipeline."""

    def replace(self, model: PipelineModel) -> None:
        def save(folder: str) -> None:
            model.save(folder)
            hadoop.touch(self.spark, f"{folder}/_SUCCESS")

        self._publish(save)

    def read(self) -> PipelineModel:
        return PipelineModel.load(self.current()[0].path)


class VersionedTable(VersionedFolder):
    """A Parquet table that supports full overwrites and, given a non-null ``key``, upserts."""

    def __init__(
        self, spark: SparkSession, folder: str, key: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, folder)
        self.key = list(key)
        self._schema: StructType | None = None

    def replace(self, rows: DataFrame) -> None:
        self._write(rows, since=0)

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, replacing all stored rows with matching keys. This operation is idempotent.

        Only ``rows`` are written. Recent versions are compacted to keep reads cheap. To limit write amplification,
        an older version is compacted only once it has been followed by at least as many updates as it covers.
        """
        self._write(rows, since=self.current()[-1].number + 1 if self.exists() else 0)
        base, *deltas = self.current()[-FOLD_WIDTH:]
        if len(deltas) == FOLD_WIDTH - 1 and base.span <= sum(
            version.span for version in deltas
        ):
            self._write(self._combined(base, *deltas), base.since)

    def read(self) -> DataFrame:
        return self._combined(*self.current())

    def _combined(self, base: Version, *deltas: Version) -> DataFrame:
        base_df = self._scan(base)
        if not deltas:
            return base_df
        if not self.key:
            raise ValueError(
                f"{self.folder} has been updated by key, so the key is needed to read it"
            )
        changes_df = self._scan(*deltas)
        version = element_at(split("_metadata.file_path", "/"), -2)
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("_version"))
        )
        latest_df = (
            changes_df.withColumn("_version", version)
            .withColumn("_age", version_rank)
            .filter("_age = 1")
        )
        unchanged_df = base_df.join(
            broadcast_if_small(changes_df.select(*self.key).distinct()),
            self.key,
            "left_anti",
        )
        return unchanged_df.select(*base_df.columns).union(
            latest_df.select(*base_df.columns)
        )

    def _write(self, rows: DataFrame, since: int) -> None:
        self._publish(
            rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet,
            since,
        )
        self._schema = rows.schema

    def _scan(self, *versions: Version) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*(version.path for version in versions))


def publish_table(rows: DataFrame, folder: str) -> DataFrame:
    """Replace the table in ``folder`` with ``rows`` and return a DataFrame that reads the new version."""
    table = VersionedTable(rows.sparkSession, folder)
    table.replace(rows)
    return table.read()


def publish_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Publish ``tables`` concurrently to ``<folder>/<name>`` and return the published DataFrames by name."""
    write_jobs = (
        partial(publish_table, df, f"{folder}/{name}") for name, df in tables.items()
    )
    return dict(
        zip(
            tables,
            run_concurrently(next(iter(tables.values())).sparkSession, *write_jobs),
        )
    )
