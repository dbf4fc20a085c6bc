"""Stored tables that are replaced as a whole, one by one or several together.

A release is a folder that holds one version of every table. It counts once its marker file exists,
and that is written last, so readers see all tables of one refresh or all of the one before, also
while a refresh is running or after it has failed. Earlier releases stay until somebody deletes them,
but for those of a ``Publisher``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from urbanpulse.sources.fs import create_file, exists, list_files, remove_folder

MARKER = "_RELEASED"
TABLE = "table"


class NothingReleased(FileNotFoundError):
    """The folder holds no complete release."""


def _releases(spark: SparkSession, folder: str) -> list[str]:
    return [x for x in list_files(spark, folder, include_folders=True)
            if x.rsplit("/", 1)[-1].startswith("release-")]


def start_release(spark: SparkSession, folder: str) -> str:
    """The folder for the tables of a new release, later by name than all others."""
    last = max((int(x.rsplit("/", 1)[-1].split("-")[1]) for x in _releases(spark, folder)), default=0)
    return f"{folder.rstrip('/')}/release-{last + 1:08d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, release: str) -> None:
    """Makes a release, whose tables are all written, the current one."""
    create_file(spark, f"{release}/{MARKER}")


def current_release(spark: SparkSession, folder: str) -> str:
    for release in reversed(_releases(spark, folder)):
        if exists(spark, f"{release}/{MARKER}"):
            return release
    raise NothingReleased(folder)


def released_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables of the current release by name."""
    paths = list_files(spark, current_release(spark, folder), include_folders=True)
    names = {x.rsplit("/", 1)[-1]: x for x in paths}
    return {name: spark.read.parquet(path) for name, path in names.items()
            if not name.startswith(("_", "."))}


def replace_table(rows: DataFrame, folder: str) -> str:
    """Makes ``rows`` the whole content of the table in ``folder``; returns the release.

    They may come from that table itself. If writing fails, the table stays as it was.
    """
    release = start_release(rows.sparkSession, folder)
    rows.write.parquet(f"{release}/{TABLE}")
    publish(rows.sparkSession, release)
    return release


def current_table(spark: SparkSession, folder: str) -> DataFrame:
    """The present content of a table written by ``replace_table``."""
    return spark.read.parquet(f"{current_release(spark, folder)}/{TABLE}")


class Publisher:
    """Replaces one table again and again, as a stream does with every micro-batch.

    Of the releases that it made itself the last ``keep`` stay, for readers that are still at them.
    """

    def __init__(self, folder: str, keep: int = 10):
        self.folder, self.keep, self._made = folder, keep, []

    def __call__(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self._made.append(replace_table(rows, self.folder))
        while len(self._made) > self.keep:
            remove_folder(rows.sparkSession, self._made.pop(0))
