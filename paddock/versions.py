"""Tables that change by publishing a version, so that readers never see one half written.

A version's files lie in ``<table>/_versions/<name>``. An empty file of the same
name in ``<table>/_published`` makes it live: creating it is the one step that
readers notice, in every store that Spark writes to. A write that stops earlier
leaves the table as it was. Names begin with a number and sort by age.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def _file(spark: SparkSession, path: str):
    """The file system of a path and the path in its terms."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    store, target = _file(spark, path)
    return store.exists(target)


@dataclass(frozen=True)
class VersionedTable:
    """The versions of the table at ``path``."""

    spark: SparkSession
    path: str

    def published(self) -> list[str]:
        """Names of the live versions, oldest first."""
        store, marks = _file(self.spark, f"{self.path}/_published")
        return sorted(mark.getPath().getName() for mark in store.listStatus(marks)) if store.exists(marks) else []

    def folder(self, version: str) -> str:
        return f"{self.path}/_versions/{version}"

    def new_version(self, label: str = "full") -> str:
        """A name that follows all published ones, for a version still to be written."""
        last = self.published()[-1:]
        return f"{int(last[0].split('-')[0]) + 1 if last else 1:012d}-{label}-{uuid.uuid4().hex[:8]}"

    def publish(self, version: str) -> None:
        store, mark = _file(self.spark, f"{self.path}/_published/{version}")
        store.create(mark, False).close()

    def discard(self, version: str) -> None:
        """Delete a version that the caller wrote itself in this run, its mark first."""
        for part in (f"{self.path}/_published/{version}", self.folder(version)):
            store, target = _file(self.spark, part)
            store.delete(target, True)


def live_folder(spark: SparkSession, path: str) -> str | None:
    """Where a table's current files lie: its newest version, or the folder itself if it has none.

    None if there is no table.
    """
    table = VersionedTable(spark, path.rstrip("/"))
    versions = table.published()
    if versions:
        return table.folder(versions[-1])
    return path if path_exists(spark, path) and not path_exists(spark, f"{table.path}/_versions") else None
