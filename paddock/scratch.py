"""Intermediate tables of one run, kept in the cluster's shared checkpoint folder.

A job that reads a costly result more than once, or that loops, writes it here
and reads it back: lineage is cut, every executor sees the files, and losing an
executor costs only the tasks it was running. Shuffle files of a table's job go
as soon as the table is written, not when the driver next collects its garbage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.session import new_scratch_path

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchTables:
    """A fresh folder for the tables of one run; only these are ever dropped."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = new_scratch_path(spark, label)
        self._made: dict[str, str] = {}
        self._serial = 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read from the written files."""
        self._serial += 1
        path = f"{self.path}/{name}-{self._serial}"
        before = self.spark.conf.get(CLEANUP, "false")
        self.spark.conf.set(CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(CLEANUP, before)
        self._made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``keep``, then delete the table this run last kept under ``name``."""
        old = self._made.get(name)
        kept = self.keep(df, name)
        if old:
            self._delete(old)
        return kept

    def finish(self, df: DataFrame) -> DataFrame:
        """Keep ``df`` as the run's result, in a folder of its own, and delete all tables of this run."""
        result = ScratchTables(self.spark, "result").keep(df, "table")
        self.clear()
        return result

    def clear(self) -> None:
        """Delete all tables of this run; none of them may be read any more."""
        self._delete(self.path)
        self._made = {}

    def _delete(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        target.getFileSystem(conf).delete(target, True)
