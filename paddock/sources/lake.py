"""The three lake zones and the snapshot writer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paddock.sources.folders import has_plain_folders, read_chosen_folders, read_folders, write_folders
from paddock.versions import VersionedTable, live_folder, path_exists

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class Lake:
    """Paths of the raw, processed and presentation zones.

    ``raw_layout`` says how the raw zone is laid out (see ``sources.feed``).
    All paths are Hadoop-compatible URIs chosen by the caller.
    """

    raw: str
    processed: str
    presentation: str
    raw_layout: str = "delivery"

    def processed_path(self, name: str) -> str:
        return f"{self.processed.rstrip('/')}/{name}"

    def presentation_path(self, name: str) -> str:
        return f"{self.presentation.rstrip('/')}/{name}"


def _dealt_out(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows by key, in as many tasks as a shuffle has: many folders take long to write, however small."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def stage_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a version of a table that no reader sees yet; return the version's name.

    With ``partition_by`` the version gets one folder per key value. Rows are
    first dealt out by that key, so that each folder is written by one task:
    keys are races or seasons, none of which is large. A write that fails leaves
    nothing behind.
    """
    table = VersionedTable(df.sparkSession, path.rstrip("/"))
    version = table.new_version()
    if partition_by:
        df = _dealt_out(df, partition_by)
    try:
        if has_plain_folders(df.sparkSession, table.path, df.schema, partition_by):
            write_folders(df, table.folder(version), partition_by)
        else:
            df.write.partitionBy(*partition_by).parquet(table.folder(version))
    except Exception:
        table.discard(version)
        raise
    return version


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a table with ``df``: the whole table, never appended to.

    The table changes in one step once all files are written, so partitions
    absent from the new data disappear too, and a failed write changes nothing.
    Earlier versions stay for those who still read them.
    """
    version = stage_snapshot(df, path, partition_by)
    VersionedTable(df.sparkSession, path.rstrip("/")).publish(version)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Put ``df`` in place of the partitions whose keys it holds; files of all others stay as they are."""
    (_dealt_out(df, partition_by).write.mode("overwrite").partitionBy(*partition_by)
     .option("partitionOverwriteMode", "dynamic").parquet(live_folder(df.sparkSession, path)))


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table as it is now; a later ``write_snapshot`` does not disturb the reader.

    Passing the schema keeps partition columns at their declared type and
    position instead of Spark's inferred type, and lets an empty table read
    as zero rows.
    """
    return read_files(spark, live_folder(spark, path) or path, schema)


def read_whole_snapshot(spark: SparkSession, path: str, schema: T.StructType,
                        partition_by: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """Like ``read_snapshot``, for jobs that need the rows of all partitions, with all columns or those named."""
    return read_whole_files(spark, live_folder(spark, path) or path, schema, partition_by, columns)


def read_chosen_snapshot(chosen: DataFrame, path: str, schema: T.StructType, key: str) -> DataFrame:
    """The rows of a table with one folder per ``key`` whose key is among those of ``chosen``, each once."""
    spark = chosen.sparkSession
    folder = live_folder(spark, path) or path
    if path_exists(spark, folder) and has_plain_folders(spark, folder, schema, [key]):
        return read_chosen_folders(chosen, folder, schema, key)
    return read_files(spark, folder, schema).join(chosen.select(key).distinct(), key, "left_semi").select(*schema.names)


def read_whole_files(spark: SparkSession, folder: str, schema: T.StructType,
                     partition_by: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """Like ``read_files``, for jobs that need the rows of all partitions, with all columns or those named."""
    if len(partition_by) == 1 and path_exists(spark, folder) and has_plain_folders(spark, folder, schema, partition_by):
        return read_folders(spark, folder, schema, partition_by[0], columns)
    rows = read_files(spark, folder, schema)
    return rows if columns is None else rows.select(*columns)


def read_files(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a folder of Parquet files, listing it with a few tasks for each core.

    By default Spark starts a task for nearly every partition folder, which takes
    far longer than looking into it.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        return reader.parquet(folder)
    finally:
        spark.conf.set(LISTING_TASKS, before)
