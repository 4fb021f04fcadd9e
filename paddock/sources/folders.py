"""Writing and reading tables with very many small folders, such as one for each race.

On a disk or a mounted share, Hadoop starts a process for each file and folder it
makes, to set its permissions, wherever its native library is missing. With a few
rows in a folder that takes far longer than writing them. There the tasks write
the files themselves, in the layout that Spark reads as a partitioned table.
Likewise Spark copies all Hadoop settings for each file it opens, so a job that
needs the whole table has its tasks open the files themselves.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
BATCH_ROWS = 10_000


def _file(spark: SparkSession, path: str):
    """The file system of a path and the path in its terms."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def _local(spark: SparkSession, path: str) -> str:
    """The path as Python's own functions take it."""
    files, target = _file(spark, path)
    return files.makeQualified(target).toUri().getPath()


def has_plain_folders(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> bool:
    """Whether ``path`` is on a disk or mounted share and the keys are whole numbers."""
    return (bool(keys) and _file(spark, path)[0].getUri().getScheme() == "file"
            and all(isinstance(schema[key].dataType, T.IntegralType) for key in keys))


def write_folders(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write a new table with one folder, holding one file, for each combination of keys.

    All rows of a combination must lie in one partition of ``df``. A file gets its
    name once it is whole, so a task that runs again replaces what it wrote before.
    """
    keys = list(keys)
    files, target = _file(df.sparkSession, path)
    files.mkdirs(target)
    root = _local(df.sparkSession, path)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, writer, unnamed, folder = None, None, "", ""
        written = 0

        def close() -> None:
            if writer:
                writer.close()
                os.replace(unnamed, f"{folder}/part-0.parquet")

        for batch in batches:
            if not batch.num_rows:
                continue
            values = [batch.column(key) for key in keys]
            rows = batch.drop_columns(keys)
            new = np.zeros(batch.num_rows, bool)
            new[0] = True
            for column in values:
                known, number = column.is_valid().to_numpy(False), column.fill_null(0).to_numpy(False)
                new[1:] |= (known[1:] != known[:-1]) | (number[1:] != number[:-1])
            starts = np.flatnonzero(new)
            for start, end in zip(starts, np.append(starts[1:], batch.num_rows)):
                key = [column[int(start)].as_py() for column in values]
                if key != current:
                    close()
                    current, written = key, written + 1
                    folder = "/".join([root, *[f"{k}={NO_VALUE if v is None else v}" for k, v in zip(keys, key)]])
                    os.makedirs(folder, exist_ok=True)
                    unnamed = f"{folder}/.{uuid.uuid4().hex}"
                    # For a few rows, dictionaries and statistics cost more than they save.
                    writer = pq.ParquetWriter(unnamed, rows.schema, store_schema=False, use_dictionary=False,
                                              write_statistics=False)
                writer.write_batch(rows.slice(start, end - start))
        close()
        yield pa.record_batch([pa.array([written], pa.int64())], names=["folders"])

    df.sortWithinPartitions(*keys).mapInArrow(store, "folders long").agg({"folders": "sum"}).first()


def read_folders(spark: SparkSession, path: str, schema: T.StructType, key: str,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """All rows of a table with one folder for each value of ``key``, with all columns or those named.

    Each task lists the folders and reads its share of them. Neither a filter on the
    key nor a later choice of columns saves reading here: jobs that need few folders
    name them to ``read_chosen_folders``, and those that need few columns name them.
    """
    root, tasks = _local(spark, path), 4 * spark.sparkContext.defaultParallelism

    def share_of(task: int) -> Iterator[str]:
        return (folder for folder in os.listdir(root)
                if folder.startswith(f"{key}=") and zlib.crc32(folder.encode()) % tasks == task)

    # Made from an RDD, as its size is unknown to Spark: a range of few numbers would pass for a small table.
    shares = spark.createDataFrame(spark.sparkContext.parallelize([(i,) for i in range(tasks)], tasks), "share long")
    return _read(shares, share_of, root, schema, key, columns)


def read_chosen_folders(chosen: DataFrame, path: str, schema: T.StructType, key: str,
                        columns: Sequence[str] | None = None) -> DataFrame:
    """Like ``read_folders``, for the rows whose ``key`` is among those of ``chosen``.

    Tasks open these folders by name, so the others are not even listed.
    """
    spark = chosen.sparkSession
    root = _local(spark, path)

    def named(value: int) -> list[str]:
        return [f"{key}={value}"] if os.path.isdir(f"{root}/{key}={value}") else []

    values = chosen.select(F.col(key).cast("long")).where(F.col(key).isNotNull()).distinct()
    return _read(values.repartition(4 * spark.sparkContext.defaultParallelism, key), named, root, schema, key, columns)


def _read(numbers: DataFrame, folders_of: Callable[[int], Iterable[str]], root: str, schema: T.StructType, key: str,
          columns: Sequence[str] | None) -> DataFrame:
    """The rows in the folders below ``root`` that ``folders_of`` names for each of the numbers."""
    wanted = schema.names if columns is None else list(columns)
    # Rows are counted by what is read of them, so at least one column is.
    inside = [name for name in wanted if name != key] or [name for name in schema.names if name != key][:1]

    def stored(number: int) -> Iterator[tuple[int | None, pa.RecordBatch]]:
        for folder in folders_of(number):
            value = folder.partition("=")[2]
            for name in os.listdir(f"{root}/{folder}"):
                if name.endswith(".parquet") and name[0] not in "._":
                    with pq.ParquetFile(f"{root}/{folder}/{name}", coerce_int96_timestamp_unit="us") as file:
                        for batch in file.iter_batches(BATCH_ROWS, columns=inside, use_threads=False):
                            yield None if value == NO_VALUE else int(value), batch

    def with_zone(part: pa.RecordBatch) -> pa.RecordBatch:
        """Times in UTC; Spark's own files hold them without a zone."""
        for i, field in enumerate(part.schema):
            if pa.types.is_timestamp(field.type) and field.type.tz is None:
                part = part.set_column(i, field.name, part.column(i).cast(pa.timestamp("us", "UTC")))
        return part

    def joined(parts: list[tuple[int | None, pa.RecordBatch]]) -> pa.RecordBatch:
        # Files may differ in which columns they say are never null.
        rows = pa.concat_tables([pa.Table.from_batches([part]) for _, part in parts], promote_options="default")
        rows = rows.combine_chunks().to_batches()[0]
        number = pa.array([value for value, _ in parts], pa.int64())
        part_of = np.repeat(np.arange(len(parts)), [part.num_rows for _, part in parts])
        return pa.record_batch([*[rows.column(name) for name in inside], number.take(pa.array(part_of))],
                               names=[*inside, key])

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            for number in batch.column(0).to_pylist():
                for value, part in stored(number):
                    if part.num_rows:
                        waiting.append((value, with_zone(part)))
                        rows += part.num_rows
                    if rows >= BATCH_ROWS:
                        yield joined(waiting)
                        waiting, rows = [], 0
        if waiting:
            yield joined(waiting)

    types = T.StructType([schema[name] for name in inside]).add(key, T.LongType())
    return numbers.mapInArrow(load, types).select(*[F.col(name).cast(schema[name].dataType) for name in wanted])
