"""A keyed table kept current by a streaming query, without a table format.

Each micro-batch adds a small version that holds the new rows of its keys and is
published in one step. The table's rows are the newest of each key, so a batch
replayed after a stop, before or after it was published, changes nothing. From
time to time the versions are merged into one. Names of versions tell the query
that keeps the table: one started with another checkpoint is refused, since it
would know only part of the keys' history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.versions import VersionedTable

MERGE_AFTER = 16


def _current(versions: list[str]) -> list[str]:
    """The versions that hold the table's state: the newest merged one and all changes since."""
    merged = [i for i, v in enumerate(versions) if v.split("-")[1] == "merged"]
    return versions[merged[-1]:] if merged else versions


def upsert_into(path: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that puts each batch's rows in place of those with equal keys."""
    path = path.rstrip("/")
    own: list[str] = []  # versions that this run wrote

    def add(table: VersionedTable, rows: DataFrame, kind: str, query: str) -> None:
        version = table.new_version(f"{kind}-{query}")
        rows.write.parquet(table.folder(version))
        table.publish(version)
        own.append(version)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        table = VersionedTable(spark, path)
        if any(query not in version for version in table.published()):
            raise ValueError(f"{path} is not kept by this query: go on with the checkpoint that it "
                             "was made with, or choose a new table path")
        add(table, batch, "changes", query)
        current = _current(table.published())
        if len(current) > MERGE_AFTER:
            add(table, read_current(spark, path, batch.schema, keys), "merged", query)
            # Readers may still be at the versions just merged, but at none before them.
            for version in [v for v in own if v < current[0]]:
                table.discard(version)
                own.remove(version)
    return upsert


def read_current(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The table's rows, one for each key; none before the first batch."""
    table = VersionedTable(spark, path.rstrip("/"))
    versions = _current(table.published())
    if not versions:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*map(table.folder, versions))
    if len(versions) == 1:
        return rows
    age = F.regexp_extract("_metadata.file_path", "/_versions/([0-9]+)-", 1)
    others = [c for c in schema.names if c not in keys]
    newest = rows.withColumn("_age", age).groupBy(*keys).agg(F.max_by(F.struct(*others), "_age").alias("_row"))
    return newest.select(*[c if c in keys else F.col(f"_row.{c}").alias(c) for c in schema.names])
