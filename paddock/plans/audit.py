"""A refresh that audits every new table before it goes live."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.datasets import SPECS, to_processed
from paddock.sources.feed import read_raw
from paddock.sources.lake import Lake, read_whole_files, read_whole_snapshot, stage_snapshot
from paddock.sources.schemas import DATASETS
from paddock.versions import VersionedTable

# The columns of processed tables that refer to another table's id.
PARENTS = {"circuit_id": "circuits", "race_id": "races", "driver_id": "drivers", "constructor_id": "constructors"}


def bad_row_counts(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """How many rows a table has, and how many refer to something missing or to nothing.

    Rows are counted for each combination of their references first, so that
    the joins with parents see each combination once, however many rows share it.
    """
    references = [c for c in PARENTS if c in tables[name].columns and PARENTS[c] != name]
    rows = tables[name].groupBy(*references).agg(F.count(F.lit(1)).alias("_rows"))
    for column in references:
        known = tables[PARENTS[column]].select(column).distinct().withColumn(f"_has_{column}", F.lit(True))
        rows = rows.join(known, column, "left")
    missing = reduce(lambda a, b: a | b, [F.col(f"_has_{c}").isNull() for c in references], F.lit(False))
    total = lambda counted: F.coalesce(F.sum(counted), F.lit(0)).cast("long")
    return rows.agg(total(F.col("_rows")).alias("row_count"), total(F.when(missing, F.col("_rows"))).alias("bad_rows"))


def audited_refresh(spark: SparkSession, lake: Lake, data_source: str = "refresh", max_bad_share: float = 0.001,
                    load_time: dt.datetime | None = None) -> DataFrame:
    """Load all raw tables, and publish those that have rows and few enough bad ones.

    Everything is loaded and audited before the first table changes. A table
    that fails keeps its last good version, and a load that stops midway leaves
    all tables as they were. Returns one row for each table: its delivered and
    bad rows, whether it was published, and the source of the version now live.
    """
    at = load_time or dt.datetime.now(dt.timezone.utc)
    stores = {name: VersionedTable(spark, lake.processed_path(name)) for name in DATASETS}
    staged: dict[str, str] = {}
    try:
        for name in DATASETS:
            raw = read_raw(spark, lake.raw, name, lake.raw_layout)
            staged[name] = stage_snapshot(to_processed(name, raw, data_source, at), stores[name].path,
                                          SPECS[name].partition_by)
        tables = {name: read_whole_files(spark, stores[name].folder(staged[name]), SPECS[name].schema,
                                         SPECS[name].partition_by, [c for c in SPECS[name].schema.names if c in PARENTS])
                  for name in DATASETS}
        audits = {name: bad_row_counts(name, tables).first() for name in DATASETS}
    except Exception:
        for name, version in staged.items():
            stores[name].discard(version)
        raise
    report = []
    for name, (rows, bad) in audits.items():
        passed = rows > 0 and bad <= max_bad_share * rows
        if passed:
            stores[name].publish(staged[name])
        else:
            stores[name].discard(staged[name])
        live = read_whole_snapshot(spark, stores[name].path, SPECS[name].schema,
                                   SPECS[name].partition_by, ["data_source"]).first()
        report.append((name, rows, bad, passed, live.data_source if live else None))
    return spark.createDataFrame(report, "table_name string, row_count long, bad_rows long, published boolean, "
                                         "live_source string")


# --- reference SQL (DuckDB, over the raw feed tables as views) ---------------

def _audit_sql(name: str, references: dict[str, str]) -> str:
    bad = " OR ".join(f"x.{column} IS NULL OR x.{column} NOT IN (SELECT {column} FROM {parent})"
                      for column, parent in references.items()) or "false"
    return (f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
            f"CAST(count(CASE WHEN {bad} THEN 1 END) AS BIGINT) AS bad_rows FROM {name} x")


_RACE, _DRIVER = {"raceId": "races"}, {"driverId": "drivers"}
_TEAM = {"constructorId": "constructors"}

_AUDITS = "\nUNION ALL\n".join(_audit_sql(name, references) for name, references in (
    ("circuits", {}), ("races", {"circuitId": "circuits"}), ("constructors", {}), ("drivers", {}),
    ("results", _RACE | _DRIVER | _TEAM), ("pit_stops", _RACE | _DRIVER), ("lap_times", _RACE | _DRIVER),
    ("qualifying", _RACE | _DRIVER | _TEAM)))

AUDITED_REFRESH_SQL = f"""
SELECT *, row_count > 0 AND bad_rows <= 0.001 * row_count AS published,
       CASE WHEN row_count > 0 AND bad_rows <= 0.001 * row_count THEN 'refresh' ELSE '' END AS live_source
FROM ({_AUDITS}) a
"""
