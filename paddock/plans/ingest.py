"""Loads from the raw zone into the processed zone, and the full refresh.

Every load reads one raw dataset with its fixed schema, projects it into
its processed shape with lineage columns, replaces the processed table
(never appends) and reads the written table back. Nothing is dropped,
merged or deduplicated on the way. A failing load raises, which stops a
multi-load run at that step; rerunning replaces each table again, so a run
restarted after a stop ends with one clean load per table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.datasets import SPECS, to_processed
from paddock.plans.marts import (build_constructor_standings, build_driver_standings,
                                 build_race_results)
from paddock.sources.feed import read_raw
from paddock.sources.lake import Lake, read_whole_snapshot, write_snapshot
from paddock.sources.schemas import DATASETS


def load_dataset(spark: SparkSession, lake: Lake, name: str, data_source: str = "",
                 load_time: dt.datetime | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Load one raw dataset into its processed table and return the written rows, with all columns or those named."""
    raw = read_raw(spark, lake.raw, name, lake.raw_layout)
    path = lake.processed_path(name)
    write_snapshot(to_processed(name, raw, data_source, load_time), path,
                   SPECS[name].partition_by)
    return read_whole_snapshot(spark, path, SPECS[name].schema, SPECS[name].partition_by, columns)


def ingest_circuits(spark: SparkSession, lake: Lake, data_source: str = "",
                    load_time: dt.datetime | None = None) -> DataFrame:
    """Circuits: CSV with a header; lat/lng/alt become latitude/longitude/altitude."""
    return load_dataset(spark, lake, "circuits", data_source, load_time)


def ingest_races(spark: SparkSession, lake: Lake, data_source: str = "",
                 load_time: dt.datetime | None = None) -> DataFrame:
    """Races: CSV with a header; date and time merge into race_timestamp;
    the table has one folder per season."""
    return load_dataset(spark, lake, "races", data_source, load_time)


def ingest_constructors(spark: SparkSession, lake: Lake, data_source: str = "",
                        load_time: dt.datetime | None = None) -> DataFrame:
    """Teams: JSON Lines."""
    return load_dataset(spark, lake, "constructors", data_source, load_time)


def ingest_drivers(spark: SparkSession, lake: Lake, data_source: str = "",
                   load_time: dt.datetime | None = None) -> DataFrame:
    """Drivers: JSON Lines with a nested name, flattened to one full name."""
    return load_dataset(spark, lake, "drivers", data_source, load_time)


def ingest_results(spark: SparkSession, lake: Lake, data_source: str = "",
                   load_time: dt.datetime | None = None) -> DataFrame:
    """Results: JSON Lines; statusId is not kept; one folder per race."""
    return load_dataset(spark, lake, "results", data_source, load_time)


def ingest_pit_stops(spark: SparkSession, lake: Lake, data_source: str = "",
                     load_time: dt.datetime | None = None) -> DataFrame:
    """Pit stops: multi-line JSON arrays."""
    return load_dataset(spark, lake, "pit_stops", data_source, load_time)


def ingest_lap_times(spark: SparkSession, lake: Lake, data_source: str = "",
                     load_time: dt.datetime | None = None) -> DataFrame:
    """Lap times: many header-less CSV split files read as one table."""
    return load_dataset(spark, lake, "lap_times", data_source, load_time)


def ingest_qualifying(spark: SparkSession, lake: Lake, data_source: str = "",
                      load_time: dt.datetime | None = None) -> DataFrame:
    """Qualifying: several multi-line JSON split files read as one table."""
    return load_dataset(spark, lake, "qualifying", data_source, load_time)


def table_row_count(df: DataFrame, name: str) -> DataFrame:
    """(table_name, row_count) of a written table, as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count")


def ingest_all(spark: SparkSession, lake: Lake, data_source: str = "",
               load_time: dt.datetime | None = None) -> DataFrame:
    """Refresh all eight processed tables under one source label and load time.

    Returns one row per table with the written table's row count.
    """
    at = load_time or dt.datetime.now(dt.timezone.utc)
    counts = [table_row_count(load_dataset(spark, lake, name, data_source, at, SPECS[name].schema.names[:1]), name)
              for name in DATASETS]
    return reduce(DataFrame.unionByName, counts)


def lake_full_refresh(spark: SparkSession, lake: Lake, data_source: str = "",
                      load_time: dt.datetime | None = None) -> DataFrame:
    """Load every raw table, then rebuild race results and both standings.

    The standings are built from the race_results table as written, so the
    presentation zone is consistent with itself. Any failing step raises.
    """
    at = load_time or dt.datetime.now(dt.timezone.utc)
    loads = ingest_all(spark, lake, data_source, at)
    built = [table_row_count(build_race_results(spark, lake, at), "race_results"),
             table_row_count(build_driver_standings(spark, lake), "driver_standings"),
             table_row_count(build_constructor_standings(spark, lake), "constructor_standings")]
    return reduce(DataFrame.unionByName, [loads, *built])
