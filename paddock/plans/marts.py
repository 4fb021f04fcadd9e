"""Presentation tables: the wide race-results table and season standings.

``race_results`` joins each result to its race, circuit, driver and team.
All four joins are inner, as a results page shows only fully known entries:
a result with an unknown race, circuit, driver or team is left out, and a
lookup key delivered twice multiplies its rows. Standings group those rows
by name and season and rank them by points, then wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.columns import load_time_column
from paddock.operators.ranking import competition_rank, points_and_wins
from paddock.plans.datasets import SPECS, to_processed
from paddock.sources.feed import Feed
from paddock.sources.lake import Lake, read_snapshot, read_whole_snapshot, write_snapshot

RACE_RESULTS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in (
    ("race_year", T.IntegerType()), ("race_name", T.StringType()),
    ("race_date", T.TimestampType()), ("circuit_location", T.StringType()),
    ("driver_name", T.StringType()), ("driver_number", T.IntegerType()),
    ("driver_nationality", T.StringType()), ("team", T.StringType()),
    ("grid", T.IntegerType()), ("fastest_lap_speed", T.FloatType()),
    ("race_time", T.StringType()), ("points", T.FloatType()),
    ("position", T.IntegerType()), ("created_date", T.TimestampType()))])

DRIVER_STANDINGS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in (
    ("race_year", T.IntegerType()), ("driver_name", T.StringType()),
    ("driver_nationality", T.StringType()), ("team", T.StringType()),
    ("total_points", T.DoubleType()), ("wins", T.LongType()), ("rank", T.IntegerType()))])

CONSTRUCTOR_STANDINGS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in (
    ("race_year", T.IntegerType()), ("team", T.StringType()),
    ("total_points", T.DoubleType()), ("wins", T.LongType()), ("rank", T.IntegerType()))])

# What race results take from the processed results.
RESULT_COLUMNS = ("race_id", "driver_id", "constructor_id", "grid", "fastest_lap_speed", "time", "points", "position")

DRIVER_KEYS = ("race_year", "driver_name", "driver_nationality", "team")
CONSTRUCTOR_KEYS = ("race_year", "team")


def race_lookup(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Each race with its season, name, start and circuit location."""
    r = races.select("race_id", "circuit_id", F.col("name").alias("race_name"), "race_year",
                     F.col("race_timestamp").alias("race_date"))
    c = circuits.select(F.col("circuit_id").alias("c_circuit_id"),
                        F.col("location").alias("circuit_location"))
    return (r.join(c, r.circuit_id == c.c_circuit_id, "inner")
            .select("race_id", "race_name", "race_year", "race_date", "circuit_location"))


def race_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                 drivers: DataFrame, constructors: DataFrame,
                 created_at: dt.datetime | None = None) -> DataFrame:
    """The 14-column race-results table from the processed tables.

    The two small lookups (race and circuit) are joined first; the fact
    table then meets three dimension tables on their ids. Spark picks a
    broadcast hash join for a side only when its measured size is under the
    broadcast threshold, and adaptive execution re-plans (and splits skewed
    keys, such as a driver holding many results) at run time.
    """
    res = results.select(*RESULT_COLUMNS).withColumnRenamed("time", "race_time")
    lookup = race_lookup(races, circuits).withColumnRenamed("race_id", "l_race_id")
    drv = drivers.select(F.col("driver_id").alias("d_driver_id"),
                         F.col("name").alias("driver_name"),
                         F.col("number").alias("driver_number"),
                         F.col("nationality").alias("driver_nationality"))
    con = constructors.select(F.col("constructor_id").alias("c_constructor_id"),
                              F.col("name").alias("team"))
    joined = (res.join(lookup, res.race_id == lookup.l_race_id, "inner")
              .join(drv, res.driver_id == drv.d_driver_id, "inner")
              .join(con, res.constructor_id == con.c_constructor_id, "inner"))
    return joined.select(
        "race_year", "race_name", "race_date", "circuit_location", "driver_name",
        "driver_number", "driver_nationality", "team", "grid", "fastest_lap_speed",
        "race_time", "points", "position",
        load_time_column(created_at).alias("created_date"))


def standings(race_results_df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Season standings over any grouping: total points, wins and rank.

    The aggregate runs partial-then-final (map-side combine), so a hot key
    is reduced before the shuffle; the rank window then sees one row per
    competitor, partitioned by season.
    """
    agg = race_results_df.groupBy(*keys).agg(*points_and_wins())
    return competition_rank(agg, ["race_year"], ["total_points", "wins"])


def driver_standings(race_results_df: DataFrame) -> DataFrame:
    """One row per season, driver name, nationality and team."""
    return standings(race_results_df, DRIVER_KEYS)


def constructor_standings(race_results_df: DataFrame) -> DataFrame:
    """One row per season and team name."""
    return standings(race_results_df, CONSTRUCTOR_KEYS)


# --- jobs over a feed (in memory) -------------------------------------------

def processed_view(spark: SparkSession, feed_dir: str, name: str,
                   layout: str = "parquet") -> DataFrame:
    """A processed table computed on the fly from the raw feed (no write)."""
    return to_processed(name, Feed(spark, feed_dir, layout).table(name))


def race_results_from_feed(spark: SparkSession, feed_dir: str,
                           created_at: dt.datetime | None = None) -> DataFrame:
    """Race results straight from a raw feed, without materialising the lake."""
    t = {n: processed_view(spark, feed_dir, n)
         for n in ("results", "races", "circuits", "drivers", "constructors")}
    return race_results(t["results"], t["races"], t["circuits"], t["drivers"],
                        t["constructors"], created_at)


# --- jobs over a lake (written tables) --------------------------------------

def build_race_results(spark: SparkSession, lake: Lake,
                       created_at: dt.datetime | None = None) -> DataFrame:
    """Rebuild the presentation race_results table from the processed zone."""
    t = {n: read_whole_snapshot(spark, lake.processed_path(n), SPECS[n].schema, SPECS[n].partition_by,
                                RESULT_COLUMNS if n == "results" else None)
         for n in ("results", "races", "circuits", "drivers", "constructors")}
    out = race_results(t["results"], t["races"], t["circuits"], t["drivers"],
                       t["constructors"], created_at)
    path = lake.presentation_path("race_results")
    write_snapshot(out, path)
    return read_snapshot(spark, path, RACE_RESULTS_SCHEMA)


def build_driver_standings(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rebuild driver_standings from the written race_results table."""
    rr = read_snapshot(spark, lake.presentation_path("race_results"), RACE_RESULTS_SCHEMA)
    path = lake.presentation_path("driver_standings")
    write_snapshot(driver_standings(rr), path)
    return read_snapshot(spark, path, DRIVER_STANDINGS_SCHEMA)


def build_constructor_standings(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rebuild constructor_standings from the written race_results table."""
    rr = read_snapshot(spark, lake.presentation_path("race_results"), RACE_RESULTS_SCHEMA)
    path = lake.presentation_path("constructor_standings")
    write_snapshot(constructor_standings(rr), path)
    return read_snapshot(spark, path, CONSTRUCTOR_STANDINGS_SCHEMA)
