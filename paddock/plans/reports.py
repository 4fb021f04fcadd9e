"""Reports over race results and standings, and the season summaries.

Each report has a DataFrame-level function (taking the race-results or
standings rows) and a job of ``(spark, feed_dir)`` that computes those rows
from a raw feed in Parquet snapshot layout. Season filters are applied to
the race lookup, so Catalyst pushes them into the races scan and the fact
table only meets the races that matter.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.ranking import competition_rank
from paddock.plans.marts import (constructor_standings, driver_standings,
                                 race_results_from_feed)

DEFAULT_YEAR = 2020
DEFAULT_RACE = "Abu Dhabi Grand Prix"
SUMMARY_SEASONS = (2019, 2020)
# The example driver name used by the summary report when none is given.
DEFAULT_DRIVER_NAME = "Lewis Hamilton"
DEFAULT_VIEW = "v_race_results"


# --- DataFrame-level reports -------------------------------------------------

def classify_race(race_results_df: DataFrame, year: int, race_name: str) -> DataFrame:
    """One race's rows, highest points first (NULL points last)."""
    return (race_results_df
            .where((F.col("race_year") == year) & (F.col("race_name") == race_name))
            .orderBy(F.col("points").desc_nulls_last()))


def unranked_driver_totals(race_results_df: DataFrame, year: int | None = None) -> DataFrame:
    """Driver season totals without rank, by season then most wins."""
    rows = race_results_df if year is None else race_results_df.where(F.col("race_year") == year)
    totals = driver_standings(rows).drop("rank")
    return totals.orderBy(F.col("race_year").asc(), F.col("wins").desc())


def season_rows(standings_df: DataFrame, year: int) -> DataFrame:
    """A season's standings rows; the filter sits on the window's partition key,
    so Spark pushes it below the rank and ranks only that season."""
    return standings_df.where(F.col("race_year") == year)


def in_seasons(race_results_df: DataFrame, seasons: Sequence[int]) -> DataFrame:
    return race_results_df.where(F.col("race_year").isin(list(seasons)))


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def distinct_race_names(df: DataFrame) -> DataFrame:
    return df.agg(F.count_distinct("race_name").alias("race_names"))


def total_points(df: DataFrame) -> DataFrame:
    return df.agg(F.sum("points").alias("total_points"))


def driver_summary(df: DataFrame, driver_name: str) -> DataFrame:
    """One driver's points and distinct race names; namesakes add up."""
    return (df.where(F.col("driver_name") == driver_name)
            .agg(F.sum("points").alias("total_points"),
                 F.count_distinct("race_name").alias("race_count")))


def points_by_season_driver(df: DataFrame) -> DataFrame:
    """Points across all teams and distinct races per season and driver name."""
    return (df.groupBy("race_year", "driver_name")
            .agg(F.sum("points").alias("total_points"),
                 F.count_distinct("race_name").alias("race_count")))


def rank_season_drivers(points_df: DataFrame) -> DataFrame:
    return competition_rank(points_df, ["race_year"], ["total_points"])


def top_ranked(ranked_df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows in a total order: newest season, best rank, name."""
    return (ranked_df
            .orderBy(F.col("race_year").desc(), F.col("rank").asc(),
                     F.col("driver_name").asc_nulls_first())
            .limit(n))


def register_view(race_results_df: DataFrame, view: str = DEFAULT_VIEW) -> str:
    """Expose race results to SQL for the session under ``view``."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", view):
        raise ValueError(f"not a plain view name: {view!r}")
    race_results_df.createOrReplaceTempView(view)
    return view


def sql_season_count(spark: SparkSession, view: str, year: int) -> DataFrame:
    """Count one season's rows in SQL, the season a bound parameter."""
    return spark.sql(f"SELECT count(*) AS row_count FROM {view} WHERE race_year = :year",
                     args={"year": year})


def sql_season_rows(spark: SparkSession, view: str, year: int) -> DataFrame:
    """One season's rows from SQL, the season a bound parameter."""
    return spark.sql(f"SELECT * FROM {view} WHERE race_year = :year", args={"year": year})


# --- jobs over a raw feed ------------------------------------------------------

def race_classification(spark: SparkSession, feed_dir: str, year: int = DEFAULT_YEAR,
                        race_name: str = DEFAULT_RACE) -> DataFrame:
    """One race's classification, highest points first."""
    return classify_race(race_results_from_feed(spark, feed_dir), year, race_name)


def driver_wins_report(spark: SparkSession, feed_dir: str, year: int | None = None) -> DataFrame:
    """Unranked driver season totals, for all seasons or one."""
    return unranked_driver_totals(race_results_from_feed(spark, feed_dir), year)


def driver_season_standings(spark: SparkSession, feed_dir: str,
                            year: int = DEFAULT_YEAR) -> DataFrame:
    """One season's ranked driver standings."""
    return season_rows(driver_standings(race_results_from_feed(spark, feed_dir)), year)


def constructor_season_standings(spark: SparkSession, feed_dir: str,
                                 year: int = DEFAULT_YEAR) -> DataFrame:
    """One season's ranked team standings, highest points first."""
    rows = season_rows(constructor_standings(race_results_from_feed(spark, feed_dir)), year)
    return rows.orderBy(F.col("total_points").desc_nulls_last())


def season_view_count(spark: SparkSession, feed_dir: str, year: int = DEFAULT_YEAR,
                      view: str = DEFAULT_VIEW) -> DataFrame:
    """Count a season's race results through a session SQL view."""
    name = register_view(race_results_from_feed(spark, feed_dir), view)
    return sql_season_count(spark, name, year)


def season_view_rows(spark: SparkSession, feed_dir: str, year: int = DEFAULT_YEAR,
                     view: str = DEFAULT_VIEW) -> DataFrame:
    """A season's race results through a session SQL view."""
    name = register_view(race_results_from_feed(spark, feed_dir), view)
    return sql_season_rows(spark, name, year)


def results_row_count(spark: SparkSession, feed_dir: str,
                      seasons: Sequence[int] = SUMMARY_SEASONS) -> DataFrame:
    return row_count(in_seasons(race_results_from_feed(spark, feed_dir), seasons))


def results_distinct_race_names(spark: SparkSession, feed_dir: str,
                                seasons: Sequence[int] = SUMMARY_SEASONS) -> DataFrame:
    return distinct_race_names(in_seasons(race_results_from_feed(spark, feed_dir), seasons))


def results_total_points(spark: SparkSession, feed_dir: str,
                         seasons: Sequence[int] = SUMMARY_SEASONS) -> DataFrame:
    return total_points(in_seasons(race_results_from_feed(spark, feed_dir), seasons))


def driver_points_summary(spark: SparkSession, feed_dir: str,
                          driver_name: str = DEFAULT_DRIVER_NAME,
                          seasons: Sequence[int] = SUMMARY_SEASONS) -> DataFrame:
    return driver_summary(in_seasons(race_results_from_feed(spark, feed_dir), seasons),
                          driver_name)


def season_driver_points(spark: SparkSession, feed_dir: str,
                         seasons: Sequence[int] = SUMMARY_SEASONS) -> DataFrame:
    rows = in_seasons(race_results_from_feed(spark, feed_dir), seasons)
    return points_by_season_driver(rows).orderBy(F.col("total_points").desc_nulls_last())


def season_driver_rank(spark: SparkSession, feed_dir: str,
                       seasons: Sequence[int] = SUMMARY_SEASONS) -> DataFrame:
    rows = in_seasons(race_results_from_feed(spark, feed_dir), seasons)
    return rank_season_drivers(points_by_season_driver(rows))


def season_driver_top100(spark: SparkSession, feed_dir: str, n: int = 100,
                         seasons: Sequence[int] = SUMMARY_SEASONS) -> DataFrame:
    rows = in_seasons(race_results_from_feed(spark, feed_dir), seasons)
    return top_ranked(rank_season_drivers(points_by_season_driver(rows)), n)


# --- reference SQL (DuckDB, over the raw feed tables as views) ---------------
# Each statement restates a report from the raw tables, as an independent
# check of the DataFrame plan.

RACE_RESULTS_SQL = """
SELECT ra.year AS race_year, ra.name AS race_name,
       CASE WHEN regexp_full_match(ra.time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN ra.date + CAST(ra.time AS TIME) END AS race_date,
       c.location AS circuit_location,
       struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname') AS driver_name,
       d.number AS driver_number, d.nationality AS driver_nationality, co.name AS team,
       r.grid, r.fastestLapSpeed AS fastest_lap_speed, r.time AS race_time, r.points,
       r.position, CAST(current_timestamp AS TIMESTAMP) AS created_date
FROM results r
JOIN races ra ON r.raceId = ra.raceId
JOIN circuits c ON ra.circuitId = c.circuitId
JOIN drivers d ON r.driverId = d.driverId
JOIN constructors co ON r.constructorId = co.constructorId
"""

DRIVER_STANDINGS_SQL = f"""
WITH rr AS ({RACE_RESULTS_SQL}),
agg AS (SELECT race_year, driver_name, driver_nationality, team,
               CAST(sum(points) AS DOUBLE) AS total_points,
               CAST(count(CASE WHEN position = 1 THEN 1 END) AS BIGINT) AS wins
        FROM rr GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year
                            ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM agg
"""

CONSTRUCTOR_STANDINGS_SQL = f"""
WITH rr AS ({RACE_RESULTS_SQL}),
agg AS (SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS total_points,
               CAST(count(CASE WHEN position = 1 THEN 1 END) AS BIGINT) AS wins
        FROM rr GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year
                            ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM agg
"""

RACE_CLASSIFICATION_SQL = f"""
SELECT * FROM ({RACE_RESULTS_SQL}) rr
WHERE race_year = 2020 AND race_name = 'Abu Dhabi Grand Prix'
ORDER BY points DESC NULLS LAST
"""

DRIVER_WINS_REPORT_SQL = f"""
SELECT race_year, driver_name, driver_nationality, team, total_points, wins
FROM ({DRIVER_STANDINGS_SQL}) s ORDER BY race_year, wins DESC
"""

DRIVER_SEASON_STANDINGS_SQL = f"SELECT * FROM ({DRIVER_STANDINGS_SQL}) s WHERE race_year = 2020"

CONSTRUCTOR_SEASON_STANDINGS_SQL = f"""
SELECT * FROM ({CONSTRUCTOR_STANDINGS_SQL}) s WHERE race_year = 2020
ORDER BY total_points DESC NULLS LAST
"""

SEASON_VIEW_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS row_count FROM ({RACE_RESULTS_SQL}) rr WHERE race_year = 2020
"""

SEASON_VIEW_ROWS_SQL = f"SELECT * FROM ({RACE_RESULTS_SQL}) rr WHERE race_year = 2020"

_SUMMARY_ROWS = f"SELECT * FROM ({RACE_RESULTS_SQL}) rr WHERE race_year IN (2019, 2020)"

RESULTS_ROW_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS row_count FROM ({_SUMMARY_ROWS}) x"

RESULTS_DISTINCT_RACE_NAMES_SQL = f"""
SELECT CAST(count(DISTINCT race_name) AS BIGINT) AS race_names FROM ({_SUMMARY_ROWS}) x
"""

RESULTS_TOTAL_POINTS_SQL = f"""
SELECT CAST(sum(points) AS DOUBLE) AS total_points FROM ({_SUMMARY_ROWS}) x
"""

DRIVER_POINTS_SUMMARY_SQL = f"""
SELECT CAST(sum(points) AS DOUBLE) AS total_points,
       CAST(count(DISTINCT race_name) AS BIGINT) AS race_count
FROM ({_SUMMARY_ROWS}) x WHERE driver_name = '{DEFAULT_DRIVER_NAME}'
"""

SEASON_DRIVER_POINTS_SQL = f"""
SELECT race_year, driver_name, CAST(sum(points) AS DOUBLE) AS total_points,
       CAST(count(DISTINCT race_name) AS BIGINT) AS race_count
FROM ({_SUMMARY_ROWS}) x GROUP BY ALL ORDER BY total_points DESC NULLS LAST
"""

SEASON_DRIVER_RANK_SQL = f"""
WITH p AS (SELECT race_year, driver_name, CAST(sum(points) AS DOUBLE) AS total_points,
                  CAST(count(DISTINCT race_name) AS BIGINT) AS race_count
           FROM ({_SUMMARY_ROWS}) x GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST)
               AS INTEGER) AS rank
FROM p
"""

SEASON_DRIVER_TOP100_SQL = f"""
SELECT * FROM ({SEASON_DRIVER_RANK_SQL}) r
ORDER BY race_year DESC, rank ASC, driver_name ASC NULLS FIRST LIMIT 100
"""
