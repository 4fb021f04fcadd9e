"""Season-wise work on the stored lake: reload seasons, hand them over, and compare them.

Races lie in one folder per season and results in one per race, so these jobs
find a season's races first and then read or replace only the folders of these.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.datasets import SPECS, to_processed, without_lineage
from paddock.plans.marts import CONSTRUCTOR_STANDINGS_SCHEMA, DRIVER_STANDINGS_SCHEMA, RACE_RESULTS_SCHEMA
from paddock.plans.reports import CONSTRUCTOR_STANDINGS_SQL, DRIVER_STANDINGS_SQL, RACE_RESULTS_SQL
from paddock.sources.feed import read_raw
from paddock.sources.lake import (Lake, read_chosen_snapshot, read_snapshot, read_whole_snapshot, replace_partitions,
                                  write_snapshot)


def _stored(spark: SparkSession, lake: Lake, name: str, predicate) -> DataFrame:
    """The rows of a partitioned processed table in the folders that ``predicate`` selects."""
    return read_snapshot(spark, lake.processed_path(name), SPECS[name].schema).where(predicate)


def _season_races(spark: SparkSession, lake: Lake, seasons: Sequence[int]) -> DataFrame:
    return _stored(spark, lake, "races", F.col("race_year").isin(list(seasons)))


def reload_seasons(spark: SparkSession, lake: Lake, seasons: Sequence[int] = (2017, 2019),
                   data_source: str = "reload", load_time: dt.datetime | None = None) -> DataFrame:
    """Load the races of some seasons and their results anew into the stored tables.

    Only these seasons' partitions are replaced; all other files stay as they
    are, and a rerun leaves the same rows. Repeated rows stay repeated. Returns
    how many rows of each season and source the stored tables hold now; results
    of unknown races have no season.
    """
    at = load_time or dt.datetime.now(dt.timezone.utc)
    raw_races = read_raw(spark, lake.raw, "races", lake.raw_layout).where(F.col("year").isin(list(seasons)))
    replace_partitions(to_processed("races", raw_races, data_source, at), lake.processed_path("races"),
                       SPECS["races"].partition_by)
    chosen = _season_races(spark, lake, seasons).select(F.col("race_id").alias("raceId")).distinct()
    raw_results = read_raw(spark, lake.raw, "results", lake.raw_layout).join(chosen, "raceId", "left_semi")
    replace_partitions(to_processed("results", raw_results, data_source, at), lake.processed_path("results"),
                       SPECS["results"].partition_by)
    return stored_season_counts(spark, lake)


def stored_season_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Stored rows of races and results by season and source."""
    races, results = (read_whole_snapshot(spark, lake.processed_path(n), SPECS[n].schema, SPECS[n].partition_by, columns)
                      for n, columns in (("races", ["race_id", "race_year", "data_source"]),
                                         ("results", ["race_id", "data_source"])))
    season = races.select("race_id", "race_year").distinct()
    per_race = results.groupBy("race_id", "data_source").count()
    counts = [races.groupBy("race_year", "data_source").agg(F.count(F.lit(1)).alias("row_count")),
              per_race.join(season, "race_id", "left").groupBy("race_year", "data_source")
              .agg(F.sum("count").alias("row_count"))]
    return reduce(DataFrame.unionByName, [c.select(F.lit(name).alias("table_name"), "race_year", "data_source", "row_count")
                                          for name, c in zip(("races", "results"), counts)])


def extract_seasons(spark: SparkSession, lake: Lake, path: str, seasons: Sequence[int] = (2017, 2019)) -> DataFrame:
    """Write the results of some seasons' races as a table of their own, with race name, season and circuit.

    Only the folders of these seasons and races are read, and those of other
    races not even listed where tasks can open folders by name. Rows are neither
    merged nor checked; a rerun replaces the extract.
    """
    results = read_chosen_snapshot(_season_races(spark, lake, seasons), lake.processed_path("results"),
                                   SPECS["results"].schema, "race_id")
    write_snapshot(_with_races(results, _season_races(spark, lake, seasons)), path)
    return read_snapshot(spark, path)


def season_extract(spark: SparkSession, lake: Lake, seasons: Sequence[int]) -> DataFrame:
    """The rows of an extract, unwritten.

    The races found are few and small against the results, so they are sent to
    all tasks; their ids then select the folders of results to read.
    """
    return _with_races(read_snapshot(spark, lake.processed_path("results"), SPECS["results"].schema),
                       _season_races(spark, lake, seasons))


def _with_races(results: DataFrame, races: DataFrame) -> DataFrame:
    """The results of these races with race name, season and circuit."""
    races = races.select("race_year", "race_id", F.col("name").alias("race_name"), "circuit_id")
    results = without_lineage(results)
    columns = [c for c in results.columns if c != "race_id"]
    return (results.join(races, "race_id")
            .select("race_year", "race_id", "race_name", "circuit_id", *columns))


def _margins(standings: DataFrame, name: str) -> DataFrame:
    """Each season's highest total and its distance from the next, each row counting for itself."""
    place = F.row_number().over(Window.partitionBy("race_year").orderBy(F.desc("total_points")))
    first_two = (standings.where(F.col("total_points").isNotNull()).select("race_year", "total_points")
                 .withColumn("_place", place).where(F.col("_place") <= 2))
    return first_two.groupBy("race_year").agg(
        F.max("total_points").alias(f"{name}_points"),
        F.when(F.count(F.lit(1)) == 2, F.max("total_points") - F.min("total_points")).alias(f"{name}_margin"))


def season_review(spark: SparkSession, lake: Lake) -> DataFrame:
    """How open and how close each season was, from the stored presentation tables alone.

    Winners and winning teams are counted by exact name.
    """
    results, drivers, teams = (read_snapshot(spark, lake.presentation_path(name), schema) for name, schema in (
        ("race_results", RACE_RESULTS_SCHEMA), ("driver_standings", DRIVER_STANDINGS_SCHEMA),
        ("constructor_standings", CONSTRUCTOR_STANDINGS_SCHEMA)))
    won = lambda name: F.count_distinct(F.when(F.col("position") == 1, F.col(name)))
    seasons = results.groupBy("race_year").agg(F.count(F.lit(1)).alias("entries"), won("driver_name").alias("winners"),
                                               won("team").alias("winning_teams"))
    return (seasons.join(_margins(drivers, "title"), "race_year", "left")
            .join(_margins(teams, "team_title"), "race_year", "left")
            .select("race_year", "entries", "winners", "winning_teams", "title_points", "title_margin", "team_title_margin"))


# --- reference SQL (DuckDB, over the raw feed tables as views) ---------------

_SOURCE_AFTER_RELOAD = "CASE WHEN ra.year IN (2017, 2019) THEN 'reload' ELSE '' END"

RELOADED_SEASON_COUNTS_SQL = f"""
SELECT 'races' AS table_name, ra.year AS race_year, {_SOURCE_AFTER_RELOAD} AS data_source,
       CAST(count(*) AS BIGINT) AS row_count
FROM races ra GROUP BY ALL
UNION ALL
SELECT 'results', ra.year, {_SOURCE_AFTER_RELOAD}, CAST(count(*) AS BIGINT)
FROM results r LEFT JOIN races ra ON r.raceId = ra.raceId GROUP BY ALL
"""

SEASON_EXTRACT_SQL = """
SELECT ra.year AS race_year, r.raceId AS race_id, ra.name AS race_name, ra.circuitId AS circuit_id,
       r.resultId AS result_id, r.driverId AS driver_id, r.constructorId AS constructor_id, r.number, r.grid,
       r.position, r.positionText AS position_text, r.positionOrder AS position_order, r.points, r.laps, r.time,
       r.milliseconds, r.fastestLap AS fastest_lap, r.rank, r.fastestLapTime AS fastest_lap_time,
       r.fastestLapSpeed AS fastest_lap_speed
FROM results r JOIN races ra ON r.raceId = ra.raceId WHERE ra.year IN (2017, 2019)
"""

_TOP_TWO = """
SELECT race_year, max(total_points) AS best, CASE WHEN count(*) > 1 THEN max(total_points) - min(total_points) END AS margin
FROM (SELECT * FROM ({standings}) s WHERE total_points IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY race_year ORDER BY total_points DESC) <= 2) t GROUP BY race_year
"""

SEASON_REVIEW_SQL = f"""
WITH s AS (SELECT race_year, CAST(count(*) AS BIGINT) AS entries,
                  CAST(count(DISTINCT CASE WHEN position = 1 THEN driver_name END) AS BIGINT) AS winners,
                  CAST(count(DISTINCT CASE WHEN position = 1 THEN team END) AS BIGINT) AS winning_teams
           FROM ({RACE_RESULTS_SQL}) r GROUP BY race_year)
SELECT s.*, d.best AS title_points, d.margin AS title_margin, c.margin AS team_title_margin
FROM s LEFT JOIN ({_TOP_TWO.format(standings=DRIVER_STANDINGS_SQL)}) d USING (race_year)
       LEFT JOIN ({_TOP_TWO.format(standings=CONSTRUCTOR_STANDINGS_SQL)}) c USING (race_year)
"""
