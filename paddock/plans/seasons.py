"""Season and career analytics keyed by ids.

Unlike the name-keyed presentation standings, these count each result once
(redelivered copies removed), key drivers and teams by id, and keep only
results of known races, taking the season from the race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.ranking import competition_rank, points_and_wins
from paddock.plans.feed_tables import feed_table, races_table


def _season_results(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Unique results of known races, with the race's season and date."""
    results = feed_table(spark, feed_dir, "results", once=True)
    races = races_table(spark, feed_dir).select("race_id", "race_year", "race_name", "race_date")
    return results.join(races, "race_id", "inner")


def id_standings(season_results: DataFrame, key: str) -> DataFrame:
    """Points, wins and competition rank per season and id."""
    agg = season_results.groupBy("race_year", key).agg(*points_and_wins())
    return competition_rank(agg, ["race_year"], ["total_points", "wins"])


def driver_standings_by_id(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Season standings per driver id, teams merged, copies counted once."""
    return id_standings(_season_results(spark, feed_dir), "driver_id")


def constructor_standings_by_id(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Season standings per constructor id, copies counted once."""
    return id_standings(_season_results(spark, feed_dir), "constructor_id")


def season_champions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The rank-1 driver(s) of each season; tied leaders all appear."""
    return driver_standings_by_id(spark, feed_dir).where(F.col("rank") == 1)


def driver_career_stats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Career totals per driver id over all its (unique) results.

    Two-level aggregation: first per (driver, race), which spreads a driver
    with many results over many keys and gives ``starts`` as a plain count,
    then per driver with a map-side combine.
    """
    results = feed_table(spark, feed_dir, "results", once=True)
    races = races_table(spark, feed_dir).select("race_id", "race_year")
    per_race = (results.join(races, "race_id", "left")
                .groupBy("driver_id", "race_id")
                .agg(F.count_if(F.col("position") == 1).alias("wins"),
                     F.count_if(F.col("position").between(1, 3)).alias("podiums"),
                     F.sum("points").alias("points"),
                     F.min("position").alias("best"),
                     F.min("race_year").alias("season")))
    return per_race.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.sum("wins").alias("wins"),
        F.sum("podiums").alias("podiums"),
        F.sum("points").alias("total_points"),
        F.min("best").alias("best_finish"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"))


def points_progression(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Running season points of each driver after each of its races.

    The window is partitioned by driver and season, so it holds one
    driver's races of one season, never the whole table.
    """
    per_race = (_season_results(spark, feed_dir)
                .groupBy("race_year", "driver_id", "race_id", "race_date")
                .agg(F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0)))
                     .alias("race_points")))
    w = (Window.partitionBy("driver_id", "race_year")
         .orderBy(F.col("race_date").asc_nulls_last(), F.col("race_id").asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_race.withColumn("cumulative_points", F.sum("race_points").over(w))


def race_winners(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every winning result of a known race, with season, race name and team."""
    return (_season_results(spark, feed_dir).where(F.col("position") == 1)
            .select("race_id", "race_year", "race_name", "driver_id", "constructor_id",
                    "points"))


def grid_vs_finish(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Mean places gained from start slot to finish, per driver and season."""
    counted = (_season_results(spark, feed_dir)
               .where((F.col("grid") > 0) & F.col("position").isNotNull()))
    return counted.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("races"),
        F.avg(F.col("grid") - F.col("position")).alias("mean_gain"))


def constructor_reliability(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Entries, classified finishes, retirements and non-finish rate per team-season."""
    agg = _season_results(spark, feed_dir).groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("position").alias("classified"),
        F.count_if(F.col("position_text") == "R").alias("retired"))
    return agg.withColumn("dnf_rate", 1 - F.col("classified") / F.col("entries"))


def driver_age_at_race(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each driver's age in full years on the day of each race entered."""
    drivers = feed_table(spark, feed_dir, "drivers", once=True).select("driver_id", "dob")
    rows = _season_results(spark, feed_dir).join(drivers, "driver_id", "inner")
    race, dob = F.col("race_date"), F.col("dob")
    before_birthday = ((F.month(race) < F.month(dob))
                       | ((F.month(race) == F.month(dob))
                          & (F.dayofmonth(race) < F.dayofmonth(dob))))
    age = F.year(race) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)
    return rows.select("result_id", "race_id", "driver_id", age.cast("int").alias("age_years"))


def nationality_wins(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Race wins per driver nationality and season."""
    drivers = feed_table(spark, feed_dir, "drivers", once=True).select("driver_id", "nationality")
    wins = (_season_results(spark, feed_dir).where(F.col("position") == 1)
            .join(drivers, "driver_id", "inner"))
    return wins.groupBy("race_year", "nationality").agg(F.count(F.lit(1)).alias("wins"))


def circuit_usage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How often each circuit (known or not) hosted a race, and over which seasons."""
    races = races_table(spark, feed_dir)
    circuits = feed_table(spark, feed_dir, "circuits").select("circuit_id", "name")
    usage = races.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("races"),
                                            F.min("race_year").alias("first_season"),
                                            F.max("race_year").alias("last_season"))
    return (usage.join(circuits, "circuit_id", "left")
            .select("circuit_id", "name", "races", "first_season", "last_season"))


def season_calendar(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Races, distinct circuits and first and last race date per season."""
    return races_table(spark, feed_dir).groupBy("race_year").agg(
        F.count(F.lit(1)).alias("races"),
        F.count_distinct("circuit_id").alias("circuits"),
        F.min("race_date").alias("first_date"),
        F.max("race_date").alias("last_date"))


def teammate_qualifying_duel(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How often each driver qualified ahead of a teammate, per season.

    A duel is a pair of entries of one team in one race by different
    drivers. Instead of materialising those pairs, each entry counts its
    opponents with windows over the (race, team) entry list: all entries
    minus the driver's own, and entries behind it minus the driver's own
    entries behind it. The windows hold one team's entries in one race.
    """
    q = feed_table(spark, feed_dir, "qualifying", once=True).where(F.col("position").isNotNull())
    races = races_table(spark, feed_dir).select("race_id", "race_year")
    q = q.join(races, "race_id", "inner")
    team = ["race_id", "constructor_id"]
    own = team + ["driver_id"]
    behind = (Window.partitionBy(*team).orderBy("position")
              .rangeBetween(1, Window.unboundedFollowing))
    own_behind = (Window.partitionBy(*own).orderBy("position")
                  .rangeBetween(1, Window.unboundedFollowing))
    per_entry = q.select(
        "race_year", "driver_id",
        (F.count(F.lit(1)).over(Window.partitionBy(*team))
         - F.count(F.lit(1)).over(Window.partitionBy(*own))).alias("duels"),
        (F.count(F.lit(1)).over(behind) - F.count(F.lit(1)).over(own_behind)).alias("ahead"))
    return (per_entry.groupBy("race_year", "driver_id")
            .agg(F.sum("duels").alias("duels"), F.sum("ahead").alias("ahead"))
            .where(F.col("duels") > 0))


# --- reference SQL (DuckDB, over the raw feed tables as views) ---------------

_UNIQUE_SEASON_RESULTS = """
SELECT r.*, ra.year AS race_year, ra.name AS race_name, ra.date AS race_date
FROM (SELECT DISTINCT * FROM results) r JOIN races ra ON r.raceId = ra.raceId
"""

_ID_STANDINGS = """
WITH s AS (SELECT race_year, {key} AS {out}, CAST(sum(points) AS DOUBLE) AS total_points,
                  CAST(count(CASE WHEN position = 1 THEN 1 END) AS BIGINT) AS wins
           FROM ({rows}) x GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year
                            ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM s
"""

DRIVER_STANDINGS_BY_ID_SQL = _ID_STANDINGS.format(key="driverId", out="driver_id",
                                                  rows=_UNIQUE_SEASON_RESULTS)
CONSTRUCTOR_STANDINGS_BY_ID_SQL = _ID_STANDINGS.format(key="constructorId", out="constructor_id",
                                                       rows=_UNIQUE_SEASON_RESULTS)
SEASON_CHAMPIONS_SQL = f"SELECT * FROM ({DRIVER_STANDINGS_BY_ID_SQL}) s WHERE rank = 1"

DRIVER_CAREER_STATS_SQL = """
SELECT r.driverId AS driver_id, CAST(count(DISTINCT r.raceId) AS BIGINT) AS starts,
       CAST(count(CASE WHEN r.position = 1 THEN 1 END) AS BIGINT) AS wins,
       CAST(count(CASE WHEN r.position BETWEEN 1 AND 3 THEN 1 END) AS BIGINT) AS podiums,
       CAST(sum(r.points) AS DOUBLE) AS total_points, min(r.position) AS best_finish,
       min(ra.year) AS first_season, max(ra.year) AS last_season
FROM (SELECT DISTINCT * FROM results) r LEFT JOIN races ra ON r.raceId = ra.raceId
GROUP BY r.driverId
"""

POINTS_PROGRESSION_SQL = f"""
WITH p AS (SELECT race_year, driverId AS driver_id, raceId AS race_id, race_date,
                  CAST(sum(coalesce(points, 0)) AS DOUBLE) AS race_points
           FROM ({_UNIQUE_SEASON_RESULTS}) x GROUP BY ALL)
SELECT *, sum(race_points) OVER (PARTITION BY driver_id, race_year
                                 ORDER BY race_date ASC NULLS LAST, race_id ASC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
          AS cumulative_points
FROM p
"""

RACE_WINNERS_SQL = f"""
SELECT raceId AS race_id, race_year, race_name, driverId AS driver_id,
       constructorId AS constructor_id, points
FROM ({_UNIQUE_SEASON_RESULTS}) x WHERE position = 1
"""

GRID_VS_FINISH_SQL = f"""
SELECT race_year, driverId AS driver_id, CAST(count(*) AS BIGINT) AS races,
       avg(grid - position) AS mean_gain
FROM ({_UNIQUE_SEASON_RESULTS}) x WHERE grid > 0 AND position IS NOT NULL GROUP BY ALL
"""

CONSTRUCTOR_RELIABILITY_SQL = f"""
SELECT race_year, constructorId AS constructor_id, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(position) AS BIGINT) AS classified,
       CAST(count(CASE WHEN positionText = 'R' THEN 1 END) AS BIGINT) AS retired,
       1 - count(position) / count(*) AS dnf_rate
FROM ({_UNIQUE_SEASON_RESULTS}) x GROUP BY ALL
"""

DRIVER_AGE_AT_RACE_SQL = f"""
SELECT x.resultId AS result_id, x.raceId AS race_id, x.driverId AS driver_id,
       CAST(year(x.race_date) - year(d.dob)
            - CASE WHEN month(x.race_date) < month(d.dob)
                     OR (month(x.race_date) = month(d.dob) AND day(x.race_date) < day(d.dob))
                   THEN 1 ELSE 0 END AS INTEGER) AS age_years
FROM ({_UNIQUE_SEASON_RESULTS}) x JOIN (SELECT DISTINCT * FROM drivers) d
  ON x.driverId = d.driverId
"""

NATIONALITY_WINS_SQL = f"""
SELECT x.race_year, d.nationality, CAST(count(*) AS BIGINT) AS wins
FROM ({_UNIQUE_SEASON_RESULTS}) x JOIN (SELECT DISTINCT * FROM drivers) d
  ON x.driverId = d.driverId
WHERE x.position = 1 GROUP BY ALL
"""

CIRCUIT_USAGE_SQL = """
SELECT ra.circuitId AS circuit_id, c.name, CAST(count(*) AS BIGINT) AS races,
       min(ra.year) AS first_season, max(ra.year) AS last_season
FROM races ra LEFT JOIN circuits c ON ra.circuitId = c.circuitId
GROUP BY ra.circuitId, c.name
"""

SEASON_CALENDAR_SQL = """
SELECT year AS race_year, CAST(count(*) AS BIGINT) AS races,
       CAST(count(DISTINCT circuitId) AS BIGINT) AS circuits,
       min(date) AS first_date, max(date) AS last_date
FROM races GROUP BY year
"""

TEAMMATE_QUALIFYING_DUEL_SQL = """
WITH q AS (SELECT q.*, ra.year AS race_year
           FROM (SELECT DISTINCT * FROM qualifying) q JOIN races ra ON q.raceId = ra.raceId
           WHERE q.position IS NOT NULL)
SELECT a.race_year, a.driverId AS driver_id, CAST(count(*) AS BIGINT) AS duels,
       CAST(count(CASE WHEN a.position < b.position THEN 1 END) AS BIGINT) AS ahead
FROM q a JOIN q b ON a.raceId = b.raceId AND a.constructorId = b.constructorId
                 AND a.driverId <> b.driverId
GROUP BY ALL
"""
