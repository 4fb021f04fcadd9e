"""How championships unfolded: who led after each race, and when a title was decided.

Results are counted once, for known races only. Races of a season follow each
other by date, then id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.spans import blocks_at_step, blocks_of_span
from paddock.plans.feed_tables import feed_table, races_table
from paddock.scratch import ScratchTables


def _race_points(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Points and wins of each driver in each known race that has results, with the race's date."""
    results = feed_table(spark, feed_dir, "results", once=True).select("race_id", "driver_id", "points", "position")
    races = races_table(spark, feed_dir).select("race_id", "race_year", "race_date")
    return results.join(races, "race_id").groupBy("race_year", "race_id", "race_date", "driver_id").agg(
        F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"))


def _calendar(race_points: DataFrame) -> DataFrame:
    """Each race's step in its season, from 0, the season's number of races, and the most points it offered."""
    season = Window.partitionBy("race_year")
    order = season.orderBy(F.asc_nulls_last("race_date"), "race_id")
    races = race_points.groupBy("race_year", "race_id", "race_date").agg(F.max("points").alias("offered"))
    return races.select("race_year", "race_id", "offered", (F.row_number().over(order) - 1).cast("long").alias("step"),
                        F.count(F.lit(1)).over(season).alias("steps"))


def _two_highest(totals: DataFrame, group: list[str]) -> DataFrame:
    """The two highest different totals of each group, with how many drivers have them and the smallest id."""
    merged = totals.groupBy(*group, "total").agg(F.sum("drivers").alias("drivers"), F.min("driver_id").alias("driver_id"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("total")))
    return merged.withColumn("_place", place).where(F.col("_place") <= 2).drop("_place")


def _leaders(race_points: DataFrame, calendar: DataFrame) -> DataFrame:
    """Leader, shared leads, points and gap after every race.

    A driver's total holds from one of its races until its next, so drivers who
    miss a race still count there. The two best totals are found for each block
    of races first, then for each race over the few blocks that it lies in.
    """
    races = calendar.select("race_id", "step", "steps")
    driver = Window.partitionBy("race_year", "driver_id").orderBy("step")
    totals = race_points.join(races, "race_id").select(
        "race_year", "driver_id", "step", "steps", F.lit(1).alias("drivers"),
        F.sum("points").over(driver.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
        F.coalesce(F.lead("step").over(driver), "steps").alias("until"))
    block = ["race_year", "level", "block"]
    blocks = _two_highest(totals.select("race_year", "driver_id", "drivers", "total", F.inline(
        blocks_of_span(F.col("step"), F.col("until"), F.col("steps")))), block)
    steps = calendar.select("race_year", "race_id", F.inline(blocks_at_step(F.col("step"), F.col("steps"))))
    best = _two_highest(steps.join(blocks, block), ["race_year", "race_id"])
    of_leader = lambda column: F.max_by(column, "total")
    return best.groupBy("race_year", "race_id").agg(
        of_leader("driver_id").alias("leader_id"), of_leader("drivers").alias("leaders"),
        F.max("total").alias("leader_points"),
        F.when(of_leader("drivers") > 1, 0.0)
        .when(F.count(F.lit(1)) > 1, F.max("total") - F.min("total")).alias("gap"))


def championship_leaders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Who led the drivers' championship after every race of every season, and by how many points.

    If several share the lead, ``leader_id`` is the smallest of their ids and
    the gap is 0; it is NULL while nobody else has raced.
    """
    scratch = ScratchTables(spark, "leaders")
    points = scratch.keep(_race_points(spark, feed_dir), "points")
    return scratch.finish(_leaders(points, _calendar(points)))


def title_deciders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The race after which nobody could catch the season's champion any more.

    The champion has the most points at the end, then the most wins; a title
    still shared has no champion. A race offers the most points that a driver
    took from it. If the title stayed open to the end, the last race decided it.
    """
    scratch = ScratchTables(spark, "deciders")
    points = scratch.keep(_race_points(spark, feed_dir), "points")
    calendar = scratch.keep(_calendar(points), "calendar")
    final = points.groupBy("race_year", "driver_id").agg(F.sum("points").alias("total"), F.sum("wins").alias("wins"))
    ahead = F.rank().over(Window.partitionBy("race_year").orderBy(F.desc("total"), F.desc("wins")))
    champion = final.withColumn("_rank", ahead).where(F.col("_rank") == 1).groupBy("race_year").agg(
        F.when(F.count(F.lit(1)) == 1, F.min("driver_id")).alias("champion_id"))
    drivers = final.groupBy("race_year").agg(F.count(F.lit(1)).alias("drivers"))
    later = (Window.partitionBy("race_year").orderBy("step").rowsBetween(1, Window.unboundedFollowing))
    races = calendar.select("race_year", "race_id", "step", "steps",
                            F.coalesce(F.sum("offered").over(later), F.lit(0.0)).alias("left"))
    lead = _leaders(points, calendar).join(races, ["race_year", "race_id"]).join(champion, "race_year").join(drivers, "race_year")
    # Drivers still to race have no points; they matter only while nobody else has any.
    margin = F.coalesce("gap", F.when(F.col("drivers") > 1, F.col("leader_points")).otherwise(F.lit(float("inf"))))
    decided = ((F.col("leader_id") == F.col("champion_id")) & (F.col("leaders") == 1) & (margin > F.col("left")))
    return scratch.finish(_first_decided(lead, decided))


def _first_decided(lead: DataFrame, decided: Column) -> DataFrame:
    """One row for each season: the first race with ``decided``, else the last one."""
    at = F.coalesce(F.min(F.when(decided, F.struct("step", "race_id"))), F.max(F.struct("step", "race_id")))
    seasons = lead.groupBy("race_year").agg(F.min("champion_id").alias("champion_id"), at.alias("_at"),
                                            F.max("steps").alias("_steps"))
    known = F.col("champion_id").isNotNull()
    return seasons.select("race_year", "champion_id", F.when(known, F.col("_at.race_id")).alias("decided_race_id"),
                          F.when(known, F.col("_steps") - 1 - F.col("_at.step")).alias("races_left"))


def driver_team_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Which team each driver raced for, from when until when.

    A spell is a run of the driver's races for one team; races it missed and
    the end of a season do not end it. Of several entries in one race the best
    placed counts.
    """
    results = feed_table(spark, feed_dir, "results", once=True).select(
        "result_id", "race_id", "driver_id", "constructor_id", "position_order")
    races = races_table(spark, feed_dir).select("race_id", "race_date")
    entries = results.groupBy("driver_id", "race_id").agg(
        F.min_by("constructor_id", F.struct("position_order", "result_id")).alias("constructor_id")).join(races, "race_id")
    career = Window.partitionBy("driver_id").orderBy(F.asc_nulls_last("race_date"), "race_id")
    changed = F.coalesce(F.col("constructor_id") != F.lag("constructor_id").over(career), F.lit(True))
    spells = (entries.withColumn("_place", F.row_number().over(career)).withColumn("_changed", changed.cast("int"))
              .withColumn("spell", F.sum("_changed").over(career).cast("int")))
    first, last = (lambda c: F.min_by(c, "_place")), (lambda c: F.max_by(c, "_place"))
    return spells.groupBy("driver_id", "spell").agg(
        F.min("constructor_id").alias("constructor_id"), first("race_id").alias("first_race_id"),
        last("race_id").alias("last_race_id"), first("race_date").alias("valid_from"),
        last("race_date").alias("valid_to"), F.count(F.lit(1)).alias("races"))


# --- reference SQL (DuckDB, over the raw feed tables as views) ---------------

# Every driver of a season at each of its races, absent ones included.
_TOTALS_AFTER_RACES = """
WITH p AS (SELECT ra.year, r.raceId, r.driverId, sum(coalesce(r.points, 0)::DOUBLE) AS points,
                  count(CASE WHEN r.position = 1 THEN 1 END) AS wins
           FROM (SELECT DISTINCT * FROM results) r JOIN races ra ON r.raceId = ra.raceId GROUP BY ALL),
c AS (SELECT year, raceId, row_number() OVER (PARTITION BY year ORDER BY date NULLS LAST, raceId) AS step
      FROM races WHERE raceId IN (SELECT raceId FROM p)),
d AS (SELECT year, driverId, min(step) AS debut FROM p JOIN c USING (year, raceId) GROUP BY ALL),
t AS (SELECT c.year, c.raceId, c.step, d.driverId, d.debut, sum(coalesce(p.points, 0)) OVER (
             PARTITION BY c.year, d.driverId ORDER BY c.step) AS total
      FROM c JOIN d USING (year) LEFT JOIN p USING (year, raceId, driverId))
"""

CHAMPIONSHIP_LEADERS_SQL = f"""{_TOTALS_AFTER_RACES},
o AS (SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY total DESC, driverId) AS place,
             max(total) OVER (PARTITION BY raceId) AS best
      FROM t WHERE step >= debut)
SELECT year AS race_year, raceId AS race_id, min(CASE WHEN place = 1 THEN driverId END) AS leader_id,
       CAST(count(CASE WHEN total = best THEN 1 END) AS BIGINT) AS leaders, max(total) AS leader_points,
       max(total) - max(CASE WHEN place = 2 THEN total END) AS gap
FROM o GROUP BY ALL
"""

TITLE_DECIDERS_SQL = f"""{_TOTALS_AFTER_RACES},
f AS (SELECT year, driverId, rank() OVER (PARTITION BY year ORDER BY sum(points) DESC, sum(wins) DESC) AS place
      FROM p GROUP BY year, driverId),
w AS (SELECT year, CASE WHEN count(*) = 1 THEN min(driverId) END AS champion FROM f WHERE place = 1 GROUP BY year),
l AS (SELECT c.year, c.raceId, c.step, coalesce(sum(m.offered) OVER (
             PARTITION BY c.year ORDER BY c.step ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS remaining
      FROM c JOIN (SELECT raceId, max(points) AS offered FROM p GROUP BY raceId) m USING (raceId)),
s AS (SELECT l.year, l.raceId, l.step, w.champion, l.remaining < coalesce(
             max(CASE WHEN t.driverId = w.champion THEN t.total END)
             - max(CASE WHEN t.driverId <> w.champion THEN t.total END), 'inf'::DOUBLE) AS decided
      FROM l JOIN w USING (year) JOIN t ON t.raceId = l.raceId 
      GROUP BY l.year, l.raceId, l.step, w.champion, l.remaining)
SELECT year AS race_year, champion AS champion_id,
       CASE WHEN champion IS NOT NULL
            THEN coalesce(arg_min(raceId, step) FILTER (decided), arg_max(raceId, step)) END AS decided_race_id,
       CASE WHEN champion IS NOT NULL
            THEN CAST(max(step) - coalesce(min(step) FILTER (decided), max(step)) AS BIGINT) END AS races_left
FROM s GROUP BY year, champion
"""

DRIVER_TEAM_HISTORY_SQL = """
WITH e AS (SELECT driverId, raceId, arg_min(constructorId, (positionOrder, resultId)) AS team
           FROM results GROUP BY ALL),
o AS (SELECT e.*, ra.date, row_number() OVER career AS place, lag(team) OVER career IS DISTINCT FROM team AS changed
      FROM e JOIN races ra USING (raceId)
      WINDOW career AS (PARTITION BY driverId ORDER BY ra.date NULLS LAST, raceId)),
s AS (SELECT *, CAST(sum(changed::INT) OVER (PARTITION BY driverId ORDER BY place) AS INTEGER) AS spell FROM o)
SELECT driverId AS driver_id, spell, min(team) AS constructor_id, arg_min(raceId, place) AS first_race_id,
       arg_max(raceId, place) AS last_race_id, arg_min_null(date, place) AS valid_from,
       arg_max_null(date, place) AS valid_to, CAST(count(*) AS BIGINT) AS races
FROM s GROUP BY ALL
"""
