"""What was known before each race: recent form of drivers and teams, and records at the circuit.

Results are summed up to one row for each race of a driver or team before they
are put in order, so even who starts every race brings few and small rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.feed_tables import feed_table, races_table


def _race_sums(entries: DataFrame, who: str, *others: Column) -> DataFrame:
    """One row for each race of a driver or team with all points taken there."""
    points = F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("points")
    return entries.groupBy(who, "race_id", "race_date", "circuit_id").agg(points, *others)


def race_form_guide(spark: SparkSession, feed_dir: str, recent: int = 5) -> DataFrame:
    """For each result, how its driver and team did in earlier races only.

    Races follow each other by date, those without one last, then by id. Forms
    are mean points over the ``recent`` races before, or as many as there are;
    they and the best place at the circuit are NULL if nothing came before.
    """
    races = races_table(spark, feed_dir).select("race_id", "race_date", "circuit_id")
    entries = (feed_table(spark, feed_dir, "results", once=True)
               .select("result_id", "race_id", "driver_id", "constructor_id", "points", "position").join(races, "race_id"))
    in_order = lambda *who: Window.partitionBy(*who).orderBy(F.asc_nulls_last("race_date"), "race_id")
    driver, team = in_order("driver_id"), in_order("constructor_id")
    at_circuit = in_order("driver_id", "circuit_id").rowsBetween(Window.unboundedPreceding, -1)
    drivers = _race_sums(entries, "driver_id", F.min("position").alias("position")).select(
        "driver_id", "race_id", (F.row_number().over(driver) - 1).cast("long").alias("starts"),
        F.avg("points").over(driver.rowsBetween(-recent, -1)).alias("driver_form"),
        F.when(F.col("circuit_id").isNotNull(), F.min("position").over(at_circuit)).alias("circuit_best"))
    teams = _race_sums(entries, "constructor_id").select(
        "constructor_id", "race_id", F.avg("points").over(team.rowsBetween(-recent, -1)).alias("team_form"))
    return (entries.join(drivers, ["driver_id", "race_id"]).join(teams, ["constructor_id", "race_id"])
            .select("result_id", "race_id", "driver_id", "constructor_id", "starts", "driver_form", "team_form",
                    "circuit_best"))


# --- reference SQL (DuckDB, over the raw feed tables as views) ---------------

RACE_FORM_GUIDE_SQL = """
WITH o AS (SELECT raceId, circuitId, row_number() OVER (ORDER BY date NULLS LAST, raceId) AS step FROM races),
r AS (SELECT DISTINCT resultId, raceId, driverId, constructorId, coalesce(points, 0) AS points, position, step, circuitId
      FROM results JOIN o USING (raceId)),
d AS (SELECT driverId AS who, step, CAST(sum(points) AS DOUBLE) AS points FROM r GROUP BY ALL),
t AS (SELECT constructorId AS who, step, CAST(sum(points) AS DOUBLE) AS points FROM r GROUP BY ALL),
df AS (SELECT a.who, a.step, count(b.step) AS starts, avg(b.points) FILTER (b.back <= 5) AS form
       FROM d a LEFT JOIN LATERAL (SELECT step, points, row_number() OVER (ORDER BY step DESC) AS back
                                   FROM d x WHERE x.who = a.who AND x.step < a.step) b ON true GROUP BY ALL),
tf AS (SELECT a.who, a.step, avg(b.points) FILTER (b.back <= 5) AS form
       FROM t a LEFT JOIN LATERAL (SELECT step, points, row_number() OVER (ORDER BY step DESC) AS back
                                   FROM t x WHERE x.who = a.who AND x.step < a.step) b ON true GROUP BY ALL)
SELECT r.resultId AS result_id, r.raceId AS race_id, r.driverId AS driver_id, r.constructorId AS constructor_id,
       CAST(df.starts AS BIGINT) AS starts, df.form AS driver_form, tf.form AS team_form,
       (SELECT min(x.position) FROM r x WHERE x.driverId = r.driverId AND x.circuitId = r.circuitId AND x.step < r.step)
         AS circuit_best
FROM r JOIN df ON df.who = r.driverId AND df.step = r.step JOIN tf ON tf.who = r.constructorId AND tf.step = r.step
"""
