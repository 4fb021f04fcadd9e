"""Lap, pit-stop and qualifying analytics.

Each lap, stop or qualifying entry counts once, however often it was
delivered; arrival order plays no part. Rows are dealt out by race and driver,
and copies fall together there, so that later steps for each driver need no
further shuffle. Windows hold one driver's race or one lap of one race --
never a whole race or driver history. Minima are the same with copies, so
they are found first, and only the few rows that reach them are cleared of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import duration_ms, lap_time_ms
from paddock.plans.feed_tables import feed_table, races_table
from paddock.plans.timing import ENTRY, by_entry, tasks_for


def _laps(spark: SparkSession, feed_dir: str, *values: str, tasks: int | None = None) -> DataFrame:
    """Each driver's laps of a race in one place, once each, with the values asked for."""
    return by_entry(feed_table(spark, feed_dir, "lap_times").select(*ENTRY, "lap", *values), tasks=tasks)


def rows_at_minimum(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the smallest non-NULL value of their group."""
    best = (df.groupBy(*group).agg(F.min(value).alias("_best"))
            .select(*[F.col(g).alias(f"_key{i}") for i, g in enumerate(group)], "_best")
            .where(F.col("_best").isNotNull()))
    keys = ([df[g].eqNullSafe(best[f"_key{i}"]) for i, g in enumerate(group)]
            + [df[value] == best["_best"]])
    return df.join(best, keys, "left_semi")


def fastest_lap_per_race(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The fastest lap(s) of each race, with driver and lap number."""
    laps = feed_table(spark, feed_dir, "lap_times").select(*ENTRY, "lap", "milliseconds")
    return rows_at_minimum(laps, ["race_id"], "milliseconds").distinct()


def circuit_lap_record(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The all-time fastest lap(s) at each circuit id."""
    races = races_table(spark, feed_dir).select("race_id", "circuit_id", "race_year")
    laps = (feed_table(spark, feed_dir, "lap_times").join(races, "race_id", "inner")
            .select("circuit_id", "race_id", "race_year", "driver_id", "lap", "milliseconds"))
    return rows_at_minimum(laps, ["circuit_id"], "milliseconds").distinct()


def driver_race_lap_stats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Laps completed, total, best and mean lap time per driver and race."""
    return _laps(spark, feed_dir, "milliseconds").groupBy(*ENTRY).agg(
        F.count(F.lit(1)).alias("laps"),
        F.sum("milliseconds").alias("total_ms"),
        F.min("milliseconds").alias("best_ms"),
        F.avg("milliseconds").alias("mean_ms"))


def lap_position_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Places gained on each lap versus the same driver's previous lap."""
    laps = _laps(spark, feed_dir, "position")
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    prev = F.when(F.lag("lap").over(w) == F.col("lap") - 1, F.lag("position").over(w))
    return (laps.select("race_id", "driver_id", "lap", "position", prev.alias("prev_position"))
            .withColumn("gained", F.col("prev_position") - F.col("position")))


def gap_to_leader(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Elapsed race time and gap to the leader at the end of every lap."""
    tasks = tasks_for(feed_table(spark, feed_dir, "lap_times"))
    laps = _laps(spark, feed_dir, "milliseconds", tasks=tasks)
    so_far = (Window.partitionBy("race_id", "driver_id").orderBy("lap")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    elapsed = laps.select(
        "race_id", "lap", "driver_id",
        F.sum(F.coalesce(F.col("milliseconds").cast("bigint"), F.lit(0))).over(so_far)
        .alias("elapsed_ms"))
    same_lap = Window.partitionBy("race_id", "lap")
    return elapsed.repartition(tasks, "race_id", "lap").withColumn("gap_ms", F.col("elapsed_ms") - F.min("elapsed_ms").over(same_lap))


def pit_stop_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stops, total and longest stop time per driver and race."""
    stops = by_entry(feed_table(spark, feed_dir, "pit_stops").select(*ENTRY, "stop", "milliseconds"))
    return stops.groupBy(*ENTRY).agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").alias("total_ms"),
        F.max("milliseconds").alias("longest_ms"))


def pit_duration_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each stop's duration text parsed and compared with its milliseconds."""
    stops = feed_table(spark, feed_dir, "pit_stops", once=True)
    return (stops.select("race_id", "driver_id", "stop", "duration", "milliseconds",
                         duration_ms("duration").alias("parsed_ms"))
            .withColumn("matches", F.col("parsed_ms") == F.col("milliseconds")))


def qualifying_best_time(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Best parsed session time and number of timed sessions per entry."""
    q = feed_table(spark, feed_dir, "qualifying", once=True)
    times = [lap_time_ms(c) for c in ("q1", "q2", "q3")]
    timed = sum(F.when(t.isNotNull(), 1).otherwise(0) for t in times)
    return q.select("qualify_id", "race_id", "driver_id",
                    F.least(*times).alias("best_ms"), timed.cast("int").alias("sessions_timed"))


def lap_time_percentiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Exact median and 90th percentile of each race's lap times.

    Spark's exact ``percentile`` keeps a value-to-count map per group and
    merges partial maps, so memory follows the number of distinct times in
    a race, not its row count, and a large race is pre-aggregated on every
    task before the shuffle. Interpolation is linear between neighbours.
    """
    laps = _laps(spark, feed_dir, "milliseconds").where(F.col("milliseconds").isNotNull())
    agg = laps.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile(F.col("milliseconds"), [0.5, 0.9]).alias("_p"))
    return agg.select("race_id", "laps", F.col("_p")[0].alias("p50_ms"),
                      F.col("_p")[1].alias("p90_ms"))


# --- reference SQL (DuckDB, over the raw feed tables as views) ---------------

_UNIQUE_LAPS = "(SELECT DISTINCT * FROM lap_times)"

FASTEST_LAP_PER_RACE_SQL = f"""
SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds FROM {_UNIQUE_LAPS} l
QUALIFY milliseconds = min(milliseconds) OVER (PARTITION BY raceId)
"""

CIRCUIT_LAP_RECORD_SQL = f"""
SELECT ra.circuitId AS circuit_id, l.raceId AS race_id, ra.year AS race_year,
       l.driverId AS driver_id, l.lap, l.milliseconds
FROM {_UNIQUE_LAPS} l JOIN races ra ON l.raceId = ra.raceId
QUALIFY l.milliseconds = min(l.milliseconds) OVER (PARTITION BY ra.circuitId)
"""

DRIVER_RACE_LAP_STATS_SQL = f"""
SELECT raceId AS race_id, driverId AS driver_id, CAST(count(DISTINCT lap) AS BIGINT) AS laps,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms, min(milliseconds) AS best_ms,
       avg(milliseconds) AS mean_ms
FROM {_UNIQUE_LAPS} l GROUP BY ALL
"""

LAP_POSITION_CHANGES_SQL = f"""
WITH l AS {_UNIQUE_LAPS}
SELECT l.raceId AS race_id, l.driverId AS driver_id, l.lap, l.position,
       p.position AS prev_position, p.position - l.position AS gained
FROM l LEFT JOIN l p ON p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap = l.lap - 1
"""

GAP_TO_LEADER_SQL = f"""
WITH e AS (SELECT raceId AS race_id, lap, driverId AS driver_id,
                  CAST(sum(coalesce(milliseconds, 0)) OVER (
                      PARTITION BY raceId, driverId ORDER BY lap
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS elapsed_ms
           FROM {_UNIQUE_LAPS} l)
SELECT *, elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS gap_ms FROM e
"""

PIT_STOP_SUMMARY_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, CAST(count(DISTINCT stop) AS BIGINT) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms, max(milliseconds) AS longest_ms
FROM (SELECT DISTINCT * FROM pit_stops) p GROUP BY ALL
"""

PIT_DURATION_CHECK_SQL = r"""
WITH p AS (SELECT DISTINCT * FROM pit_stops),
x AS (SELECT raceId AS race_id, driverId AS driver_id, stop, duration, milliseconds,
             CAST(CASE
               WHEN regexp_full_match(duration, '[0-9]+\.[0-9]{3}')
                 THEN CAST(split_part(duration, '.', 1) AS BIGINT) * 1000
                      + CAST(split_part(duration, '.', 2) AS BIGINT)
               WHEN regexp_full_match(duration, '[0-9]+:[0-9]+\.[0-9]{3}')
                 THEN (CAST(split_part(duration, ':', 1) AS BIGINT) * 60
                       + CAST(split_part(split_part(duration, ':', 2), '.', 1) AS BIGINT)) * 1000
                      + CAST(split_part(duration, '.', 2) AS BIGINT)
             END AS INTEGER) AS parsed_ms
      FROM p)
SELECT *, parsed_ms = milliseconds AS matches FROM x
"""

_LAP_TEXT_MS = r"""CAST(CASE WHEN regexp_full_match({c}, '[0-9]+:[0-9]{{2}}\.[0-9]{{3}}')
  THEN (CAST(split_part({c}, ':', 1) AS BIGINT) * 60
        + CAST(substr(split_part({c}, ':', 2), 1, 2) AS BIGINT)) * 1000
       + CAST(split_part({c}, '.', 2) AS BIGINT) END AS INTEGER)"""

QUALIFYING_BEST_TIME_SQL = f"""
WITH t AS (SELECT qualifyId, raceId, driverId, {_LAP_TEXT_MS.format(c='q1')} AS t1,
                  {_LAP_TEXT_MS.format(c='q2')} AS t2, {_LAP_TEXT_MS.format(c='q3')} AS t3
           FROM (SELECT DISTINCT * FROM qualifying) q)
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
       least(t1, t2, t3) AS best_ms,
       CAST((t1 IS NOT NULL)::INT + (t2 IS NOT NULL)::INT + (t3 IS NOT NULL)::INT AS INTEGER)
         AS sessions_timed
FROM t
"""

LAP_TIME_PERCENTILES_SQL = f"""
SELECT raceId AS race_id, CAST(count(*) AS BIGINT) AS laps,
       CAST(quantile_cont(milliseconds, 0.5) AS DOUBLE) AS p50_ms,
       CAST(quantile_cont(milliseconds, 0.9) AS DOUBLE) AS p90_ms
FROM {_UNIQUE_LAPS} l WHERE milliseconds IS NOT NULL GROUP BY raceId
"""


def lap_time_forecast(spark: SparkSession, feed_dir: str, recent_laps: int = 5) -> DataFrame:
    """Forecast each driver's next lap from the laps, stops and positions before it.

    The forecast is the mean of the clean laps among the last ``recent_laps``,
    else of all laps so far. A lap is clean if it is not the first, has no
    stop on it or on the lap before, and moved the driver by at most two
    places. There is a row for every lap from the second on, and one for the
    lap after the last known one, whose time is still NULL.
    """
    laps = _laps(spark, feed_dir, "position", "milliseconds")
    stops = (feed_table(spark, feed_dir, "pit_stops", once=True)
             .select("race_id", "driver_id", "lap").distinct().withColumn("_stop", F.lit(True)))
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    calm = F.coalesce(F.abs(F.col("position") - F.lag("position").over(w)) <= 2, F.lit(True))
    marked = (laps.join(stops, ["race_id", "driver_id", "lap"], "left")
              .withColumn("_clean", (F.col("lap") > 1) & F.col("_stop").isNull()
                          & F.lag("_stop").over(w).isNull() & calm))
    recent = w.rowsBetween(1 - recent_laps, Window.currentRow)
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    forecast = F.coalesce(F.avg(F.when(F.col("_clean"), F.col("milliseconds"))).over(recent),
                          F.avg("milliseconds").over(so_far))
    actual = F.when(F.lead("lap").over(w) == F.col("lap") + 1, F.lead("milliseconds").over(w))
    return (marked.select("race_id", "driver_id", (F.col("lap") + 1).alias("lap"),
                          F.col("position").alias("last_position"), actual.alias("milliseconds"),
                          forecast.alias("forecast_ms"))
            .withColumn("error_ms", F.col("milliseconds") - F.col("forecast_ms")))
