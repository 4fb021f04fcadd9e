"""Data-quality jobs: redelivered rows, dangling references, quarantine.

Nothing in the raw feed is deduplicated or validated. These jobs make the
problems visible (orphan counts), remove copies by the feed's own copy
keys, and split results into loadable rows and a quarantine with a reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.dedup import drop_redelivered
from paddock.plans.datasets import SPECS, to_processed
from paddock.scratch import ScratchTables
from paddock.sources.feed import Feed
from paddock.sources.lake import read_snapshot, write_snapshot

# Child column -> (parent table, parent id), in report order.
REFERENCE_CHECKS: tuple[tuple[str, str, str, str], ...] = (
    ("results", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("races", "circuitId", "circuits", "circuitId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
)

RESULTS_KEYED_COLUMNS = (
    ("resultId", "result_id"), ("raceId", "race_id"), ("driverId", "driver_id"),
    ("constructorId", "constructor_id"), ("number", "number"), ("grid", "grid"),
    ("position", "position"), ("positionText", "position_text"),
    ("positionOrder", "position_order"), ("points", "points"), ("laps", "laps"),
    ("time", "time"), ("milliseconds", "milliseconds"), ("fastestLap", "fastest_lap"),
    ("rank", "rank"), ("fastestLapTime", "fastest_lap_time"),
    ("fastestLapSpeed", "fastest_lap_speed"), ("statusId", "status_id"))


def referential_orphans(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per reference check with its number of orphan rows, as delivered.

    Every table is read once, and its rows are counted for each id before
    anything is shuffled. The ids of all parents then meet the counts in one join.
    """
    feed = Feed(spark, feed_dir)
    parents = list(dict.fromkeys((p, pc) for _, _, p, pc in REFERENCE_CHECKS))
    numbered = list(enumerate(REFERENCE_CHECKS))

    def references(child: str) -> DataFrame:
        return feed.table(child).select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("check"), F.lit(parents.index((p, pc))).alias("parent"), F.col(cc).alias("id"))
            for i, (c, cc, p, pc) in numbered if c == child])))

    counts = (reduce(DataFrame.unionByName, map(references, dict.fromkeys(c for c, _, _, _ in REFERENCE_CHECKS)))
              .groupBy("check", "parent", "id").agg(F.count(F.lit(1)).alias("rows")))
    known = reduce(DataFrame.unionByName, [
        feed.table(p).select(F.lit(i).alias("parent"), F.col(pc).alias("id")) for i, (p, pc) in enumerate(parents)])
    orphans = counts.join(known, ["parent", "id"], "left_anti").groupBy("check").agg(F.sum("rows").alias("rows"))
    names = spark.createDataFrame([(i, f"{c}.{cc}") for i, (c, cc, _, _) in numbered], "check int, check_name string")
    return names.join(orphans, "check", "left").select("check_name", F.coalesce("rows", F.lit(0)).alias("orphan_rows"))


def results_keyed(results_raw: DataFrame) -> DataFrame:
    """All 18 result fields in snake case, one row per result id."""
    unique = drop_redelivered(results_raw, ["resultId"])
    return unique.select(*[F.col(a).alias(b) for a, b in RESULTS_KEYED_COLUMNS])


def results_dedup_by_key(spark: SparkSession, feed_dir: str) -> DataFrame:
    return results_keyed(Feed(spark, feed_dir).table("results"))


def classify_results(results_raw: DataFrame, races: DataFrame, drivers: DataFrame,
                     constructors: DataFrame) -> DataFrame:
    """Unique results with ``reason``: NULL when loadable, else the first failing
    check of unknown_race, unknown_driver, unknown_constructor.

    Each check is a left join against the parent's distinct ids (so a parent
    delivered twice cannot multiply results), marking a match with a flag.
    """
    res = results_keyed(results_raw)

    def known(df: DataFrame, raw_col: str, key: str, flag: str) -> DataFrame:
        return df.select(F.col(raw_col).alias(key)).distinct().withColumn(flag, F.lit(True))

    flagged = (res.join(known(races, "raceId", "race_id", "_race"), "race_id", "left")
               .join(known(drivers, "driverId", "driver_id", "_driver"), "driver_id", "left")
               .join(known(constructors, "constructorId", "constructor_id", "_team"),
                     "constructor_id", "left"))
    reason = (F.when(F.col("_race").isNull(), "unknown_race")
              .when(F.col("_driver").isNull(), "unknown_driver")
              .when(F.col("_team").isNull(), "unknown_constructor"))
    return flagged.withColumn("reason", reason).drop("_race", "_driver", "_team")


QUARANTINE_COLUMNS = ("result_id", "race_id", "driver_id", "constructor_id", "reason")


def quarantine_results(spark: SparkSession, feed_dir: str, valid_path: str, quarantine_path: str,
                       data_source: str = "") -> DataFrame:
    """Write loadable results and quarantined ones to two tables; return the quarantine.

    Loadable rows get the shape and the race folders of the processed results
    table. Both tables come from one stored classification, so together they
    hold each distinct result once.
    """
    feed = Feed(spark, feed_dir)
    scratch = ScratchTables(spark, "quarantine")
    classified = scratch.keep(
        classify_results(feed.table("results"), feed.table("races"), feed.table("drivers"),
                         feed.table("constructors")).select(*QUARANTINE_COLUMNS), "classified")
    loadable = classified.where("reason IS NULL").select(F.col("result_id").alias("resultId"))
    valid = drop_redelivered(feed.table("results"), ["resultId"]).join(loadable, "resultId", "left_semi")
    write_snapshot(to_processed("results", valid, data_source), valid_path, SPECS["results"].partition_by)
    write_snapshot(classified.where("reason IS NOT NULL"), quarantine_path)
    scratch.clear()
    return read_snapshot(spark, quarantine_path)


LAP_TIMES_COLUMNS = (("raceId", "race_id"), ("driverId", "driver_id"), ("lap", "lap"),
                     ("position", "position"), ("time", "time"),
                     ("milliseconds", "milliseconds"))


def distinct_lap_times(lap_times_raw: DataFrame) -> DataFrame:
    """One row per distinct lap row (copies once, late rows kept)."""
    return drop_redelivered(
        lap_times_raw.select(*[F.col(a).alias(b) for a, b in LAP_TIMES_COLUMNS]))


def write_lap_times_dedup(spark: SparkSession, feed_dir: str, path: str) -> DataFrame:
    """Replace the table at ``path`` with the deduplicated lap times."""
    write_snapshot(distinct_lap_times(Feed(spark, feed_dir).table("lap_times")), path)
    return read_snapshot(spark, path)


# --- reference SQL (DuckDB, over the raw feed tables as views) ---------------

REFERENTIAL_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc}' AS check_name, CAST(count(*) AS BIGINT) AS orphan_rows FROM {c} x "
    f"WHERE x.{cc} IS NULL OR NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc})"
    for c, cc, p, pc in REFERENCE_CHECKS)

RESULTS_DEDUP_BY_KEY_SQL = ("SELECT DISTINCT "
                            + ", ".join(f"{a} AS {b}" for a, b in RESULTS_KEYED_COLUMNS)
                            + " FROM results")

RESULTS_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id,
         CASE WHEN NOT EXISTS (SELECT 1 FROM races x WHERE x.raceId = r.raceId) THEN 'unknown_race'
              WHEN NOT EXISTS (SELECT 1 FROM drivers x WHERE x.driverId = r.driverId)
                THEN 'unknown_driver'
              WHEN NOT EXISTS (SELECT 1 FROM constructors x
                               WHERE x.constructorId = r.constructorId)
                THEN 'unknown_constructor' END AS reason
  FROM (SELECT DISTINCT * FROM results) r) q
WHERE reason IS NOT NULL
"""

LAP_TIMES_DEDUP_SQL = ("SELECT DISTINCT "
                       + ", ".join(f"{a} AS {b}" for a, b in LAP_TIMES_COLUMNS)
                       + " FROM lap_times")
