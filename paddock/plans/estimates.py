"""Sketch-based estimates for very large feeds.

Each estimate is a mergeable sketch built per task and combined in the
shuffle, so memory per group is fixed by the sketch size, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.feed_tables import feed_table, races_table

# Theta sketch size (log2 of nominal entries): exact below 2**16 distinct
# values per group, relative standard error about 0.4% above.
THETA_LG_ENTRIES = 16
# KLL sketch size parameter: normalised rank error around 0.1%.
KLL_K = 2000
# Ranks at which a sketch is read: neighbouring laps stay apart below 1,000 laps.
RANK_STEPS = 1000


def approx_distinct_drivers_per_season(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated distinct drivers per season, from a theta sketch per season.

    The sketch keeps every hash while a season has fewer distinct drivers
    than its nominal size, so small seasons are counted exactly.
    """
    results = feed_table(spark, feed_dir, "results").select("race_id", "driver_id")
    races = races_table(spark, feed_dir).select("race_id", "race_year")
    rows = results.join(races, "race_id", "inner").where(F.col("driver_id").isNotNull())
    return rows.groupBy("race_year").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("driver_id", THETA_LG_ENTRIES))
        .cast("double").alias("drivers_estimate"))


def approx_lap_time_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated median and 90th percentile lap time per race (KLL sketch)."""
    laps = (feed_table(spark, feed_dir, "lap_times", once=True)
            .where(F.col("milliseconds").isNotNull()))
    agg = laps.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.kll_sketch_agg_bigint(F.col("milliseconds").cast("bigint"), KLL_K).alias("_s"))
    steps = F.array(*[F.lit(i / RANK_STEPS) for i in range(RANK_STEPS + 1)])
    ranked = agg.select("race_id", "laps", F.kll_sketch_get_quantile_bigint("_s", steps).alias("_times"))
    return ranked.select("race_id", "laps", _between_laps(0.5).alias("p50_ms"), _between_laps(0.9).alias("p90_ms"))


def _between_laps(share: float) -> Column:
    """The quantile between its two neighbouring laps, in proportion.

    Each lap is read off at the step nearest to the middle of its own rank.
    """
    place = (F.col("laps") - 1) * share
    lap = lambda i: F.get("_times", F.round((i + 0.5) / F.col("laps") * RANK_STEPS).cast("int")).cast("double")
    low, high = lap(F.floor(place)), lap(F.ceil(place))
    return low + (high - low) * (place - F.floor(place))


def approx_hot_drivers(spark: SparkSession, feed_dir: str, threshold: float = 0.01) -> DataFrame:
    """Drivers holding at least ``threshold`` of all lap rows, with their share.

    Counts per driver are an aggregate with a map-side combine, so each task
    ships one partial count per driver it saw; the total row count is a
    scalar subquery evaluated once. The shares are therefore exact, which
    satisfies any stated error bound, at the cost of one row per distinct
    driver in the shuffle.
    """
    laps = feed_table(spark, feed_dir, "lap_times").select("driver_id")
    per_driver = laps.groupBy("driver_id").agg(F.count(F.lit(1)).alias("_n"))
    total = laps.agg(F.count(F.lit(1))).scalar()
    return (per_driver.select("driver_id", (F.col("_n") / total).alias("share_estimate"))
            .where(F.col("share_estimate") >= threshold))


# --- reference SQL (DuckDB): the exact values the estimates must approach ----

EXACT_DISTINCT_DRIVERS_PER_SEASON_SQL = """
SELECT ra.year AS race_year, CAST(count(DISTINCT r.driverId) AS DOUBLE) AS drivers_estimate
FROM results r JOIN races ra ON r.raceId = ra.raceId GROUP BY ra.year
"""

EXACT_HOT_DRIVERS_SQL = """
SELECT driverId AS driver_id, count(*) / (SELECT count(*) FROM lap_times) AS share_estimate
FROM lap_times GROUP BY driverId
HAVING count(*) / (SELECT count(*) FROM lap_times) >= 0.01
"""
