"""Simple statistical models over results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.effects import additive_effects
from paddock.plans.feed_tables import feed_table, races_table
from paddock.plans.racing import qualifying_best_time
from paddock.scratch import ScratchTables


def finish_position_regression(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per season, the least-squares line of finishing order on starting slot.

    Spark's ``regr_slope`` / ``regr_intercept`` accumulate co-moments with a
    numerically stable merge, one small buffer per season. They are NULL
    when fewer than two rows or all start slots are equal.
    """
    results = feed_table(spark, feed_dir, "results", once=True)
    races = races_table(spark, feed_dir).select("race_id", "race_year")
    rows = (results.join(races, "race_id", "inner").where(F.col("grid") > 0)
            .select("race_year", F.col("grid").cast("double").alias("x"),
                    F.col("position_order").cast("double").alias("y")))
    return rows.groupBy("race_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"))


def driver_car_effects(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Driver skill apart from car speed, from each entry's gap to the race's best qualifying lap.

    A car is a team in one season. Drivers who change teams, and teammates who
    share a car, tell the two sides apart. Effects are in percent of the best
    lap, negative is faster.
    """
    entry = feed_table(spark, feed_dir, "qualifying", once=True).select("qualify_id", "constructor_id")
    races = races_table(spark, feed_dir).select("race_id", "race_year")
    timed = (qualifying_best_time(spark, feed_dir).where(F.col("best_ms") > 0)
             .join(entry, "qualify_id").join(races, "race_id"))
    best = timed.groupBy("race_id").agg(F.min("best_ms").alias("_race_best"))
    gaps = timed.join(best, "race_id").withColumn("gap", 100 * (F.col("best_ms") / F.col("_race_best") - 1))
    effects = additive_effects(gaps, ["driver_id"], ["constructor_id", "race_year"], "gap")
    return effects.select(F.when(F.col("driver_id").isNull(), "car").otherwise("driver").alias("kind"),
                          F.coalesce("driver_id", "constructor_id").alias("id"), "race_year", "entries", "effect")


# --- reference SQL (DuckDB, over the raw feed tables as views) ---------------

FINISH_POSITION_REGRESSION_SQL = """
SELECT ra.year AS race_year, CAST(count(*) AS BIGINT) AS n,
       regr_slope(positionOrder, grid) AS slope, regr_intercept(positionOrder, grid) AS intercept
FROM (SELECT DISTINCT * FROM results) r JOIN races ra ON r.raceId = ra.raceId
WHERE r.grid > 0 GROUP BY ra.year
"""


def _entries_with_features(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per unique result of a known race, with pre-race features.

    grid (pit-lane starts as the back of the grid), qualifying position,
    points the driver scored earlier in the same season, the driver's total
    of the previous season and the share of its entries that scored, the
    share of all entries that scored in the previous season (how generous
    the era's points system is), and the field size of the race. History
    windows hold one driver-season.
    """
    from pyspark.sql import Window
    results = feed_table(spark, feed_dir, "results", once=True)
    races = races_table(spark, feed_dir).select("race_id", "race_year", "race_date")
    quali = (feed_table(spark, feed_dir, "qualifying", once=True)
             .groupBy("race_id", "driver_id").agg(F.min("position").alias("quali_position")))
    rows = (results.join(races, "race_id", "inner")
            .join(quali, ["race_id", "driver_id"], "left"))
    season_so_far = (Window.partitionBy("driver_id", "race_year")
                     .orderBy(F.col("race_date").asc_nulls_last(), "race_id")
                     .rowsBetween(Window.unboundedPreceding, -1))
    scored = (F.coalesce(F.col("points"), F.lit(0.0)) > 0).cast("double")
    season_totals = (rows.groupBy("driver_id", "race_year")
                     .agg(F.sum("points").alias("_season_points"),
                          F.avg(scored).alias("_driver_rate"))
                     .select("driver_id", (F.col("race_year") + 1).alias("race_year"),
                             F.col("_season_points").alias("prev_season_points"),
                             F.col("_driver_rate").alias("prev_season_driver_rate")))
    field = rows.groupBy("race_id").agg(F.count(F.lit(1)).cast("double").alias("field_size"))
    # The share of entries that scored in the previous season: how generous
    # the points system of the era is, known before the season starts.
    scoring_rate = (rows.groupBy("race_year")
                    .agg(F.avg(scored).alias("_rate"))
                    .select((F.col("race_year") + 1).alias("race_year"),
                            F.col("_rate").alias("prev_season_scoring_rate")))
    back = F.lit(40.0)
    return (rows.join(season_totals, ["driver_id", "race_year"], "left")
            .join(scoring_rate, "race_year", "left")
            .join(field, "race_id", "left")
            .select("result_id", "race_id", "driver_id", "race_year",
                    F.when(F.col("grid") > 0, F.col("grid").cast("double")).otherwise(back)
                    .alias("grid_slot"),
                    F.coalesce(F.col("quali_position").cast("double"), back)
                    .alias("quali_slot"),
                    F.coalesce(F.sum("points").over(season_so_far), F.lit(0.0))
                    .cast("double").alias("season_points_before"),
                    F.coalesce(F.col("prev_season_points"), F.lit(0.0)).cast("double")
                    .alias("prev_season_points"),
                    F.coalesce(F.col("prev_season_scoring_rate"), F.lit(0.5))
                    .alias("prev_season_scoring_rate"),
                    F.coalesce(F.col("prev_season_driver_rate"), F.lit(0.5))
                    .alias("prev_season_driver_rate"),
                    "field_size",
                    (F.coalesce(F.col("points"), F.lit(0.0)) > 0).cast("double").alias("label")))


FEATURES = ("grid_slot", "quali_slot", "season_points_before", "prev_season_points",
            "prev_season_scoring_rate", "prev_season_driver_rate", "field_size")


def points_finish_classifier(spark: SparkSession, feed_dir: str,
                             held_out_seasons: int = 5) -> DataFrame:
    """Train a logistic regression on earlier seasons; score the latest ones.

    Seasons before the last ``held_out_seasons`` train the model (MLlib's
    distributed optimiser); every entry of the held-out seasons is scored.
    Output: one row per held-out entry with its label, probability of
    scoring points and 0/1 prediction. Without earlier seasons there is nothing
    to learn from and the result is empty.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    scratch = ScratchTables(spark, "points-finish")
    entries = scratch.keep(_entries_with_features(spark, feed_dir), "entries")
    cutoff = (entries.agg(F.max("race_year")).first()[0] or 0) - held_out_seasons
    train = entries.where(F.col("race_year") <= cutoff)
    test = entries.where(F.col("race_year") > cutoff)
    if train.isEmpty():
        scored = test.limit(0).withColumns({"_scored": F.lit(0.0), "prediction": F.lit(0.0)})
    else:
        pipeline = Pipeline(stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50)])
        scored = pipeline.fit(train).transform(test).withColumn("_scored", vector_to_array("probability")[1])
    return scratch.finish(scored.select(
        "result_id", "race_id", "driver_id", "race_year", *FEATURES, F.col("label").cast("int").alias("scored_points"),
        F.col("_scored").alias("probability"), F.col("prediction").cast("int").alias("predicted")))
