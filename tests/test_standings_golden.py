"""Hand-sized standings case: a tie broken by wins, a shared rank with a gap,
a change of team, a NULL position and an all-NULL total."""

from pyspark.sql import types as T

from paddock.plans.marts import constructor_standings, driver_standings

ROWS = [("A", "Red", 25.0, 1), ("A", "Red", 0.0, None), ("B", "Blue", 15.0, 3),
        ("B", "Blue", 10.0, 5), ("C", "Green", 25.0, 2), ("D", "Blue", 0.5, 10),
        ("D", "Green", 0.5, 10), ("E", "Grey", None, None)]

SCHEMA = T.StructType([
    T.StructField("race_year", T.IntegerType()), T.StructField("driver_name", T.StringType()),
    T.StructField("driver_nationality", T.StringType()), T.StructField("team", T.StringType()),
    T.StructField("points", T.FloatType()), T.StructField("position", T.IntegerType())])


def _race_results(spark):
    return spark.createDataFrame([(2020, d, "X", t, p, pos) for d, t, p, pos in ROWS], SCHEMA)


def test_driver_standings_golden(spark):
    got = {(r.driver_name, r.team, r.total_points, r.wins, r.rank)
           for r in driver_standings(_race_results(spark)).collect()}
    assert got == {("A", "Red", 25.0, 1, 1), ("B", "Blue", 25.0, 0, 2),
                   ("C", "Green", 25.0, 0, 2), ("D", "Blue", 0.5, 0, 4),
                   ("D", "Green", 0.5, 0, 4), ("E", "Grey", None, 0, 6)}


def test_constructor_standings_golden(spark):
    got = {(r.team, r.total_points, r.wins, r.rank)
           for r in constructor_standings(_race_results(spark)).collect()}
    assert got == {("Blue", 25.5, 0, 1), ("Green", 25.5, 0, 1), ("Red", 25.0, 1, 3),
                   ("Grey", None, 0, 4)}


def test_standings_types(spark):
    df = driver_standings(_race_results(spark))
    types = {f.name: f.dataType for f in df.schema.fields}
    assert types["total_points"] == T.DoubleType()
    assert types["wins"] == T.LongType()
    assert types["rank"] == T.IntegerType()


def test_points_agree_across_tables(spark, sf_mid):
    """Per season, driver totals, team totals and race results sum alike."""
    from pyspark.sql import functions as F

    from paddock.plans.marts import race_results_from_feed
    rr = race_results_from_feed(spark, sf_mid)
    by = {}
    for name, df in (("rr", rr.groupBy("race_year").agg(F.sum("points").alias("p"))),
                     ("drv", driver_standings(rr).groupBy("race_year")
                      .agg(F.sum("total_points").alias("p"))),
                     ("con", constructor_standings(rr).groupBy("race_year")
                      .agg(F.sum("total_points").alias("p")))):
        by[name] = {r.race_year: round(r.p or 0.0, 6) for r in df.collect()}
    assert by["rr"] == by["drv"] == by["con"]
