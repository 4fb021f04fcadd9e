"""Column functions on odd inputs."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.columns import (duration_ms, full_name, lap_time_ms,
                                       load_time_column, race_timestamp)
from paddock.plans import quality
from paddock.plans.datasets import SPECS
from paddock.sources import feed
from paddock.sources.lake import read_snapshot
from tests import oracle


def test_race_timestamp_parses_only_exact_clock_times(spark):
    d = dt.date(2020, 12, 13)
    rows = [(d, "13:10:00"), (d, "\\N"), (d, "unknown"), (d, "14:10"), (d, None),
            (None, "13:10:00"), (d, "24:00:00"), (d, " 13:10:00"), (d, "09:05:07")]
    df = spark.createDataFrame(rows, "date date, time string")
    got = [r.ts for r in df.select(race_timestamp("date", "time").alias("ts")).collect()]
    epoch = [None if v is None else int(v.replace(tzinfo=dt.timezone.utc).timestamp())
             if v.tzinfo is None else int(v.timestamp()) for v in got]
    assert epoch[0] == int(dt.datetime(2020, 12, 13, 13, 10, tzinfo=dt.timezone.utc).timestamp())
    assert epoch[1:8] == [None] * 7
    assert epoch[8] == int(dt.datetime(2020, 12, 13, 9, 5, 7, tzinfo=dt.timezone.utc).timestamp())


def test_race_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.date(2021, 7, 1), "10:00:00")], "date date, time string")
    expr = F.unix_seconds(race_timestamp("date", "time")).alias("s")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        in_la = df.select(expr).first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert in_la == int(dt.datetime(2021, 7, 1, 10, tzinfo=dt.timezone.utc).timestamp())


def test_full_name_is_null_when_a_part_is_missing(spark):
    df = spark.createDataFrame([("Ana", "Lo"), (None, "Lo"), (" Jan", "van der Berg  ")],
                               "f string, s string")
    got = [r.n for r in df.select(full_name("f", "s").alias("n")).collect()]
    assert got == ["Ana Lo", None, " Jan van der Berg  "]


def test_lap_and_duration_parsing(spark):
    df = spark.createDataFrame(
        [("1:23.456",), ("12:03.001",), ("83.456",), ("\\N",), ("",), (None,), ("1:2.345",),
         ("1:23.45",), ("23.456",), ("1:05.250",)], "t string")
    got = df.select(lap_time_ms("t").alias("lap"), duration_ms("t").alias("dur")).collect()
    assert [r.lap for r in got] == [83456, 723001, None, None, None, None, None, None, None,
                                    65250]
    assert [r.dur for r in got] == [83456, 723001, 83456, None, None, None, 62345, None, 23456,
                                    65250]


def test_fixed_load_time(spark):
    at = dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    got = spark.range(2).select(F.unix_seconds(load_time_column(at)).alias("s")).collect()
    assert {r.s for r in got} == {int(at.timestamp())}


def test_odd_times_become_null_instead_of_failing(spark):
    row = spark.createDataFrame([("99999999.000", "13:10:00\n", "1:30.000\n")], "d string, t string, l string").select(
        duration_ms("d"), race_timestamp(F.to_date(F.lit("2020-01-01")), "t"),
        lap_time_ms("l")).first()
    assert tuple(row) == (None, None, None)


def test_a_doubled_quote_stays_in_its_field(spark, tmp_path):
    (tmp_path / "x.csv").write_text('a,b\n"the ""old"" ring, north",2\n')
    assert tuple(feed.scan_csv_header(spark, str(tmp_path / "x.csv"), T.StructType().add("a", "string").add(
        "b", T.IntegerType())).first()) == ('the "old" ring, north', 2)


def test_quarantine_and_valid_results_hold_each_result_once(spark, sf_small, scratch):
    bad = quality.quarantine_results(spark, sf_small, f"{scratch}/results", f"{scratch}/bad")
    good = read_snapshot(spark, f"{scratch}/results", SPECS["results"].schema)
    ids = sorted(r[0] for r in bad.select("result_id").unionAll(good.select("result_id")).collect())
    assert ids == sorted(r[0] for r in oracle.duck(sf_small).sql("SELECT DISTINCT resultId FROM results").fetchall())
    assert "race_id=" in good.inputFiles()[0]
