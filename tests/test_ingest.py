"""Loads from hand-written raw files in every delivery format.

The raw rows below are made up for the tests; they include the feed's odd
values: the null token \\N, padded and lower-case text, repeated rows,
unparseable start times and a name with a comma.
"""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paddock.plans import ingest
from paddock.sources.lake import Lake, read_snapshot, read_whole_snapshot, replace_partitions, write_snapshot
from paddock.versions import live_folder

AT = dt.datetime(2024, 5, 1, 12, 0, tzinfo=dt.timezone.utc)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _lake(root):
    raw = os.path.join(root, "raw")
    _write(f"{raw}/circuits.csv",
           "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
           "1,albert_park,\"Albert Park, Melbourne\",Melbourne,Australia,-37.84,144.96,10,http://x/1\n"
           "2,\\N,  Spa  ,Stavelot,Belgium,50.43,5.97,,http://x/2\n"
           "2,\\N,  Spa  ,Stavelot,Belgium,50.43,5.97,,http://x/2\n")
    _write(f"{raw}/races.csv",
           "raceId,year,round,circuitId,name,date,time,url\n"
           "10,2020,1,1,Abu Dhabi Grand Prix,2020-12-13,13:10:00,u\n"
           "11,2020,2,2,austrian grand prix ,2020-07-05,\\N,u\n"
           "12,2019,1,9,Austrian Grand Prix,2019-06-30,14:10,u\n"
           "13,2019,2,1,Austrian Grand Prix,,unknown,u\n")
    _write(f"{raw}/constructors.json",
           '{"constructorId":1,"constructorRef":"red","name":"RED ","nationality":" austrian","url":"u"}\n'
           '{"constructorId":2,"constructorRef":"blue","name":"Blue","nationality":"\\\\N","url":"u"}\n')
    _write(f"{raw}/drivers.json",
           '{"driverId":1,"driverRef":"a","number":44,"code":"AAA","name":{"forename":"Ana","surname":"van der Lo"},"dob":"1990-02-03","nationality":"Dutch","url":"u"}\n'
           '{"driverId":2,"driverRef":"b","code":"\\\\N","name":{"surname":"Solo"},"dob":"1991-01-01","nationality":"Dutch","url":"u"}\n'
           '{"driverId":2,"driverRef":"b","code":"\\\\N","name":{"surname":"Solo"},"dob":"1991-01-01","nationality":"Dutch","url":"u"}\n')
    _write(f"{raw}/results.json",
           '{"resultId":1,"raceId":10,"driverId":1,"constructorId":1,"number":44,"grid":1,"position":1,"positionText":"1","positionOrder":1,"points":25.5,"laps":58,"time":"1:30:00.123","milliseconds":5400123.0,"fastestLap":40,"rank":1,"fastestLapTime":"1:26.103","fastestLapSpeed":220.5,"statusId":1}\n'
           '{"resultId":2,"raceId":11,"driverId":2,"constructorId":2,"number":7,"grid":0,"positionText":"R","positionOrder":2,"points":0,"laps":3,"time":"\\\\N","fastestLap":null,"rank":null,"fastestLapTime":"\\\\N","statusId":5}\n')
    _write(f"{raw}/pit_stops.json", json.dumps([
        {"raceId": 10, "driverId": 1, "stop": "1", "lap": 12, "time": "13:40:01",
         "duration": "22.501", "milliseconds": 22501},
        {"raceId": 10, "driverId": 1, "stop": "2", "lap": 30, "time": "14:00:01",
         "duration": "1:02.010", "milliseconds": 62010}], indent=2))
    _write(f"{raw}/lap_times/lap_times_1.csv", "10,1,1,1,1:31.000,91000\n10,1,2,1,1:30.000,90000\n")
    _write(f"{raw}/lap_times/lap_times_2.csv", "10,1,2,1,1:30.000,90000\n11,2,1,3,\\N,\n")
    _write(f"{raw}/lap_times/notes.csv", "99,99,99,99,0:00.000,0\n")
    _write(f"{raw}/qualifying/qualifying_split_1.json", json.dumps([
        {"qualifyId": 1, "raceId": 10, "driverId": 1, "constructorId": 1, "number": 44,
         "position": 1, "q1": "1:20.000", "q2": "\\N", "q3": ""}], indent=2))
    _write(f"{raw}/qualifying/qualifying_split_2.json", json.dumps([
        {"qualifyId": 2, "raceId": 10, "driverId": 2, "constructorId": 2, "number": 7,
         "position": 2, "q1": None, "q2": "1:21.000", "q3": "1:20.500"}], indent=2))
    return Lake(raw=raw, processed=os.path.join(root, "processed"),
                presentation=os.path.join(root, "presentation"), raw_layout="delivery")


def test_circuits_keep_text_and_rows(spark, scratch):
    rows = ingest.ingest_circuits(spark, _lake(scratch), "feed-a", AT).orderBy("circuit_id").collect()
    assert [r.circuit_id for r in rows] == [1, 2, 2]
    assert rows[0].name == "Albert Park, Melbourne"
    assert rows[1].name == "  Spa  " and rows[1].circuit_ref == "\\N" and rows[1].altitude is None
    assert {r.data_source for r in rows} == {"feed-a"}
    assert {r.ingestion_date.replace(tzinfo=None) for r in rows} == {AT.replace(tzinfo=None)}


def test_races_timestamp_and_season_folders(spark, scratch):
    lake = _lake(scratch)
    df = ingest.ingest_races(spark, lake, load_time=AT)
    assert df.columns[-1] == "race_year"
    got = {r.race_id: r.race_timestamp for r in df.collect()}
    assert got[10] is not None and got[11] is None and got[12] is None and got[13] is None
    folders = sorted(os.listdir(live_folder(spark, lake.processed_path("races"))))
    assert [f for f in folders if f.startswith("race_year=")] == ["race_year=2019",
                                                                  "race_year=2020"]


def test_rerun_replaces_and_drops_absent_partitions(spark, scratch):
    lake = _lake(scratch)
    ingest.ingest_races(spark, lake, load_time=AT)
    _write(f"{lake.raw}/races.csv",
           "raceId,year,round,circuitId,name,date,time,url\n20,2021,1,1,X,2021-01-01,10:00:00,u\n")
    again = ingest.ingest_races(spark, lake, load_time=AT)
    assert [r.race_id for r in again.collect()] == [20]
    assert not [f for f in os.listdir(live_folder(spark, lake.processed_path("races"))) if "2019" in f or "2020" in f]


def test_drivers_flatten_name_and_keep_copies(spark, scratch):
    rows = ingest.ingest_drivers(spark, _lake(scratch), load_time=AT).collect()
    names = sorted((r.driver_id, r.name) for r in rows)
    assert names == [(1, "Ana van der Lo"), (2, None), (2, None)]
    assert {r.code for r in rows if r.driver_id == 2} == {"\\N"}


def test_results_partitioned_by_race_and_typed(spark, scratch):
    lake = _lake(scratch)
    df = ingest.ingest_results(spark, lake, load_time=AT)
    assert df.columns[-1] == "race_id" and "status_id" not in df.columns
    r = {x.result_id: x for x in df.collect()}
    assert r[1].points == 25.5 and r[1].milliseconds == 5400123.0
    assert r[2].position is None and r[2].time == "\\N" and r[2].fastest_lap_speed is None
    assert sorted(f for f in os.listdir(live_folder(spark, lake.processed_path("results")))
                  if f.startswith("race_id=")) == ["race_id=10", "race_id=11"]


def test_multiline_and_split_files(spark, scratch):
    lake = _lake(scratch)
    stops = ingest.ingest_pit_stops(spark, lake, load_time=AT).collect()
    assert sorted((s.stop, s.duration) for s in stops) == [("1", "22.501"), ("2", "1:02.010")]
    laps = ingest.ingest_lap_times(spark, lake, load_time=AT)
    assert laps.count() == 4  # the copy stays; notes.csv is not a split file
    assert laps.where(F.col("race_id") == 99).count() == 0
    quali = {q.qualify_id: q for q in ingest.ingest_qualifying(spark, lake, load_time=AT).collect()}
    assert quali[1].q3 == "" and quali[1].q2 == "\\N" and quali[2].q1 is None


def test_ingest_all_and_full_refresh(spark, scratch):
    lake = _lake(scratch)
    counts = {r.table_name: r.row_count for r in ingest.ingest_all(spark, lake, "x").collect()}
    assert counts == {"circuits": 3, "races": 4, "constructors": 2, "drivers": 3, "results": 2,
                      "pit_stops": 2, "lap_times": 4, "qualifying": 2}
    full = {r.table_name: r.row_count
            for r in ingest.lake_full_refresh(spark, lake, "x", AT).collect()}
    # Result 1 matches race 10 (circuit 1), driver 1 and team 1 once; result 2
    # matches race 11, whose circuit 2 and driver 2 were each delivered twice,
    # so the inner joins repeat it four times.
    assert full["race_results"] == 5
    assert full["driver_standings"] == 2 and full["constructor_standings"] == 2


def test_results_accept_either_spelling_of_milliseconds(spark, scratch):
    lake = _lake(scratch)
    _write(f"{lake.raw}/results.json",
           '{"resultId":5,"raceId":10,"driverId":1,"constructorId":1,"positionOrder":1,'
           '"miliseconds":5400500.0}\n'
           '{"resultId":6,"raceId":10,"driverId":1,"constructorId":1,"positionOrder":2,'
           '"milliseconds":5400900.0}\n')
    got = {r.result_id: r.milliseconds for r in ingest.ingest_results(spark, lake).collect()}
    assert got == {5: 5400500.0, 6: 5400900.0}


def test_a_failed_load_leaves_the_old_table_readable(spark, scratch):
    table = f"{scratch}/table"
    write_snapshot(spark.range(5), table)
    before = read_snapshot(spark, table)
    broken = spark.range(1000).selectExpr("CASE WHEN id = 999 THEN raise_error('made to fail') ELSE id END AS id")
    with pytest.raises(Exception, match="made to fail"):
        write_snapshot(broken.repartition(4), table)
    assert read_snapshot(spark, table).count() == 5
    assert len(os.listdir(f"{table}/_versions")) == 1
    # A reader who began before a later load still finds its rows, and a table may be built from itself.
    write_snapshot(read_snapshot(spark, table).where("id < 2"), table)
    assert (before.count(), read_snapshot(spark, table).count()) == (5, 2)


def test_a_folder_per_race_holds_one_file_and_keeps_every_row(spark, scratch):
    rows = spark.range(30_000).selectExpr("id AS result_id", "nullif(id % 3, 2) * 7 AS race_id", "current_timestamp() AS at")
    rows = rows.localCheckpoint()
    write_snapshot(rows, scratch, ["race_id"])
    folder = live_folder(spark, scratch)
    assert {name: os.listdir(f"{folder}/{name}") for name in os.listdir(folder)} == {
        f"race_id={key}": ["part-0.parquet"] for key in ("0", "7", "__HIVE_DEFAULT_PARTITION__")}
    stored = read_snapshot(spark, scratch, rows.schema).select(*rows.columns)
    assert stored.count() == 30_000 and not rows.exceptAll(stored).count()


def test_a_whole_table_of_race_folders_is_read_by_few_tasks(spark, scratch):
    rows = spark.range(3_000).selectExpr("id AS result_id", "nullif(id % 300, 2) AS race_id", "current_timestamp() AS at",
                                         "if(id % 7 = 0, NULL, concat('é', id)) AS name").localCheckpoint()
    write_snapshot(rows, scratch, ["race_id"])
    # Folders replaced later are written by Spark, which stores times in another way.
    replace_partitions(rows.where("race_id < 20"), scratch, ["race_id"])
    stored = read_whole_snapshot(spark, scratch, rows.schema, ["race_id"])
    assert stored.schema == rows.schema and not stored.inputFiles()
    assert stored.count() == 3_000 and not rows.exceptAll(stored).count()
    assert stored.rdd.getNumPartitions() == 4 * spark.sparkContext.defaultParallelism
    # Its size is unknown, so it is never taken for a table small enough to send to all tasks.
    plan = spark.range(10**9).join(stored, F.col("id") == stored["race_id"])._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" not in plan


def test_few_columns_of_race_folders_are_read_alone(spark, scratch):
    rows = spark.range(900).selectExpr("id AS result_id", "nullif(id % 30, 2) AS race_id", "id * 2 AS points").localCheckpoint()
    write_snapshot(rows, scratch, ["race_id"])
    # Files lack this column, so a job that read it here would fail.
    schema = rows.schema.add("missing", "string")
    for columns in (["points", "race_id"], ["race_id"], ["points"]):
        stored = read_whole_snapshot(spark, scratch, schema, ["race_id"], columns)
        assert stored.columns == columns
        assert sorted(map(str, stored.collect())) == sorted(map(str, rows.select(*columns).collect()))


def test_files_of_few_rows_hold_no_dictionaries_or_statistics(spark, scratch):
    write_snapshot(spark.range(20).selectExpr("id AS result_id", "id % 2 AS race_id"), scratch, ["race_id"])
    column = pq.read_metadata(f"{live_folder(spark, scratch)}/race_id=1/part-0.parquet").row_group(0).column(0)
    assert not column.has_dictionary_page and not column.is_stats_set


def test_an_empty_partitioned_table_reads_as_no_rows(spark, scratch):
    rows = spark.createDataFrame([], "result_id long, race_id long")
    write_snapshot(rows, scratch, ["race_id"])
    assert read_snapshot(spark, scratch, rows.schema).count() == 0
