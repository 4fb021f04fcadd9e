"""Live jobs over arriving files: copies across batches, late rows, and restarts.

The lap, stop and result rows are made up for the tests.
"""

import os

import pytest
from pyspark.errors import StreamingQueryException

from paddock.plans import ingest
from paddock.sources.lake import Lake
from paddock.sources.schemas import RAW_SCHEMAS
from paddock.streaming import keyed_table, live
from paddock.streaming.keyed_table import read_current
from paddock.versions import VersionedTable

LAPS_1 = [(1, 7, 1, 3, "1:31.000", 91000), (1, 7, 2, 2, "1:30.000", 90000)]
LAPS_2 = [(1, 7, 2, 2, "1:30.000", 90000), (1, 8, 1, 1, "1:29.000", 89000)]
# Arrives after lap 3: a late row for lap 1 of driver 8 and a copy of lap 2.
LAPS_3 = [(1, 8, 3, 1, "1:28.500", 88500), (2, 7, 1, 1, "\\N", None)]
LAPS_4 = [(1, 8, 1, 1, "1:29.000", 89000), (1, 7, 2, 2, "1:30.000", 90000)]


def _add_file(spark, folder, rows, name):
    df = spark.createDataFrame(rows, RAW_SCHEMAS[name])
    df.coalesce(1).write.mode("append").parquet(folder)


def test_lap_jobs_resume_without_loss_or_double_count(spark, scratch):
    src = os.path.join(scratch, "laps")
    ck = os.path.join(scratch, "ck")
    _add_file(spark, src, LAPS_1, "lap_times")
    _add_file(spark, src, LAPS_2, "lap_times")
    kw = {"max_files_per_trigger": 1}
    live.lap_times_ingest(spark, src, f"{scratch}/ingest", f"{ck}/ingest", "live", **kw)
    live.live_positions(spark, src, f"{scratch}/pos", f"{ck}/pos", **kw)
    live.running_fastest_lap(spark, src, f"{scratch}/fast", f"{ck}/fast", **kw)
    # Stop, more files arrive, restart from the same checkpoints.
    _add_file(spark, src, LAPS_3, "lap_times")
    _add_file(spark, src, LAPS_4, "lap_times")
    ingested = live.lap_times_ingest(spark, src, f"{scratch}/ingest", f"{ck}/ingest", "live", **kw)
    positions = live.live_positions(spark, src, f"{scratch}/pos", f"{ck}/pos", **kw)
    fastest = live.running_fastest_lap(spark, src, f"{scratch}/fast", f"{ck}/fast", **kw)

    keys = sorted((r.race_id, r.driver_id, r.lap) for r in ingested.collect())
    assert keys == [(1, 7, 1), (1, 7, 2), (1, 8, 1), (1, 8, 3), (2, 7, 1)]
    assert {r.data_source for r in ingested.collect()} == {"live"}
    assert sorted((r.race_id, r.driver_id, r.last_lap, r.position)
                  for r in positions.collect()) == [(1, 7, 2, 2), (1, 8, 3, 1), (2, 7, 1, 1)]
    assert sorted((r.race_id, r.best_ms, r.rows_seen) for r in fastest.collect()) == [
        (1, 88500, 7), (2, None, 1)]


def test_batch_and_streamed_loads_share_the_lap_table(spark, scratch):
    src, feed = os.path.join(scratch, "laps"), os.path.join(scratch, "feed")
    _add_file(spark, f"{feed}/lap_times.parquet", LAPS_1, "lap_times")
    lake = Lake(feed, f"{scratch}/processed", f"{scratch}/presentation", "parquet")
    keys = lambda df: sorted((r.race_id, r.driver_id, r.lap) for r in df.collect())
    batch = lambda: keys(ingest.ingest_lap_times(spark, lake))
    stream = lambda: keys(live.lap_times_ingest(spark, src, lake.processed_path("lap_times"), f"{scratch}/ck"))
    assert batch() == [(1, 7, 1), (1, 7, 2)]
    _add_file(spark, src, LAPS_2, "lap_times")
    assert stream() == [(1, 7, 1), (1, 7, 2), (1, 8, 1)]
    assert batch() == [(1, 7, 1), (1, 7, 2)]
    _add_file(spark, src, LAPS_3, "lap_times")
    assert stream() == [(1, 7, 1), (1, 7, 2), (1, 8, 3), (2, 7, 1)]


def test_pit_stop_counts_and_live_standings(spark, scratch):
    stops = os.path.join(scratch, "stops")
    s1 = [(1, 7, "1", 10, "13:00:00", "22.000", 22000), (1, 8, "1", 11, "13:01:00", "24.000", 24000)]
    s2 = [(1, 7, "1", 10, "13:00:00", "22.000", 22000), (1, 7, "2", 30, "13:40:00", "20.000", 20000)]
    _add_file(spark, stops, s1, "pit_stops")
    _add_file(spark, stops, s2, "pit_stops")
    got = live.pit_stop_counts(spark, stops, f"{scratch}/pit", f"{scratch}/ck-pit",
                               max_files_per_trigger=1).collect()
    assert [(r.race_id, r.stops, r.mean_ms) for r in got] == [(1, 3, 22000.0)]

    results = os.path.join(scratch, "results")

    def win(result_id, race_id, driver_id):
        return (result_id, race_id, driver_id, 1, 44, 1, 1, "1", 1, 25.0, 50, "\\N", None,
                None, None, "\\N", None, 1, None)

    races = spark.createDataFrame(
        [(100, 2020, 1, 1, "A", None, None, "u"), (101, 2021, 1, 1, "B", None, None, "u")],
        RAW_SCHEMAS["races"])
    _add_file(spark, results, [win(1, 100, 7), win(2, 100, 8)], "results")
    # Result 1 arrives again; race 999 is unknown.
    _add_file(spark, results, [win(1, 100, 7), win(3, 999, 7), win(4, 101, 7)], "results")
    standings = live.live_driver_standings(spark, results, races, f"{scratch}/st",
                                           f"{scratch}/ck-st", max_files_per_trigger=1)
    assert sorted((r.race_year, r.driver_id, r.total_points, r.wins)
                  for r in standings.collect()) == [(2020, 7, 25.0, 1), (2020, 8, 25.0, 1),
                                                    (2021, 7, 25.0, 1)]


def test_board_table_holds_one_row_per_key_and_one_query_only(spark, scratch):
    src, table = os.path.join(scratch, "laps"), f"{scratch}/board"
    os.makedirs(f"{scratch}/nothing")
    assert live.live_positions(spark, f"{scratch}/nothing", f"{scratch}/empty", f"{scratch}/ck-empty").count() == 0
    for rows in (LAPS_1, LAPS_2, LAPS_3):
        _add_file(spark, src, rows, "lap_times")
        live.live_positions(spark, src, table, f"{scratch}/ck")
    schema = live.latest_positions(spark.read.schema(RAW_SCHEMAS["lap_times"]).parquet(src)).schema
    stored = lambda: read_current(spark, table, schema, ["race_id", "driver_id"])
    assert sorted((r.race_id, r.driver_id, r.last_lap) for r in stored().collect()) == [(1, 7, 2), (1, 8, 3), (2, 7, 1)]
    with pytest.raises(StreamingQueryException, match="not kept by this query"):
        live.live_positions(spark, src, table, f"{scratch}/ck-other")
    assert stored().count() == 3


@pytest.mark.parametrize("after_publishing", [False, True])
def test_a_stop_around_publishing_loses_no_row(spark, scratch, monkeypatch, after_publishing):
    src, table, publish = f"{scratch}/laps", f"{scratch}/board", VersionedTable.publish
    run = lambda: sorted(map(tuple, live.live_positions(spark, src, table, f"{scratch}/ck", max_files_per_trigger=1).collect()))

    def stop(self, version):
        if after_publishing:
            publish(self, version)
        raise RuntimeError("stopped here")

    _add_file(spark, src, LAPS_1, "lap_times")
    run()
    _add_file(spark, src, LAPS_3, "lap_times")
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "publish", stop)
        with pytest.raises(StreamingQueryException, match="stopped here"):
            run()
    assert run() == [(1, 7, 2, 2), (1, 8, 3, 1), (2, 7, 1, 1)]


def test_merged_versions_hold_the_same_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed_table, "MERGE_AFTER", 2)
    src, table = f"{scratch}/laps", f"{scratch}/board"
    for lap in range(1, 12):
        _add_file(spark, src, [(1, lap % 3, lap, lap, "\\N", None)], "lap_times")
    board = live.live_positions(spark, src, table, f"{scratch}/ck", max_files_per_trigger=1)
    assert sorted(map(tuple, board.collect())) == [(1, 0, 9, 9), (1, 1, 10, 10), (1, 2, 11, 11)]
    assert len(os.listdir(f"{table}/_versions")) < 9


@pytest.mark.parametrize("stops_first", [False, True])
def test_pit_board_fills_in_whichever_feed_is_ahead(spark, scratch, stops_first):
    stops, laps = f"{scratch}/stops", f"{scratch}/laps"
    made = [(1, 7, "1", 2, "13:00:00", "22.000", 22000), (1, 7, "2", 3, "13:01:00", "20.000", 20000),
            (1, 8, "1", 1, "13:00:00", "24.000", 24000), (2, 9, "1", 5, "13:00:00", "24.000", 24000)]
    timed = [(1, 7, lap, position, "\\N", None) for lap, position in ((1, 3), (2, 4), (3, 6), (4, None))] + [(1, 8, 2, 1, "\\N", None)]
    feeds = [(laps, timed[:2], "lap_times"), (laps, timed[2:] + timed[:1], "lap_times"), (stops, made, "pit_stops")]
    for folder in (stops, laps):
        os.makedirs(folder)
    for folder, rows, name in feeds[::-1] if stops_first else feeds:
        _add_file(spark, folder, rows, name)
        board = live.pit_places(spark, stops, laps, f"{scratch}/board", f"{scratch}/ck")
    _add_file(spark, stops, made[:2], "pit_stops")  # copies
    board = live.pit_places(spark, stops, laps, f"{scratch}/board", f"{scratch}/ck")
    assert sorted(map(tuple, board.collect())) == [(1, 7, "1", 2, 3, 6, 3), (1, 7, "2", 3, 4, None, None),
                                                   (1, 8, "1", 1, None, 1, None), (2, 9, "1", 5, None, None, None)]


def test_pit_board_keeps_one_row_of_state_for_each_driver_in_a_race(spark, scratch):
    stops, laps = f"{scratch}/stops", f"{scratch}/laps"
    for folder in (stops, laps):
        os.makedirs(folder)
    _add_file(spark, laps, [(1, driver, lap, 1, "1:30.0", 90000) for driver in (7, 8) for lap in range(1, 30)], "lap_times")
    _add_file(spark, stops, [(1, 7, "1", 2, "13:00:00", "22.0", 22000)], "pit_stops")
    query = live.start_pit_places(spark, stops, laps, f"{scratch}/board", f"{scratch}/ck")
    query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) == 2
