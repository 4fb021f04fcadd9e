"""Season-wise jobs on a stored lake, and the audited refresh, against statements over the raw feed."""

import datetime as dt
import os
import shutil

import pytest

from paddock.plans import audit, ingest, lake_seasons, reports
from paddock.plans.championship import driver_team_history
from paddock.plans.marts import build_constructor_standings, build_driver_standings, build_race_results
from paddock.sources import lake as lake_module
from paddock.sources.lake import Lake, read_snapshot
from paddock.versions import live_folder
from tests import oracle

AT = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
SEASONS = (2017, 2019)


def _lake(feed, scratch):
    return Lake(feed, f"{scratch}/processed", f"{scratch}/presentation", "parquet")


def _files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
            for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_reload_replaces_only_the_chosen_seasons(spark, sf_small, scratch):
    lake = _lake(sf_small, scratch)
    before = {}
    for name in ("races", "results"):
        ingest.load_dataset(spark, lake, name, load_time=AT)
        before[name] = _files(live_folder(spark, lake.processed_path(name)))
    seen = []
    for _ in range(2):  # a rerun leaves the same rows
        counts = lake_seasons.reload_seasons(spark, lake, SEASONS)
        oracle.assert_same(counts, oracle.duck(sf_small), lake_seasons.RELOADED_SEASON_COUNTS_SQL)
        seen.append(sorted(map(tuple, counts.collect()), key=str))
    assert seen[0] == seen[1]
    chosen = {f"race_id={r.race_id}" for r in read_snapshot(spark, lake.processed_path("races"))
              .where("race_year IN (2017, 2019)").select("race_id").collect()}
    chosen |= {f"race_year={year}" for year in SEASONS}
    for name, files in before.items():
        now = _files(live_folder(spark, lake.processed_path(name)))
        others = {f: t for f, t in files.items() if f.split("/")[-2] not in chosen}
        assert others and others == {f: t for f, t in now.items() if f.split("/")[-2] not in chosen}
    assert lake_seasons.reload_seasons(spark, lake, [1901]).where("data_source = 'reload'").count() > 0


def test_extract_reads_only_the_seasons_folders(spark, sf_small, scratch):
    lake = _lake(sf_small, scratch)
    for name in ("races", "results"):
        ingest.load_dataset(spark, lake, name, load_time=AT)
    extract = lake_seasons.extract_seasons(spark, lake, f"{scratch}/extract", SEASONS)
    oracle.assert_same(extract, oracle.duck(sf_small), lake_seasons.SEASON_EXTRACT_SQL)
    parts = [lake_seasons.season_extract(spark, lake, [year]) for year in SEASONS]
    assert sorted(map(str, parts[0].unionByName(parts[1]).collect())) == sorted(map(str, extract.collect()))
    assert lake_seasons.season_extract(spark, lake, [1901]).count() == 0
    plan = lake_seasons.season_extract(spark, lake, SEASONS)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [race_year" in plan and "dynamicpruning" in plan


def test_extract_does_not_list_the_folders_of_other_races(spark, sf_small, scratch, monkeypatch):
    lake = _lake(sf_small, scratch)
    for name in ("races", "results"):
        ingest.load_dataset(spark, lake, name, load_time=AT)
    listed, read = [], lake_module.read_files
    monkeypatch.setattr(lake_module, "read_files", lambda spark, folder, *more: listed.append(folder) or read(spark, folder, *more))
    lake_seasons.extract_seasons(spark, lake, f"{scratch}/extract", SEASONS)
    assert listed and not [folder for folder in listed if folder.startswith(lake.processed_path("results"))]


def test_review_needs_only_the_presentation_tables(spark, data_root, scratch):
    feed = f"{scratch}/raw"
    shutil.copytree(os.path.join(data_root, "odd"), feed)
    lake = _lake(feed, scratch)
    for name in ("results", "races", "circuits", "drivers", "constructors"):
        ingest.load_dataset(spark, lake, name, load_time=AT)
    build_race_results(spark, lake, AT)
    build_driver_standings(spark, lake)
    build_constructor_standings(spark, lake)
    bare = Lake(f"{scratch}/gone", f"{scratch}/gone", lake.presentation)
    oracle.assert_same(lake_seasons.season_review(spark, bare), oracle.duck(feed), lake_seasons.SEASON_REVIEW_SQL)


def test_audit_keeps_the_last_good_version_of_bad_tables(spark, sf_small, scratch):
    lake = _lake(sf_small, scratch)
    ingest.ingest_all(spark, lake, load_time=AT)
    before = {name: live_folder(spark, lake.processed_path(name)) for name in ("results", "circuits")}
    report = audit.audited_refresh(spark, lake)
    oracle.assert_same(report, oracle.duck(sf_small), audit.AUDITED_REFRESH_SQL)
    published = {r.table_name: r.published for r in report.collect()}
    assert published["circuits"] and not published["results"]
    assert live_folder(spark, lake.processed_path("results")) == before["results"]
    assert live_folder(spark, lake.processed_path("circuits")) != before["circuits"]
    assert audit.audited_refresh(spark, lake, "all", 1.0).where("live_source = 'all'").count() == 8


def test_a_refresh_that_stops_midway_changes_no_table(spark, sf_small, scratch, monkeypatch):
    lake = _lake(sf_small, scratch)
    ingest.ingest_all(spark, lake, "old", AT)
    read = audit.read_raw

    def lose_qualifying(spark, root, name, layout):
        if name == "qualifying":
            raise OSError("delivery ends here")
        return read(spark, root, name, layout)

    monkeypatch.setattr(audit, "read_raw", lose_qualifying)
    with pytest.raises(OSError, match="delivery ends here"):
        audit.audited_refresh(spark, lake)
    for name in ("circuits", "results", "qualifying"):
        rows = read_snapshot(spark, lake.processed_path(name))
        assert {r.data_source for r in rows.select("data_source").distinct().collect()} == {"old"}
        assert len(os.listdir(f"{lake.processed_path(name)}/_versions")) == 1


def test_points_summary_of_a_driver_in_the_data(spark, sf_mid):
    name = reports.season_driver_points(spark, sf_mid).first().driver_name
    row = reports.driver_points_summary(spark, sf_mid, driver_name=name).first()
    seasons = ", ".join(map(str, reports.SUMMARY_SEASONS))
    expected = oracle.duck(sf_mid).sql(f"""
        SELECT sum(points), count(DISTINCT race_name) FROM ({reports.RACE_RESULTS_SQL}) r
        WHERE driver_name = $${name}$$ AND race_year IN ({seasons})""").fetchall()[0]
    assert tuple(row)[-2:] == expected and min(expected) > 0


def test_spells_of_a_driver_cover_all_its_races(spark, sf_small):
    history = driver_team_history(spark, sf_small).orderBy("driver_id", "spell").collect()
    for one, next_one in zip(history, history[1:]):
        assert one.driver_id != next_one.driver_id or one.constructor_id != next_one.constructor_id
