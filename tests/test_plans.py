"""Plan checks: filters reach the scans, only needed columns are read,
partition folders are pruned, and standings filters sit below the rank."""

import datetime as dt

from pyspark.sql import functions as F

from paddock.plans import ingest, quality, racing, reports
from paddock.plans.datasets import SPECS
from paddock.sources.lake import Lake, read_snapshot


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filters_reach_the_races_scan(spark, sf_mid):
    plan = _plan(reports.race_classification(spark, sf_mid))
    assert "EqualTo(year,2020)" in plan
    assert "EqualTo(name,Abu Dhabi Grand Prix)" in plan


def test_results_scan_reads_only_needed_columns(spark, sf_mid):
    plan = _plan(reports.results_total_points(spark, sf_mid))
    schemas = [part.split(",")[0:20] for part in plan.split("ReadSchema: ")[1:]]
    read = " ".join(",".join(s) for s in schemas)
    assert "points:float" in read
    assert "fastestLapSpeed" not in read and "statusId" not in read


def test_season_filter_prunes_partition_folders(spark, sf_mid, scratch):
    lake = Lake(raw=sf_mid, processed=f"{scratch}/p", presentation=f"{scratch}/pr",
                raw_layout="parquet")
    ingest.ingest_races(spark, lake, load_time=dt.datetime(2024, 1, 1))
    races = read_snapshot(spark, lake.processed_path("races"), SPECS["races"].schema)
    plan = _plan(races.where(F.col("race_year") == 2019))
    assert "PartitionFilters: [isnotnull(race_year" in plan and "(race_year#" in plan


def test_standings_season_filter_is_pushed_below_the_rank(spark, sf_mid):
    df = reports.driver_season_standings(spark, sf_mid)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    window_at = plan.find("Window [")
    assert window_at >= 0
    assert "2020" in plan[window_at:], "the season filter should sit under the window"


def _shuffles(df) -> int:
    return _plan(df).count("Exchange hashpartitioning")


def test_laps_are_shuffled_once_for_each_driver(spark, sf_mid):
    for job in (racing.driver_race_lap_stats, racing.lap_position_changes, racing.pit_stop_summary):
        assert _shuffles(job(spark, sf_mid)) == 1, job.__name__
    assert _shuffles(racing.gap_to_leader(spark, sf_mid)) == 2  # by driver, then by lap


def test_references_are_counted_before_they_are_shuffled(spark, sf_mid):
    plan = _plan(quality.referential_orphans(spark, sf_mid))
    shuffled = plan[plan.index("Exchange hashpartitioning(check"):]
    assert "partial_count(1)" in shuffled.split("Union")[0]
