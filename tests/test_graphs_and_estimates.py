"""Graph scores against brute-force versions, and sketch estimates against exact values."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm.tiles import tiled
from paddock.operators.graph import _large_star, _small_star, connected_components
from paddock.plans import estimates, graphs, racing
from paddock.sources.schemas import RAW_SCHEMAS
from tests import oracle


def _unique_results(sf_dir):
    con = oracle.duck(sf_dir)
    return con.sql("SELECT DISTINCT resultId, raceId, driverId, constructorId, position "
                   "FROM results").fetchall()


def test_teammate_components_match_union_find(spark, sf_mid):
    rows = _unique_results(sf_mid)
    parent = {d: d for _, _, d, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_in_team = {}
    for _, race, driver, team, _ in rows:
        key = (race, team)
        if key in first_in_team:
            a, b = find(first_in_team[key]), find(driver)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_in_team[key] = driver
    members = {}
    for d in parent:
        members.setdefault(find(d), []).append(d)
    expected = {d: min(group) for group in members.values() for d in group}
    got = {r.driver_id: r.component_id for r in graphs.teammate_components(spark, sf_mid).collect()}
    assert got == expected


def test_a_long_shuffled_chain_is_one_component(spark):
    ids = list(range(300))
    random.Random(5).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])) + [(1000, 1001), (7, 7), (None, 3)],
                                  "a long, b long")
    got = {r.node: r.component_id for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 300)}, 1001: 1000}


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_head_to_head_rank_matches_power_iteration(spark, sf_small):
    rows = [r for r in _unique_results(sf_small) if r[4] is not None]
    nodes = sorted({r[2] for r in rows})
    idx = {d: i for i, d in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    by_race = {}
    for _, race, driver, _, pos in rows:
        by_race.setdefault(race, []).append((driver, pos))
    for entries in by_race.values():
        for a, pa in entries:
            for b, pb in entries:
                if pa > pb:
                    w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = s[out == 0].sum()
        flow = (s[out > 0] / out[out > 0]) @ w[out > 0]
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - s).sum() < 1e-14:
            s = new
            break
        s = new
    got = {r.driver_id: r.score for r in graphs.head_to_head_rank(spark, sf_small).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for d in nodes:
        assert got[d] == pytest.approx(s[idx[d]], rel=1e-6, abs=1e-12)


def test_distinct_driver_estimate_is_exact_for_small_seasons(spark, sf_mid):
    exact = {r[0]: r[1] for r in oracle.duck(sf_mid).sql(
        estimates.EXACT_DISTINCT_DRIVERS_PER_SEASON_SQL).fetchall()}
    got = {r.race_year: r.drivers_estimate
           for r in estimates.approx_distinct_drivers_per_season(spark, sf_mid).collect()}
    assert got == exact


def test_quantile_estimates_within_rank_and_value_error(spark, sf_mid):
    exact = {r.race_id: r for r in racing.lap_time_percentiles(spark, sf_mid).collect()}
    con = oracle.duck(sf_mid)
    bounds = {r[0]: r[1:] for r in con.sql(
        "SELECT raceId, quantile_cont(milliseconds, 0.49), quantile_cont(milliseconds, 0.51), "
        "quantile_cont(milliseconds, 0.89), quantile_cont(milliseconds, 0.91) "
        "FROM (SELECT DISTINCT * FROM lap_times) WHERE milliseconds IS NOT NULL "
        "GROUP BY raceId").fetchall()}
    got = estimates.approx_lap_time_quantiles(spark, sf_mid).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r.race_id]
        lo50, hi50, lo90, hi90 = bounds[r.race_id]
        assert r.laps == e.laps
        assert lo50 - 1e-9 <= r.p50_ms <= hi50 + 1e-9
        assert lo90 - 1e-9 <= r.p90_ms <= hi90 + 1e-9
        assert abs(r.p50_ms - e.p50_ms) <= 0.02 * e.p50_ms
        assert abs(r.p90_ms - e.p90_ms) <= 0.02 * e.p90_ms


def test_quantile_estimates_of_a_short_race(spark, scratch):
    times = [80541, 80100, 80559, 80300, 80900, 80500, 80600, 80700, 80200, 81000]  # made-up laps
    spark.createDataFrame([(1, 7, i, 1, "", ms) for i, ms in enumerate(times)], RAW_SCHEMAS["lap_times"]) \
        .write.parquet(f"{scratch}/lap_times.parquet")
    row = estimates.approx_lap_time_quantiles(spark, scratch).first()
    assert row.p50_ms == pytest.approx(np.quantile(times, 0.5)) and row.p90_ms == pytest.approx(np.quantile(times, 0.9))


def test_hot_drivers_report_every_heavy_driver(spark, sf_mid):
    con = oracle.duck(sf_mid)
    shares = dict(con.sql("SELECT driverId, count(*) / (SELECT count(*) FROM lap_times) "
                          "FROM lap_times GROUP BY driverId").fetchall())
    got = {r.driver_id: r.share_estimate for r in estimates.approx_hot_drivers(spark, sf_mid).collect()}
    assert {d for d, s in shares.items() if s >= 0.01} <= set(got)
    assert all(shares[d] >= 0.009 and abs(got[d] - shares[d]) <= 0.001 for d in got)


def test_sides_that_grow_with_the_graph_are_not_broadcast(spark, capsys):
    edges = spark.range(3).selectExpr("id + 1 AS u", "id AS v")  # small enough for Spark to choose a broadcast
    for joined in (_large_star(edges), _small_star(edges), tiled(edges, "v", F.col("u"))):
        joined.explain()
        assert "Broadcast" not in capsys.readouterr().out
