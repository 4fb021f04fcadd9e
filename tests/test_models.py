"""Forecast against a brute-force version; classifier by held-out accuracy."""

import random

import numpy as np
import pytest

from paddock.operators.effects import additive_effects
from paddock.plans import models, racing
from paddock.sources.schemas import RAW_SCHEMAS
from tests import oracle


def test_lap_time_forecast_uses_earlier_laps_only_and_beats_the_last_lap(spark, sf_small, scratch):
    got = racing.lap_time_forecast(spark, sf_small).toPandas().sort_values(["race_id", "driver_id", "lap"])
    laps = oracle.duck(sf_small).sql("SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times").df()
    assert len(got) == len(laps)  # one for each lap after a known one
    before = got.merge(laps.assign(lap=laps.lap + 1), left_on=["race_id", "driver_id", "lap"],
                       right_on=["raceId", "driverId", "lap"], suffixes=("", "_before")).dropna(subset="milliseconds")
    assert before.error_ms.abs().median() < (before.milliseconds - before.milliseconds_before).abs().median()

    # Made-up laps: what happens on a lap does not change its own forecast.
    def forecast(folder, last_time, stops):
        spark.createDataFrame([(1, 7, n, 3, "", ms) for n, ms in enumerate((99000, 90000, 91000, last_time), 1)],
                              RAW_SCHEMAS["lap_times"]).write.parquet(f"{folder}/lap_times.parquet")
        spark.createDataFrame(stops, RAW_SCHEMAS["pit_stops"]).write.parquet(f"{folder}/pit_stops.parquet")
        return {r.lap: r.forecast_ms for r in racing.lap_time_forecast(spark, folder).collect()}
    plain = forecast(f"{scratch}/a", 90500, [])
    stopped = forecast(f"{scratch}/b", 113000, [(1, 7, "1", 4, "13:00:00", "22.000", 22000)])
    assert plain[4] == stopped[4] == 90500
    assert plain[5] == 90500 and stopped[5] == 90500


def test_classifier_ranks_and_scores_held_out_seasons(spark, sf_mid):
    """Most held-out entries score points, so plain accuracy is dominated by
    the base rate; the model must instead rank entries well (AUC) and beat
    the best constant probability (the held-out base rate) on log-loss."""
    scored = models.points_finish_classifier(spark, sf_mid).toPandas()
    assert len(scored) > 0
    q = scored["probability"].to_numpy()
    y = scored["scored_points"].to_numpy()
    assert ((q > 0) & (q < 1)).all()
    pos, neg = q[y == 1], q[y == 0]
    auc = ((pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean())
    assert auc >= 0.7
    rate = y.mean()
    log_loss = -np.mean(y * np.log(q) + (1 - y) * np.log(1 - q))
    constant = -np.mean(y * np.log(rate) + (1 - y) * np.log(1 - rate))
    assert log_loss < constant


def test_classifier_without_results_gives_no_rows(spark, sf_small, scratch):
    for name in ("results", "races", "qualifying"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert models.points_finish_classifier(spark, scratch).count() == 0


def _dense_effects(rows):
    """Effects of all left and right keys by solving the normal equations as one dense system."""
    keys = sorted({("l", a) for a, _, _ in rows} | {("r", b) for _, b, _ in rows})
    at = {key: i for i, key in enumerate(keys)}
    x = np.zeros((len(rows), len(keys)))
    for i, (a, b, _) in enumerate(rows):
        x[i, at["l", a]] = x[i, at["r", b]] = 1
    y = np.array([v for *_, v in rows])
    solved = np.linalg.solve(x.T @ x + np.eye(len(keys)), x.T @ (y - y.mean()))
    return {key: (int(x[:, at[key]].sum()), solved[at[key]]) for key in keys}


def test_effects_equal_a_dense_solution(spark):
    rng = random.Random(3)
    # One left key holds a third of all rows, some keys meet nobody else, and pairs repeat.
    rows = [(0 if rng.random() < 0.3 else rng.randrange(40), rng.randrange(25), rng.gauss(5, 2)) for _ in range(600)]
    rows += [(900 + i, 900 + i, float(i)) for i in range(3)]
    frame = spark.createDataFrame(rows + [(None, 1, 99.0), (1, None, 99.0), (1, 1, None)], "a long, b long, v double")
    got = {("r", e.b) if e.a is None else ("l", e.a): (e.entries, e.effect)
           for e in additive_effects(frame, ["a"], ["b"], "v").collect()}
    expected = _dense_effects(rows)
    assert got.keys() == expected.keys()
    for key, (entries, effect) in expected.items():
        assert got[key][0] == entries and got[key][1] == pytest.approx(effect, abs=1e-6)
    assert additive_effects(frame.limit(0), ["a"], ["b"], "v").count() == 0
    with pytest.raises(RuntimeError, match="after 2 steps"):
        additive_effects(frame, ["a"], ["b"], "v", max_steps=2)


def test_driver_and_car_effects_fit_the_qualifying_gaps(spark, data_root):
    odd = f"{data_root}/odd"
    gaps = oracle.duck(odd).sql(f"""
        WITH b AS (SELECT DISTINCT q.*, x.constructorId, ra.year FROM ({racing.QUALIFYING_BEST_TIME_SQL}) q
                   JOIN qualifying x ON x.qualifyId = q.qualify_id JOIN races ra ON ra.raceId = q.race_id WHERE best_ms > 0)
        SELECT driver_id, (constructorId, year), 100 * (best_ms / min(best_ms) OVER (PARTITION BY race_id) - 1) FROM b""")
    expected = _dense_effects([(d, tuple(car.values()) if isinstance(car, dict) else tuple(car), gap)
                               for d, car, gap in gaps.fetchall()])
    rows = models.driver_car_effects(spark, odd).collect()
    assert len(rows) == len(expected) > 10
    for r in rows:
        entries, effect = expected[("l", r.id) if r.kind == "driver" else ("r", (r.id, r.race_year))]
        assert r.entries == entries and r.effect == pytest.approx(effect, abs=1e-6)
        assert (r.race_year is None) == (r.kind == "driver")
