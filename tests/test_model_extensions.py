"""Recalibration, carried-over blooms, re-delivered weather, and the worked cases of episodes and score differences.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from limnocast import jobs
from limnocast.config import DEFAULT_CONFIG
from limnocast.operators import calibration, episodes, scoring
from limnocast.plans import carryover, forecast, redelivery

DAY = dt.date(2025, 3, 1)
ARCHIVE = "model_id string, reference_datetime date, datetime date, site_id string, variable string, mean double, project_id string"


def later(days):
    return DAY + dt.timedelta(days)


def test_episode_spans_days_without_a_label(spark):
    labels = [("s", later(i), x) for i, x in enumerate([0.0, 1.0, None, 1.0, 0.0])] + [("t", DAY, 1.0), ("u", DAY, 0.0), ("v", DAY, None)]
    values = [("s", later(2), 7.0), ("s", later(3), 5.0), ("s", later(4), 9.0)]
    found = episodes.bloom_episodes(
        spark.createDataFrame(labels, "site_id string, datetime date, label double"),
        spark.createDataFrame(values, "site_id string, datetime date, observation double"),
    )
    assert sorted(map(tuple, found.collect())) == [("s", later(1), later(3), 2, DAY, later(4), 7.0), ("t", DAY, DAY, 1, None, None, None)]


def test_forecasts_of_one_month_count_as_dependent(spark):
    differences = {later(0): 1.0, later(1): 3.0, later(40): 2.0, later(41): 6.0}
    rows = [(m, "v", "s", DAY, d, 0, x if m == "a" else 0.0) for d, x in differences.items() for m in "ab"]
    rows += [("c", "v", "s", DAY, DAY, 0, 5.0), ("d", "v", "s", DAY, later(99), 0, 5.0)]
    columns = "model_id string, variable string, site_id string, reference_datetime date, datetime date, horizon int, crps double"
    found = {(r.model_a, r.model_b): r for r in scoring.skill_differences(spark.createDataFrame(rows, columns)).collect()}
    assert set(found) == {("a", "b"), ("a", "c"), ("b", "c")}
    pair = found["a", "b"]
    assert (pair.n, pair.months, pair.crps_a, pair.crps_b, pair.std_error) == (4, 2, 3.0, 0.0, pytest.approx(1.0))
    assert found["a", "c"].std_error is None


def closest_rising(points):
    """The least-squares non-decreasing function of (mean, label) points, by its max-min formula."""
    at = sorted({m for m, _ in points})
    average = lambda low, high: np.mean([y for m, y in points if low <= m <= high])
    return {m: max(min(average(a, b) for b in at if b >= m) for a in at if a <= m) for m in at}


def test_recalibration_equals_the_max_min_formula(spark):
    rng = random.Random(3)
    rows, labels = [], [("s", later(d), float(rng.random() < 0.5)) for d in range(90) if d % 7]
    for d in range(90):
        for model in "ab":
            rows.append((model, later(d - d % 5), later(d), "s", "Bloom_binary_mean", rng.randrange(30) / 30, "fwcast"))
    rows += [("new", later(80), later(85), "s", "Bloom_binary_mean", 0.3, "fwcast")]
    schema = "site_id string, datetime date, label double"
    found = calibration.recalibrated_forecasts(spark.createDataFrame(rows, ARCHIVE), spark.createDataFrame(labels, schema)).collect()
    known = {d: y for _, d, y in labels}
    assert len(found) == len(rows)
    for row in found:
        begin = row.reference_datetime.replace(day=1)
        points = [(r[5], known[r[2]]) for r in rows if r[0] == row.model_id and r[2] < begin and r[2] in known]
        below = closest_rising(points) if points else {row["mean"]: row["mean"]}
        want = below[max((m for m in below if m <= row["mean"]), default=min(below))]
        assert (row.lessons, row.calibrated, row.label) == (len(points), pytest.approx(want), known.get(row.datetime))


def test_steps_of_parts_join_to_the_steps_of_all():
    mean, one = np.array([0.1, 0.2, 0.3, 0.4]), np.ones(4, dtype=np.int64)
    low, n, blooms = calibration.rising_steps(mean, one, np.array([0.0, 1.0, 0.0, 1.0]))
    assert (low.tolist(), (blooms / n).tolist()) == ([0.1, 0.2, 0.4], [0.0, 0.5, 1.0])
    rng = np.random.default_rng(5)
    mean, one, label = np.sort(rng.integers(0, 400, 900)) / 400, np.ones(900, dtype=np.int64), rng.integers(0, 2, 900).astype(float)
    cut = int(np.searchsorted(mean, 0.4))
    halves = [calibration.rising_steps(mean[s], one[s], label[s]) for s in (slice(cut), slice(cut, None))]
    joined = calibration.rising_steps(*(np.concatenate(x) for x in zip(*halves, strict=True)))
    for got, want in zip(joined, calibration.rising_steps(mean, one, label), strict=True):
        assert got.tolist() == want.tolist()


def test_carried_bloom_state_equals_a_walk_day_by_day(spark):
    root = data_dir("sf0.01")
    labels = {(r.site_id, r.datetime): r.label for r in jobs.label_series(spark, root).collect() if r.label is not None}
    names = ("cumul_wind", "longwave", "high_rad")
    beta = {}
    for site, g in jobs.training_table(spark, root).toPandas().groupby("site_id"):
        before = [labels.get((site, d - dt.timedelta(1))) for d in g.datetime]
        has = np.array([b is not None for b in before])
        x = np.column_stack([np.ones(has.sum()), g[list(names)][has], [b for b in before if b is not None]])
        y, b = g.label.to_numpy()[has], np.zeros(5)
        for _ in range(60):
            p = 1 / (1 + np.exp(-x @ b))
            b = b + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
        beta[site] = b
    weather = jobs.member_weather_features(spark, root).collect()
    days = {(r.reference_datetime, r.site_id, r.parameter, r.datetime): [getattr(r, n) for n in names] for r in weather}
    want = {}
    for issue, site, member in {k[:3] for k in days}:
        origin = issue + dt.timedelta(1)
        if (origin - DEFAULT_CONFIG.origin_start).days % 7 or not DEFAULT_CONFIG.origin_start <= origin <= DEFAULT_CONFIG.origin_end:
            continue
        q = labels[site, max(d for s, d in labels if s == site and d < origin)]
        for h in range(31):
            x = days.get((issue, site, member, origin + dt.timedelta(h)), [None])
            if None in x:
                break
            chance = [1 / (1 + np.exp(-(beta[site] @ [1, *x, b]))) for b in (0, 1)]
            q = q * chance[1] + (1 - q) * chance[0]
            want.setdefault((site, origin, h), []).append(q)
    found = {(r.site_id, r.reference_datetime, r.horizon): r for r in jobs.carryover_reforecast(spark, root).collect()}
    assert set(found) == set(want) and want
    for key, row in found.items():
        assert (row.members, row.probability) == (len(want[key]), pytest.approx(np.mean(want[key]), abs=1e-7))
        assert row.datetime == key[1] + dt.timedelta(key[2]) and row.label == labels.get((key[0], row.datetime))


def test_member_ends_before_a_gap(spark):
    columns = "site_id string, reference_datetime date, parameter int, datetime date, cumul_wind double, longwave double, high_rad double"
    rows = [("s", DAY, m, later(h), 0.0, None if (m, h) == (2, 1) else 0.0, 0.0) for m in (1, 2, 3) for h in range(4) if (m, h) not in ((1, 2), (3, 0))]
    fit = spark.createDataFrame([("s", "ok", [0.0, 0.0, 0.0, 0.0, 0.0])], "site_id string, status string, beta array<double>")
    start = spark.createDataFrame([("s", DAY, 1.0)], "site_id string, reference_datetime date, label double")
    found = carryover.carried_forward(spark.createDataFrame(rows, columns), fit, start, 30)
    assert sorted((r.parameter, r.horizon, r.q) for r in found.collect()) == [(1, 0, 0.5), (1, 1, 0.5), (2, 0, 0.5)]


def test_impact_equals_point_forecasts_from_single_copies(spark):
    root = data_dir("sf0.01")
    inputs, sent = jobs._inputs(spark, root), jobs._t(spark, root, "weather_deliveries")
    rows = redelivery.redelivery_impact(inputs, sent).collect()
    assert rows and all(r.used_at < r.newest_at and r.used_at <= dt.datetime.combine(r.reference_datetime, dt.time(12)) for r in rows)
    site, day, used, newest = rows[0].site_id, rows[0].reference_datetime, rows[0].used_at, rows[0].newest_at
    for moment, column in ((used, "probability_used"), (newest, "probability_newest")):
        copy = sent.where((F.col("site_id") == site) & (F.col("delivered_at") == F.lit(moment).cast("timestamp_ntz")))
        alone = forecast.point_forecast(forecast.Inputs(inputs.targets, inputs.history, copy.drop("delivered_at")), day).collect()
        want = {r.datetime: r.probability for r in alone if r.horizon > 0}
        got = {r.datetime: r[column] for r in rows if (r.site_id, r.reference_datetime) == (site, day) and r[column] is not None}
        assert got == pytest.approx(want, abs=1e-9)
    empty = redelivery.redelivery_impact(inputs, sent.where("false"))
    assert empty.count() == 0
