"""Approximate queries against exact answers computed by brute force in DuckDB."""

from __future__ import annotations

import bisect

import pytest

from compare import duck
from conftest import data_dir
from limnocast import jobs
from limnocast.operators import scoring

ROOT = "sf0.01"


def _rank_ok(values: list[float], q: float, target: float) -> bool:
    """Some rank of ``q`` among the sorted values is within 0.01 n of ``target * n``."""
    n = len(values)
    # The two engines may differ in the last bits of a computed value.
    eps = 1e-9 * max(1.0, abs(q))
    lo, hi = bisect.bisect_left(values, q - eps), bisect.bisect_right(values, q + eps)
    if lo == hi:
        return False
    goal = target * n
    return (lo - 0.01 * n) <= goal <= (hi + 0.01 * n)


def test_weather_quantiles_ranks(spark):
    root = data_dir(ROOT)
    got = {(r.site_id, r.variable, r.month): r for r in jobs.approx_weather_quantiles(spark, root).collect()}
    exact = duck(root).sql(
        """SELECT site_id, variable, CAST(month(datetime) AS INTEGER) AS m, list(x ORDER BY x) AS xs
           FROM (SELECT DISTINCT site_id, datetime, parameter, variable, prediction AS x FROM weather_history
                 WHERE prediction IS NOT NULL AND NOT isnan(prediction)) GROUP BY ALL"""
    ).fetchall()
    assert len(exact) == len(got)
    for site, var, m, xs in exact:
        r = got[(site, var, m)]
        assert r.n == len(xs)
        for q, t in ((r.p05, 0.05), (r.p50, 0.5), (r.p95, 0.95)):
            assert _rank_ok(xs, q, t)


def test_crps_quantiles_ranks(spark):
    root = data_dir(ROOT)
    got = {(r.variable, r.model_id): r for r in jobs.approx_crps_quantiles(spark, root).collect()}
    exact = duck(root).sql(
        f"SELECT variable, model_id, list(crps ORDER BY crps) FROM ({scoring.CRPS_SCORES_SQL}) "
        "WHERE crps IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert len(exact) == len(got)
    for var, model, xs in exact:
        r = got[(var, model)]
        assert r.n == len(xs)
        assert _rank_ok(xs, r.p50, 0.5) and _rank_ok(xs, r.p90, 0.9)


def test_distinct_forecast_days(spark):
    root = data_dir(ROOT)
    got = {(r.model_id, r.variable): r for r in jobs.approx_distinct_forecast_days(spark, root).collect()}
    exact = duck(root).sql(
        "SELECT model_id, variable, count(DISTINCT (site_id, datetime)), count(*) FROM forecast_summaries GROUP BY ALL"
    ).fetchall()
    assert len(exact) == len(got)
    for model, var, days, rows in exact:
        r = got[(model, var)]
        assert r.rows == rows
        assert r.site_days == pytest.approx(days, rel=0.05)


def test_heavy_models(spark):
    root = data_dir(ROOT)
    got = {r.model_id: r.rows_estimate for r in jobs.approx_heavy_models(spark, root).collect()}
    counts = dict(duck(root).sql("SELECT model_id, count(*) FROM forecast_summaries GROUP BY 1").fetchall())
    total = sum(counts.values())
    for model, n in counts.items():
        share = n / total
        if share >= 0.05:
            assert model in got
        if share < 0.04:
            assert model not in got
    for model, est in got.items():
        assert abs(est - counts[model]) <= 0.01 * total
