"""Laws of the fitted and random queries, which have no exact reference output."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from limnocast import jobs
from limnocast.config import DEFAULT_CONFIG
from limnocast.operators import calendar, ensemble, observations
from limnocast.operators.ensemble import forecast_grid
from limnocast.operators.weather import member_weather_features
from limnocast.plans import forecast as fc
from limnocast.plans import reforecast as refc
from limnocast.sources.tables import read_weather_forecast

ROOT = "sf0.01"


def test_fit_matches_numpy(spark):
    """Newton on Spark equals an independent NumPy fit on the same training rows."""
    root = data_dir(ROOT)
    training = jobs.training_table(spark, root).toPandas()
    fit = {r.site_id: r for r in jobs.fit_site_models(spark, root).collect()}
    for site, g in training.groupby("site_id"):
        x = np.column_stack([np.ones(len(g)), g.cumul_wind, g.longwave, g.high_rad])
        y = g.label.to_numpy()
        b = np.zeros(4)
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ b))
            b = b + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
        p = 1 / (1 + np.exp(-x @ b))
        se = np.sqrt(np.diag(np.linalg.inv((x * (p * (1 - p))[:, None]).T @ x)))
        r = fit[site]
        assert r.status == "ok" and r.n == len(g)
        assert [r.b_intercept, r.b_cumul_wind, r.b_longwave, r.b_high_rad] == pytest.approx(b, rel=1e-7, abs=1e-9)
        assert [r.se_intercept, r.se_cumul_wind, r.se_longwave, r.se_high_rad] == pytest.approx(se, rel=1e-7)
        assert r.sigma == pytest.approx(np.std(y - p, ddof=1), rel=1e-9)


def test_residuals_sum_to_zero(spark):
    fp = jobs.fitted_probabilities(spark, data_dir(ROOT))
    for r in fp.groupBy("site_id").agg(F.sum("residual").alias("s"), F.count(F.lit(1)).alias("n")).collect():
        assert abs(r.s) <= 1e-6 * r.n


def test_daily_forecast_shape_and_determinism(spark):
    root = data_dir(ROOT)
    a = jobs.daily_forecast(spark, root)
    rows = a.collect()
    assert len(rows) == 90  # three sites, 30 days each
    assert {r.site_id for r in rows} == {"asgv", "bvre", "fcre"}
    assert all(0.0 <= r.prediction <= 1.0 and r.datetime > r.reference_datetime for r in rows)
    assert len({(r.site_id, r.datetime) for r in rows}) == len(rows)
    assert {r.site_id: r.depth_m for r in rows} == {"asgv": None, "bvre": 1.5, "fcre": 1.6}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.daily_forecast(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    got = {(r.site_id, r.datetime): r.prediction for r in b}
    for r in rows:
        assert got[(r.site_id, r.datetime)] == r.prediction


def test_grid_reads_only_the_issues_of_its_origins(spark):
    """Over several issues: the same drivers as from all issues, one origin per issue."""
    root = data_dir("sf0.1")
    grid = jobs.forecast_grid_drivers(spark, root)
    every = member_weather_features(read_weather_forecast(spark, root), DEFAULT_CONFIG.high_rad_threshold)
    origins = jobs.origin_calendar(spark, root).select("reference_datetime", "issue").distinct()
    row = "xxhash64(reference_datetime, site_id, datetime, member, weather_member, high_rad)"
    digest = [F.count("*"), F.count_distinct("reference_datetime"), F.expr(f"bit_xor({row})")]
    cfg = DEFAULT_CONFIG
    unpruned = forecast_grid(every, origins, cfg.horizon, cfg.n_members, cfg.n_weather_members)
    got = grid.agg(*digest).first()
    assert got == unpruned.agg(*digest).first()
    assert got[1] > 1


def test_member_predictions_rules(spark):
    m = jobs.member_predictions(spark, data_dir(ROOT))
    rows = m.collect()
    assert len(rows) == 3 * 31 * 300
    for r in rows[:2000]:
        h = (r.datetime - r.reference_datetime).days
        assert r.weather_member == (1 + 300 * h + r.member) % 31
        assert r.prediction is None or 0.0 <= r.prediction <= 1.0
    prob = jobs.ensemble_probability(spark, data_dir(ROOT)).collect()
    assert all(p.members == 300 and 0 <= p.prob <= 1 for p in prob)


def test_reforecast_members_and_moments(spark):
    root = data_dir(ROOT)
    members = jobs.reforecast(spark, root)
    assert members.count() == 3 * 31 * 300
    assert members.select("reference_datetime").distinct().collect()[0][0] == dt.date(2025, 6, 4)
    moments = jobs.ensemble_moments(spark, root).collect()
    assert all(r.members == 300 and 0 <= r.mean_pred <= 1 and r.sd_pred > 0 for r in moments)


def test_rolling_refit_ignores_future_labels(spark):
    """Rows for an origin do not change when labels on or after it change."""
    root = data_dir(ROOT)
    inputs = jobs._inputs(spark, root)
    base = refc.rolling_refit_reforecast(inputs)
    flipped_targets = inputs.targets.withColumn(
        "observation",
        F.when(
            (F.col("variable") == "Bloom_binary_mean") & (F.col("datetime") >= F.lit(dt.datetime(2025, 6, 4))),
            F.lit(1.0) - F.col("observation"),
        ).otherwise(F.col("observation")),
    )
    changed = refc.rolling_refit_reforecast(fc.Inputs(flipped_targets, inputs.history, inputs.forecast))
    a = {(r.site_id, r.datetime, r.parameter): r.prediction for r in base.collect()}
    b = {(r.site_id, r.datetime, r.parameter): r.prediction for r in changed.collect()}
    assert set(a) == set(b)
    assert max(abs((a[k] or 0) - (b[k] or 0)) for k in a) < 1e-12


def test_uncertainty_shares(spark):
    rows = jobs.uncertainty_partition(spark, data_dir(ROOT)).collect()
    assert rows
    for r in rows:
        assert r.parameter_share + r.weather_share + r.process_share == pytest.approx(1.0)
        assert r.members == 300


def test_point_forecast_bounds(spark):
    rows = jobs.point_forecast(spark, data_dir(ROOT)).collect()
    assert len(rows) == 93
    assert all(0 <= r.probability <= 1 and r.members == 31 and r.horizon == (r.datetime - r.reference_datetime).days for r in rows)


def test_evaluation_tables(spark):
    root = data_dir(ROOT)
    by_h = jobs.evaluate_by_horizon(spark, root).collect()
    assert {r.series for r in by_h} == {"My Model", "Climatology", "Persistence"}
    assert all(r.n <= 53 for r in by_h if r.series == "My Model")
    assert all(r.mean_crps >= 0 for r in by_h)
    labels = {r.site_id: r.site_label for r in by_h}
    assert labels == {"asgv": None, "bvre": "Beaverdam", "fcre": "Falling Creek"}


def test_plans_stay_in_the_jvm(spark):
    """No Python evaluation on the member rows, and the issue filter reaches the Parquet scan."""
    plan = jobs.daily_forecast(spark, data_dir(ROOT))._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    plan = jobs.reforecast(spark, data_dir(ROOT))._jdf.queryExecution().executedPlan().toString()
    assert "In(reference_datetime, [" in plan[plan.find("PushedFilters"):]


def test_climatology_leap_day(spark):
    # Made-up labels: one on 29 February, one on 1 March of a leap year.
    rows = [
        ("fwcast", "s", dt.datetime(2024, 2, 29), "P1D", 1.0, "Bloom_binary_mean", 1.0),
        ("fwcast", "s", dt.datetime(2024, 3, 1), "P1D", 1.0, "Bloom_binary_mean", 0.0),
    ]
    t = spark.createDataFrame(
        rows, "project_id string, site_id string, datetime timestamp_ntz, duration string, depth_m double, variable string, observation double"
    )
    from limnocast.operators.baselines import climatology_baseline, persistence_baseline

    labels = observations.label_series(t)
    clim = climatology_baseline(labels, dt.date(2025, 1, 1), dt.date(2028, 2, 29), dt.date(2028, 2, 29), 7, 1)
    got = {r.datetime: (r.mean, r.n) for r in clim.collect()}
    assert got[dt.date(2028, 2, 29)] == (1.0, 1) and got[dt.date(2028, 3, 1)] == (0.0, 1)
    pers = persistence_baseline(labels, dt.date(2024, 3, 1), dt.date(2024, 3, 1), 7, 2).collect()
    assert {r.datetime: (r.mean, r.sd) for r in pers}[dt.date(2024, 3, 1)] == (1.0, 0.0)
    assert calendar.origin_dates(spark).count() == 53


def test_member_means_match_monte_carlo(spark):
    """Mean member prediction per site and date is within 0.1 of an independent simulation."""
    root = data_dir(ROOT)
    cfg = jobs.CFG
    inputs = jobs._inputs(spark, root)
    day = cfg.forecast_date
    origins = fc.available_origins(inputs.forecast, day, day, cfg)
    fit = {r.site_id: r for r in fc.dated_fit(inputs, origins, day, day, cfg).collect()}
    from limnocast.operators import weather as wx

    feats = wx.member_weather_features(
        inputs.forecast.where(F.col("reference_datetime") == day - dt.timedelta(days=1))
    ).toPandas()
    members = jobs.member_predictions(spark, root)
    got = {(r.site_id, r.datetime): r.m for r in members.groupBy("site_id", "datetime").agg(F.avg("prediction").alias("m")).collect()}
    rng = np.random.default_rng(5)
    sims = 400
    for (site, valid), mean in got.items():
        f = fit[site]
        h = (valid - day).days
        cell = feats[(feats.site_id == site) & (feats.datetime == valid)].set_index("parameter")
        centre = np.round(np.array(f.beta), 2)
        values = []
        for m in range(1, 301):
            w = (1 + 300 * h + m) % 31
            x = np.array([1.0, cell.loc[w, "cumul_wind"], cell.loc[w, "longwave"], cell.loc[w, "high_rad"]])
            beta = centre + np.array(f.se) * rng.standard_normal((sims, 4))
            p = 1 / (1 + np.exp(-(beta @ x)))
            values.append(np.clip(p + f.sigma * rng.standard_normal(sims), 0, 1).mean())
        assert abs(mean - float(np.mean(values))) < 0.1


def test_members_are_not_shuffled_before_their_summary(spark, monkeypatch):
    """With nothing small enough to broadcast, weather rows meet their site's draws by shuffle; members don't."""
    monkeypatch.setattr(ensemble, "BROADCAST_DRAW_BYTES", 0)
    monkeypatch.setattr(ensemble, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(fc, "bounded_broadcast", lambda df, n: df)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        root = data_dir(ROOT)
        summary = ensemble.ensemble_moments(jobs.member_predictions(spark, root))
        rows = sorted(tuple(r) for r in summary.collect())
        lines = summary._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].split("\n")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    expand = next(i for i, line in enumerate(lines) if "Generate inline" in line)
    assert not any("Exchange" in line for line in lines[:expand])
    assert any("SortMergeJoin" in line for line in lines[expand:])
    monkeypatch.undo()
    usual = sorted(tuple(r) for r in ensemble.ensemble_moments(jobs.member_predictions(spark, root)).collect())
    assert [r[:4] for r in rows] == [r[:4] for r in usual]
    assert all(a == pytest.approx(b, abs=1e-9) for r, u in zip(rows, usual, strict=True) for a, b in zip(r[4:], u[4:], strict=True))


def test_baselines_score_by_date_as_in_the_archive(spark):
    """The baseline rows of the comparison are the archive's own scores of these models."""
    root = data_dir(ROOT)
    names = {"Climatology": "climatology", "Persistence": "persistenceRW"}
    compared = {(names[r.series], r.site_id, r.datetime): r for r in jobs.evaluate_by_date(spark, root).collect() if r.series in names}
    known = {(r.model_id, r.site_id, r.datetime): r for r in jobs.score_by_date(spark, root).collect()}
    assert compared
    for key, row in compared.items():
        assert row.mean_crps == (None if known[key].mean_crps is None else pytest.approx(known[key].mean_crps, abs=1e-12))


def test_residual_sigma_is_the_spread_of_the_residuals(spark):
    root = data_dir(ROOT)
    residuals = jobs.fitted_probabilities(spark, root).toPandas().groupby("site_id").residual
    found = {r.site_id: r for r in jobs.residual_sigma(spark, root).collect()}
    assert set(found) == set(residuals.groups)
    for site, values in residuals:
        assert (found[site].n, found[site].sigma) == (len(values), pytest.approx(values.std(ddof=1), abs=1e-9))
