"""Column functions and small hand-computed cases of the operators."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from limnocast.functions.columns import clamp01, crps_normal, keyed_normal, normal_cdf
from limnocast.operators import calendar, ensemble, model, observations, weather


def test_normal_cdf_matches_erfc(spark):
    zs = [i / 8.0 for i in range(-80, 81)] + [-40.0, 40.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double").select("z", normal_cdf("z").alias("p"))
    for z, p in df.collect():
        assert p == pytest.approx(0.5 * math.erfc(-z / math.sqrt(2)), abs=1e-15)


@pytest.mark.parametrize(
    "y, mean, sd, expected",
    [
        (0.0, 0.0, 1.0, 0.233694977),
        (1.0, 0.0, 1.0, 0.602441358),
        (1.0, 0.3, 0.2, 0.587185476),
        (0.0, 0.3, 0.2, 0.198884801),
        (1.0, 0.3, 0.0, 0.7),
        (1.0, 1.0, 0.0, 0.0),
    ],
)
def test_crps_examples(spark, y, mean, sd, expected):
    got = spark.range(1).select(crps_normal(F.lit(y), F.lit(mean), F.lit(sd))).first()[0]
    assert got == pytest.approx(expected, abs=2e-7)
    # Independent check against the closed form with math.erf.
    if sd > 0:
        z = (y - mean) / sd
        phi = math.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        cdf = 0.5 * (1 + math.erf(z / math.sqrt(2)))
        assert got == pytest.approx(sd * (z * (2 * cdf - 1) + 2 * phi - 1 / math.sqrt(math.pi)), abs=1e-12)


def test_crps_missing_and_negative_sd(spark):
    rows = spark.createDataFrame(
        [(1.0, 0.3, None), (None, 0.3, 0.2), (1.0, 0.3, -0.1)], "y double, m double, s double"
    ).select(crps_normal("y", "m", "s").alias("c"))
    assert [r.c for r in rows.collect()] == [None, None, None]


def test_keyed_normal_is_fixed_by_key(spark):
    df = spark.createDataFrame([("0",), ("1",)], "k string").select(
        keyed_normal(F.lit("42"), F.lit("noise"), F.col("k")).alias("z")
    )
    got = [r.z for r in df.collect()]
    assert got == pytest.approx([2.27394403, 0.37183975], abs=1e-8)
    # Same key, another partitioning: the same value.
    again = df.repartition(7).collect()
    assert sorted(r.z for r in again) == sorted(got)


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(-0.2,), (1.3,), (None,), (0.4,)], "x double").select(clamp01("x").alias("c"))
    assert [r.c for r in df.collect()] == [0.0, 1.0, None, 0.4]


def test_weather_member_rotation(spark):
    df = spark.createDataFrame([(0, 1), (0, 29), (0, 30), (1, 1)], "h int, m int").select(
        calendar.weather_member(F.col("h"), F.col("m")).alias("w")
    )
    assert [r.w for r in df.collect()] == [2, 30, 0, 23]


def test_rotation_equals_counter(spark):
    """The closed form equals a plain counter: start 1, step before use, wrap after 30."""
    counter, expected = 1, {}
    for h in range(31):
        for m in range(1, 301):
            counter = counter + 1 if counter <= 29 else 0
            expected[(h, m)] = counter
    got = calendar.weather_member_assignment(spark, spark.createDataFrame([(0,)], "parameter int")).collect()
    assert {(r.horizon, r.member): r.weather_member for r in got} == expected
    per_day = {}
    for (h, m), w in expected.items():
        if h == 0:
            per_day[w] = per_day.get(w, 0) + 1
    assert sorted(per_day.values()) == [9] * 10 + [10] * 21


def _targets(spark, rows):
    # Made-up observation rows for the test.
    return spark.createDataFrame(
        rows,
        "project_id string, site_id string, datetime timestamp_ntz, duration string, depth_m double, "
        "variable string, observation double",
    )


def test_label_series_rules(spark):
    t = dt.datetime
    rows = [
        ("fwcast", "bvre", t(2024, 5, 1), "P1D", 1.5, "Bloom_binary_mean", 1.0),
        ("fwcast", "bvre", t(2024, 5, 1, 12), "P1D", 1.6, "Bloom_binary_mean", 1.0),  # same day, other depth
        ("fwcast", "bvre", t(2024, 5, 2), "P1D", 1.5, "Bloom_binary_mean", 0.0),
        ("fwcast", "bvre", t(2024, 5, 2), "P1D", 1.5, "Bloom_binary_mean", 1.0),  # conflict
        ("fwcast", "bvre", t(2024, 5, 3), "P1D", None, "Bloom_binary_mean", float("nan")),
        ("fwcast", "bvre", t(2024, 5, 4), "P1D", 1.5, "Bloom_binary_mean", 0.5),
        ("fwcast", "bvre", t(2024, 5, 5), "P1D", 1.5, " Bloom_binary_mean", 1.0),  # other spelling
        ("fwcast_sandbox", "bvre", t(2024, 5, 6), "P1D", 1.5, "Bloom_binary_mean", 1.0),
    ]
    got = {(r.datetime.day, r.observation, r.label) for r in observations.label_series(_targets(spark, rows)).collect()}
    assert got == {(1, 1.0, 1.0), (3, None, None), (4, 0.5, 1.0)}
    conflicts = observations.label_conflicts(_targets(spark, rows)).collect()
    assert [(c.datetime.day, c.n_values, c.rows) for c in conflicts] == [(2, 2, 2)]


def _history(spark, rows):
    # Made-up hourly weather for the test.
    return spark.createDataFrame(
        rows, "site_id string, datetime timestamp_ntz, parameter int, variable string, prediction double"
    )


def test_daily_features_rules(spark):
    t = dt.datetime
    rows = [
        ("s", t(2024, 1, 1, 1), 0, "northward_wind", 2.0),
        ("s", t(2024, 1, 1, 2), 0, "northward_wind", -2.0),
        ("s", t(2024, 1, 1, 3), 0, "eastward_wind", -3.0),
        ("s", t(2024, 1, 1, 3), 0, "eastward_wind", -3.0),  # exact repeat counts once
        ("s", t(2024, 1, 1, 4), 0, "air_temperature", 273.15),
        ("s", t(2024, 1, 1, 5), 0, "surface_downwelling_shortwave_flux_in_air", 150.0),
        ("s", t(2024, 1, 1, 6), 0, "surface_downwelling_longwave_flux_in_air", 1.0),
        ("s", t(2024, 1, 1, 7), 0, "surface_downwelling_longwave_flux_in_air", 3.0),
        ("s", t(2024, 1, 1, 8), 0, "surface_downwelling_longwave_flux_in_air", None),
        ("s", t(2024, 1, 1, 9), 0, "surface_downwelling_longwave_flux_in_air", float("nan")),
        ("s", t(2024, 1, 1, 23, 59, 59), 0, "relative_humidity", 0.5),
        ("s", t(2024, 1, 2, 0), 0, "surface_downwelling_shortwave_flux_in_air", 149.999),
    ]
    out = {r.datetime.day: r for r in weather.daily_weather_features(_history(spark, rows)).collect()}
    d1, d2 = out[1], out[2]
    assert d1.cumul_wind == 3.0 and d1.air_temperature == pytest.approx(0.0) and d1.longwave == 2.0
    assert d1.high_rad == 1.0 and d2.high_rad == 0.0 and d2.longwave is None


def test_fit_small_case(spark):
    # x = 0: labels 1, 0, 0, 0; x = 1: labels 1, 1, 1, 0 (made-up training rows).
    rows = [("a", 0.0, y) for y in (1.0, 0.0, 0.0, 0.0)] + [("a", 1.0, y) for y in (1.0, 1.0, 1.0, 0.0)]
    rows += [("b", 0.0, 1.0), ("b", 1.0, 1.0), ("c", 1.0, 1.0), ("c", 1.0, 0.0)]
    fit = model.fit_logistic(spark.createDataFrame(rows, "site_id string, x double, label double"), ["site_id"], "label", ["x"])
    got = {r.site_id: r for r in fit.collect()}
    a = got["a"]
    assert a.status == "ok"
    assert a.beta == pytest.approx([-1.098612, 2.197225], abs=1e-6)
    assert a.se == pytest.approx([1.154701, 1.632993], abs=1e-6)
    assert a.sigma == pytest.approx(0.462910, abs=1e-6)
    assert got["b"].status == "one_class" and got["b"].beta is None
    assert got["c"].status == "singular"


def test_fit_separation_is_not_converged(spark):
    rows = [("d", 0.0, 0.0), ("d", 0.2, 0.0), ("d", 0.8, 1.0), ("d", 1.0, 1.0)]
    fit = model.fit_logistic(spark.createDataFrame(rows, "site_id string, x double, label double"), ["site_id"], "label", ["x"])
    assert fit.first().status == "not_converged"


def test_coefficient_rounding_half_even(spark):
    fit = spark.createDataFrame(
        [("s", "ok", 10, [0.004, -0.125, 0.5, 1.0], [0.1, 0.1, 0.1, 0.1], 0.3, 0.0)],
        "site_id string, status string, n bigint, beta array<double>, se array<double>, sigma double, "
        "mean_residual double",
    )
    table = model.coefficient_table(fit).orderBy("term_index").collect()
    assert [r.rounded for r in table] == [0.0, -0.12, 0.5, 1.0]
    draws = model.coefficient_draws(fit, n_members=300, seed="7")
    stats = draws.agg(F.avg("beta1"), F.stddev_samp("beta1")).first()
    assert abs(stats[0] - 0.0) < 4 * 0.1 / math.sqrt(300)
    assert stats[1] == pytest.approx(0.1, rel=0.25)


def test_ensemble_summaries_null_rules(spark):
    members = spark.createDataFrame(
        [("s", dt.date(2025, 1, 1), dt.date(2025, 1, 2), 1, 0.2), ("s", dt.date(2025, 1, 1), dt.date(2025, 1, 2), 2, 0.4),
         ("s", dt.date(2025, 1, 1), dt.date(2025, 1, 2), 3, None)],
        "site_id string, reference_datetime date, datetime date, member int, prediction double",
    )
    p = ensemble.ensemble_probability(members).first()
    assert p.prob == pytest.approx(0.3) and p.members == 3 and p.members_used == 2
    m = ensemble.ensemble_moments(members).first()
    assert m.mean_pred is None and m.sd_pred is None and m.members == 3


def test_series_operators(spark):
    from limnocast.operators import series

    rows = spark.createDataFrame(
        [("a", "air_temperature", 273.15, dt.date(2024, 12, 31)), ("a", "northward_wind", 273.15, dt.date(2025, 1, 1))],
        "site_id string, variable string, prediction double, datetime date",
    )
    conv = {r.variable: r.prediction for r in series.convert_units(rows).collect()}
    assert conv == {"air_temperature": pytest.approx(0.0), "northward_wind": 273.15}
    train, hold = series.temporal_split(rows, dt.date(2025, 1, 1))
    assert [r.datetime for r in train.collect()] == [dt.date(2024, 12, 31)]
    assert [r.datetime for r in hold.collect()] == [dt.date(2025, 1, 1)]
    flags = spark.createDataFrame([(149.999,), (150.0,), (None,)], "x double").select(series.threshold_flag(F.col("x")).alias("f"))
    assert [r.f for r in flags.collect()] == [0.0, 1.0, None]
    ts = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1)), (dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 3))],
        "reference_datetime timestamp_ntz, datetime timestamp_ntz",
    )
    assert [r.horizon for r in series.with_horizon(ts).collect()] == [0, 2]
    wide = spark.createDataFrame([("a", None)], "site_id string, prob double")
    assert series.unpivot_parameters(wide, ["site_id"], ["prob"]).collect()[0].prediction is None
    assert series.complete_cases(rows.withColumn("x", F.lit(None).cast("double")), ["x"]).count() == 0


def test_fit_with_rare_events_and_extreme_values(spark):
    """The values are made up for the test."""
    rows = [("a", x, y) for x, y in RARE_EVENTS]
    df = spark.createDataFrame(rows, "site_id string, x double, label double")
    fit = model.fit_logistic(df, ["site_id"], "label", ["x"]).collect()[0]
    assert fit.status == "ok"
    b0, b1 = fit.beta
    residuals = [y - 1 / (1 + math.exp(-(b0 + b1 * x))) for x, y in RARE_EVENTS]
    assert abs(sum(residuals)) < 1e-5
    assert abs(sum(r * x for r, (x, _) in zip(residuals, RARE_EVENTS))) < 1e-4


RARE_EVENTS = [(0.1 * i, 0.0) for i in range(150)] + [(1.0, 1.0), (3.0, 1.0), (14.0, 1.0), (40.0, 1.0), (60.0, 1.0), (90.0, 0.0), (400.0, 1.0)]


def test_checkpoint_folder_is_set_when_needed(spark):
    from limnocast.session import checkpointed

    assert checkpointed(spark.range(3)).count() == 3


def test_steps_that_overshoot_are_halved(spark):
    """Full Newton steps diverge on this rare event, whose maximum is finite."""
    low = [-29, -16, -14, -6, -5, -4, -3, -3, -3, 0, 0, 0, 2, 2, 4, 6, 9, 17, 62]
    rows = [("s", 47.0, 1.0), *(("s", float(x), 0.0) for x in low)]
    fit = model.fit_logistic(spark.createDataFrame(rows, "site_id string, x double, label double"), ["site_id"], "label", ["x"]).first()
    assert fit.status == "ok" and fit.beta == pytest.approx([-4.6117, 0.0771], abs=1e-4)


def test_rows_shared_by_groups_are_stored_once(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(s, d, float(rng.random() < 1 / (1 + 2.7 ** -x)), x) for s in "ab" for d in range(60) for x in [rng.gauss(0, 1)]]
    rows = spark.createDataFrame(rows, "site_id string, day int, label double, x double")
    groups = spark.createDataFrame([(s, o) for s in "ab" for o in (0, 30, 45, 60)], "site_id string, origin int")
    stored, keep = [], model.checkpointed
    monkeypatch.setattr(model, "checkpointed", lambda df: stored.append(keep(df)) or stored[-1])
    before = F.col("day") < F.col("origin")
    shared = model.fit_logistic(rows, ["site_id", "origin"], "label", ["x"], groups=groups, trains=before).collect()
    assert max(df.count() for df in stored) == 120
    copied = rows.join(groups, "site_id").where(before)
    want = {(r.site_id, r.origin): r for r in model.fit_logistic(copied, ["site_id", "origin"], "label", ["x"]).collect()}
    assert {(r.site_id, r.origin): r for r in shared} == want and len(want) == 6
