"""Model choice and calibration against independent fits and hand-worked cases.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from limnocast.operators import scoring
from limnocast.plans import selection

NAMES = selection.CANDIDATES
DAY = dt.date(2024, 1, 1)
COLUMNS = "site_id string, datetime date, label double, " + ", ".join(f"{c} double" for c in NAMES)


def days(site, n, seed, label=None):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x = [rng.gauss(20, 5), abs(rng.gauss(3, 1)), float(rng.random() < 0.5), rng.gauss(300, 30)]
        p = 1 / (1 + np.exp(-(0.15 * (x[0] - 20) - 0.8 * (x[1] - 3))))
        rows.append((site, DAY + dt.timedelta(i), float(rng.random() < p) if label is None else label, *x))
    return rows


def newton(rows, chosen):
    """Coefficients and log-likelihood of a logistic regression on some predictors."""
    y = np.array([r[2] for r in rows])
    x = np.array([[1, *(r[3 + NAMES.index(c)] for c in chosen)] for r in rows])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
    p = 1 / (1 + np.exp(-x @ beta))
    return beta, float(np.log(np.where(y == 1, p, 1 - p)).sum())


def brier(rows, chosen, beta):
    x = np.array([[1, *(r[3 + NAMES.index(c)] for c in chosen)] for r in rows])
    return float(np.mean((np.array([r[2] for r in rows]) - 1 / (1 + np.exp(-x @ beta))) ** 2))


def test_every_combination_equals_its_own_fit(spark):
    train = {"a": days("a", 150, 1), "b": days("b", 120, 2), "one": days("one", 30, 3, 0.0)}
    test = {"a": days("a", 40, 4)}
    frame = lambda parts: spark.createDataFrame([r for rows in parts.values() for r in rows], COLUMNS)
    found = {(r.site_id, r.predictors): r for r in selection.predictor_selection(frame(train), frame(test)).collect()}
    chosen = [c for k in range(5) for c in combinations(NAMES, k)]
    assert set(found) == {(s, "+".join(c)) for s in train for c in chosen}
    aic = {}
    for site in "ab":
        for c in chosen:
            beta, likelihood = newton(train[site], c)
            row, aic[site, c] = found[site, "+".join(c)], 2 * (len(c) + 1) - 2 * likelihood
            assert (row.status, row.n, row.test_rows) == ("ok", len(train[site]), len(test.get(site, [])))
            assert row.log_likelihood == pytest.approx(likelihood, abs=1e-6) and row.aic == pytest.approx(aic[site, c], abs=1e-6)
            assert row.test_brier == (pytest.approx(brier(test[site], c, beta), abs=1e-6) if site in test else None)
        for c in chosen:
            assert found[site, "+".join(c)].aic_rank == 1 + sum(aic[site, d] < aic[site, c] for d in chosen)
    assert all((r.status, r.aic, r.aic_rank) == ("one_class", None, None) for (s, _), r in found.items() if s == "one")


def test_shared_model_serves_sites_without_their_own(spark):
    train = days("a", 150, 1) + days("one", 20, 3, 0.0)
    test = {"a": days("a", 30, 4), "one": days("one", 10, 5), "new": days("new", 10, 6)}
    frame = lambda rows: spark.createDataFrame(rows, COLUMNS)
    later = frame([r for rows in test.values() for r in rows])
    found = {r.site_id: r for r in selection.shared_model_comparison(frame(train), later).collect()}
    terms = ("cumul_wind", "longwave", "high_rad")
    pooled, own = newton(train, terms)[0], newton(train[:150], terms)[0]
    assert {s: (r.train_rows, r.test_rows, r.own_status) for s, r in found.items()} == {
        "a": (150, 30, "ok"),
        "one": (20, 10, "one_class"),
        "new": (0, 10, None),
    }
    for site, row in found.items():
        assert row.brier_shared == pytest.approx(brier(test[site], terms, pooled), abs=1e-6)
        assert row.brier_own == (pytest.approx(brier(test[site], terms, own), abs=1e-6) if site == "a" else None)
    unusable = selection.shared_model_comparison(frame(train[150:]), later).collect()
    assert [r.brier_shared for r in unusable] == [None] * 3


def test_outcomes_among_tied_members_spread_over_bins(spark):
    rows = [("s", DAY, DAY + dt.timedelta(2), x) for x in (0.0, 0.0, 0.3, 0.6, None)]
    members = spark.createDataFrame(rows, "site_id string, reference_datetime date, datetime date, prediction double")
    outcomes = spark.createDataFrame([("s", DAY + dt.timedelta(2), 0.0), ("s", DAY, None)], "site_id string, datetime date, observation double")
    found = scoring.rank_histogram(members, outcomes).orderBy("bin").collect()
    assert [(r.horizon, r.bin, r.forecasts) for r in found] == [(2, k, 1) for k in range(1, 11)]
    assert [r.frequency for r in found] == pytest.approx([1 / 6] * 6 + [0] * 4)


def test_mixture_of_two_normal_forecasts(spark):
    rows = [(m, DAY, DAY, "s", "v", "normal", mean, 1.0, "fwcast") for m, mean in (("a", 0.0), ("b", 2.0), ("climatology", 9.0))]
    archive = spark.createDataFrame(rows, "model_id string, reference_datetime date, datetime date, site_id string, variable string, family string, mean double, sd double, project_id string")
    observed = spark.createDataFrame([], "site_id string, datetime date, variable string, observation double")
    found = scoring.multi_model_ensemble(archive, observed).first()
    assert (found.models, found["mean"], found.sd, found.crps) == (2, 1.0, pytest.approx(2**0.5), None)
