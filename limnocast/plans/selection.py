"""Choosing a bloom model: which predictors it has, and which sites share one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limnocast.config import DEFAULT_CONFIG, MODEL_FEATURES, ForecastConfig
from limnocast.functions.columns import inverse_logit
from limnocast.operators.model import STATUS_OK, fit_logistic, linear_predictor

#: Weather predictors to choose from, in the order in which a formula names them.
CANDIDATES = ("air_temperature", "cumul_wind", "high_rad", "longwave")


def _brier(features: Sequence[str], beta: str = "beta") -> F.Column:
    """Mean squared distance of the labels from a model's probabilities."""
    error = F.col("label") - inverse_logit(linear_predictor(F.col(beta), features))
    return F.avg(error * error)


def predictor_selection(
    training: DataFrame, test: DataFrame, candidates: Sequence[str] = CANDIDATES, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every combination of predictors fitted to each site's labels and tried on later days.

    ``training`` and ``test`` are training tables of earlier and later days.  Returns a row per
    site and combination with the fit's status, likelihood and AIC, the rank by AIC within the
    site, and the Brier score on the site's test days.  All combinations of all sites are
    fitted in the same passes over the training rows, which are stored once.
    """
    used = [f"uses_{c}" for c in candidates]
    choices = F.array(
        *(F.struct(*(F.lit(bits >> i & 1).alias(u) for i, u in enumerate(used))) for bits in range(2 ** len(candidates)))
    )
    groups = training.select("site_id").distinct().select("site_id", F.inline(choices))
    keys = ["site_id", *used]
    fit = fit_logistic(training, keys, "label", candidates, cfg.max_newton_steps, cfg.newton_tolerance, groups=groups, used=used)
    names = F.array_compact(F.array(*(F.when(F.col(u) == 1, c) for u, c in zip(used, candidates, strict=True))))
    ok = F.col("status") == STATUS_OK
    fit = fit.withColumns({"predictors": F.array_join(names, "+"), "aic": 2 * (F.size(names) + 1) - 2 * F.col("log_likelihood")})

    tried = test.join(fit.where(ok).select("site_id", "predictors", "beta"), "site_id")
    scores = tried.groupBy("site_id", "predictors").agg(_brier(candidates).alias("test_brier"))
    days = test.groupBy("site_id").agg(F.count("*").alias("test_rows"))
    by_aic = Window.partitionBy("site_id", ok).orderBy("aic")
    return (
        fit.withColumn("aic_rank", F.when(ok, F.rank().over(by_aic)))
        .join(days, "site_id", "left")
        .join(scores, ["site_id", "predictors"], "left")
        .select(
            "site_id",
            "predictors",
            "status",
            "n",
            "log_likelihood",
            "aic",
            "aic_rank",
            F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"),
            "test_brier",
        )
    )


def shared_model_comparison(training: DataFrame, test: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each site's Brier score under its own model and under one model fitted to all sites.

    ``training`` and ``test`` are training tables of earlier and later days.  Returns a row per
    site with test days, also for sites that have no model of their own.
    """
    steps = {"max_steps": cfg.max_newton_steps, "tol": cfg.newton_tolerance}
    own = fit_logistic(training, ("site_id",), **steps).select("site_id", "n", "status", F.col("beta").alias("beta_own"))
    shared = fit_logistic(training.withColumn("pool", F.lit(0)), ("pool",), **steps).select("status", "beta").first()
    usable = shared is not None and shared["status"] == STATUS_OK
    beta = F.array(*map(F.lit, shared["beta"])) if usable else F.lit(None).cast("array<double>")
    scores = test.join(own, "site_id", "left").withColumn("beta_shared", beta)
    return scores.groupBy("site_id").agg(
        F.coalesce(F.first("n"), F.lit(0)).cast("bigint").alias("train_rows"),
        F.count("*").alias("test_rows"),
        F.first("status").alias("own_status"),
        _brier(MODEL_FEATURES, "beta_shared").alias("brier_shared"),
        _brier(MODEL_FEATURES, "beta_own").alias("brier_own"),
    )
