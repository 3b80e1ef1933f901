"""Reforecasts with a bloom model that remembers whether there was a bloom the day before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnocast.config import DEFAULT_CONFIG, MODEL_FEATURES, ForecastConfig
from limnocast.functions.columns import inverse_logit
from limnocast.operators.baselines import persistence_baseline
from limnocast.operators.ensemble import bounded_broadcast
from limnocast.operators.model import STATUS_OK, fit_logistic, linear_predictor, training_table
from limnocast.operators.observations import label_series
from limnocast.plans.forecast import Inputs, features_between, issue_features
from limnocast.plans.reforecast import weekly_origins


def carryover_fit(labels: DataFrame, features: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per site, the bloom model whose last predictor is the label of the day before."""
    before = labels.where(F.col("label").isNotNull()).select(
        "site_id", F.date_add("datetime", 1).alias("datetime"), F.col("label").alias("previous")
    )
    rows = training_table(labels, features, None, cfg.cutoff).join(before, ["site_id", "datetime"])
    return fit_logistic(
        rows, ("site_id",), features=(*MODEL_FEATURES, "previous"), max_steps=cfg.max_newton_steps, tol=cfg.newton_tolerance
    )


def carried_forward(weather: DataFrame, fit: DataFrame, start: DataFrame, horizon: int) -> DataFrame:
    """Bloom probability of every weather member on each day, carried on from the day before.

    ``weather`` has the model's features per site, origin, valid date and ``parameter``, ``start``
    the last ``label`` known per site and origin.  A member ends before its first day that lacks
    a feature.  Returns ``site_id, reference_datetime, parameter, horizon, q``.

    The days of one member, at most ``horizon`` + 1, meet in one row and are folded there.
    """
    beta = fit.where(F.col("status") == STATUS_OK).select("site_id", "beta")
    day = F.datediff("datetime", "reference_datetime")
    complete = F.lit(True)
    for feature in MODEL_FEATURES:
        complete = complete & F.col(feature).isNotNull()
    clear = linear_predictor(F.col("beta"), MODEL_FEATURES)
    chances = (
        weather.where(day.between(0, horizon) & complete)
        .join(bounded_broadcast(beta, beta.count()), "site_id")
        .select(
            "site_id",
            "reference_datetime",
            "parameter",
            F.struct(
                day.alias("h"),
                inverse_logit(clear).alias("clear"),
                inverse_logit(clear + F.col("beta")[len(MODEL_FEATURES) + 1]).alias("bloom"),
            ).alias("day"),
        )
    )
    days = chances.groupBy("site_id", "reference_datetime", "parameter").agg(F.sort_array(F.collect_list("day")).alias("days"))
    # In a row without gaps, day h stands at place h.
    unbroken = F.filter("days", lambda d, at: d["h"] == at)
    step = lambda q, d: q * d["bloom"] + (1 - q) * d["clear"]
    carried = F.aggregate(
        unbroken,
        F.array(F.col("label").cast("double")),
        lambda past, d: F.concat(past, F.array(step(F.element_at(past, -1), d))),
    )
    return (
        days.join(start.where(F.col("label").isNotNull()), ["site_id", "reference_datetime"])
        .select("site_id", "reference_datetime", "parameter", F.posexplode(carried).alias("place", "q"))
        .where("place > 0")
        .select("site_id", "reference_datetime", "parameter", (F.col("place") - 1).alias("horizon"), "q")
    )


def carryover_reforecast(inputs: Inputs, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean bloom probability per site, weekly origin and valid date, beside the day's label."""
    labels = label_series(inputs.targets, cfg.project_id)
    fit = carryover_fit(labels, features_between(inputs.history, None, cfg.cutoff, cfg), cfg)
    origins = weekly_origins(inputs, cfg)
    weather = issue_features(inputs.forecast, origins, cfg).withColumnRenamed("reference_datetime", "issue")
    weather = weather.withColumn("reference_datetime", F.date_add("issue", cfg.issue_lag_days))
    known = labels.select("site_id", "datetime", F.col("label").alias("observation"))
    start = persistence_baseline(known, cfg.origin_start, cfg.origin_end, cfg.origin_step_days, horizon=0)
    start = start.select("site_id", "reference_datetime", F.col("mean").alias("label"))
    cells = carried_forward(weather, fit, start, cfg.horizon).groupBy("site_id", "reference_datetime", "horizon")
    found = cells.agg(F.count("*").alias("members"), F.avg("q").alias("probability"))
    found = found.withColumn("datetime", F.date_add("reference_datetime", F.col("horizon")))
    return found.join(labels.select("site_id", "datetime", "label"), ["site_id", "datetime"], "left").select(
        "site_id", "reference_datetime", "datetime", "horizon", "members", "probability", "label"
    )
