"""What weather that was sent again after a daily run would have changed in its forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnocast.config import DEFAULT_CONFIG, ForecastConfig
from limnocast.operators.ensemble import bounded_broadcast
from limnocast.operators.weather import member_weather_features
from limnocast.plans.forecast import Inputs, fit_origins, mean_probability
from limnocast.session import checkpointed

#: Hour of the forecast date at which the daily run starts.
RUN_HOUR = 12


def outdated_runs(deliveries: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG, run_hour: int = RUN_HOUR) -> DataFrame:
    """Daily runs whose weather was sent again later.

    Returns per site and forecast date (``reference_datetime``) the ``issue`` it used, when the
    copy at hand was delivered (``used_at``) and when the newest was (``newest_at``).  Runs that
    had no copy in time are left out.
    """
    run = F.date_add("reference_datetime", cfg.issue_lag_days)
    started = run.cast("timestamp_ntz") + F.expr(f"INTERVAL {int(run_hour)} HOURS")
    at = F.col("delivered_at")
    copies = deliveries.groupBy("site_id", F.col("reference_datetime").alias("issue"), run.alias("run")).agg(
        F.max(F.when(at <= started, at)).alias("used_at"), F.max(at).alias("newest_at")
    )
    return copies.where("used_at < newest_at").withColumnRenamed("run", "reference_datetime")


def redelivery_impact(inputs: Inputs, deliveries: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bloom probabilities of outdated runs under the weather they used and under the newest copy.

    One row per site, run and later valid date for which either copy gives a probability.  Other
    copies are dropped before any feature is computed.
    """
    runs = checkpointed(outdated_runs(deliveries, cfg))
    count, last = runs.agg(F.count("*"), F.max("reference_datetime")).first()
    fit = fit_origins(inputs, runs, cfg.daily_training_start, last, cfg)
    copies = runs.select("site_id", F.col("issue").alias("reference_datetime"), F.explode(F.array("used_at", "newest_at")).alias("delivered_at"))
    rows = deliveries.join(bounded_broadcast(copies, 2 * count), copies.columns, "left_semi")
    weather = member_weather_features(rows, cfg.high_rad_threshold, kept=["delivered_at"])
    weather = weather.withColumn("reference_datetime", F.date_add("reference_datetime", cfg.issue_lag_days))
    found = mean_probability(weather, fit, cfg, kept=("delivered_at",)).where("datetime > reference_datetime")
    beside = found.join(bounded_broadcast(runs.drop("issue"), count), ["site_id", "reference_datetime"])
    from_copy = lambda moment: F.max(F.when(F.col("delivered_at") == F.col(moment), F.col("probability")))
    return beside.groupBy("site_id", "reference_datetime", "datetime", "used_at", "newest_at").agg(
        from_copy("used_at").alias("probability_used"), from_copy("newest_at").alias("probability_newest")
    )
