"""Evaluation of the reforecast against the two baseline models.

The reforecast members are summarised per origin, site and valid date (mean
and sample sd), the baselines' current forecasts are read from the archive,
and all three series are scored against the holdout outcomes with the
Gaussian CRPS.  The scored table is checkpointed once and feeds both the
by-date and the by-horizon summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnocast.config import LABEL_VARIABLE, SERIES_NAMES, SERIES_OWN, SITE_LABELS
from limnocast.functions.columns import crps_normal, lookup, mean_if_complete
from limnocast.operators.ensemble import ensemble_moments
from limnocast.operators.series import append_forecasts
from limnocast.session import checkpointed


def scored_series(members: DataFrame, baselines: DataFrame, holdout: DataFrame) -> DataFrame:
    """Own-model moments and baseline forecasts, each with its outcome and CRPS.

    Columns: ``series, site_id, reference_datetime, datetime, mean, sd,
    observation, crps``.
    """
    outcome = holdout.select("site_id", "datetime", F.col(LABEL_VARIABLE).alias("observation"))
    own = ensemble_moments(members).select(
        F.lit(SERIES_OWN).alias("series"),
        "site_id",
        "reference_datetime",
        "datetime",
        F.col("mean_pred").alias("mean"),
        F.col("sd_pred").alias("sd"),
    )
    base = baselines.select(
        lookup("model_id", SERIES_NAMES, "string").alias("series"),
        "site_id",
        "reference_datetime",
        "datetime",
        "mean",
        "sd",
    )
    return (
        append_forecasts(own, base)
        .join(outcome, ["site_id", "datetime"], "left")
        .withColumn("crps", crps_normal(F.col("observation"), F.col("mean"), F.col("sd")))
    )


def by_date(scored: DataFrame) -> DataFrame:
    """Mean CRPS per series, site and valid date; NULL if any origin's score is NULL."""
    return scored.groupBy("series", "site_id", "datetime").agg(
        mean_if_complete("crps").alias("mean_crps"), F.count(F.lit(1)).alias("n")
    ).select(
        "series",
        "site_id",
        lookup("site_id", SITE_LABELS, "string").alias("site_label"),
        "datetime",
        "mean_crps",
        "n",
    )


def by_horizon(scored: DataFrame) -> DataFrame:
    """Mean CRPS per series, site and lead time over complete, valid scores."""
    rows = scored.where(
        F.col("observation").isNotNull()
        & F.col("mean").isNotNull()
        & F.col("sd").isNotNull()
        & (F.col("sd") >= 0)
        & F.col("crps").isNotNull()
        & F.col("site_id").isNotNull()
        & F.col("reference_datetime").isNotNull()
        & F.col("datetime").isNotNull()
    )
    return (
        rows.withColumn("horizon", F.datediff("datetime", "reference_datetime"))
        .groupBy("series", "site_id", "horizon")
        .agg(F.avg("crps").alias("mean_crps"), F.count(F.lit(1)).alias("n"))
        .select(
            "series",
            "site_id",
            lookup("site_id", SITE_LABELS, "string").alias("site_label"),
            "horizon",
            "mean_crps",
            "n",
        )
    )


def evaluate(members: DataFrame, baselines: DataFrame, holdout: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both comparison tables from one stored table of scores."""
    scored = checkpointed(scored_series(members, baselines, holdout))
    return by_date(scored), by_horizon(scored)
