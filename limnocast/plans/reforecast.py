"""Reforecasts: replaying the bloom model from every weekly origin of a year.

The origin is a column, not a loop: one plan produces the members of every
origin and site.  ``reforecast`` fits each site once before the cutoff and
reuses its draws for all origins; ``rolling_refit_reforecast`` fits every
(site, origin) on the days before that origin, all in the same Newton jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnocast.config import DEFAULT_CONFIG, ForecastConfig
from limnocast.operators.calendar import origin_dates
from limnocast.operators.ensemble import reforecast_rows
from limnocast.operators.model import fit_logistic, training_table
from limnocast.operators.observations import label_series
from limnocast.plans.forecast import (
    ORIGIN_KEYS,
    Inputs,
    available_origins,
    features_between,
    fit_origins,
    member_rows,
)
from limnocast.session import checkpointed
from limnocast.sources.sinks import list_partition_values, write_partitioned

#: Origins that one write of the member archive holds.
STORED_ORIGINS = 8


def cutoff_fit(inputs: Inputs, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """One fit per site on all labelled days before the cutoff."""
    labels = label_series(inputs.targets, cfg.project_id)
    feats = features_between(inputs.history, None, cfg.cutoff, cfg)
    training = training_table(labels, feats, None, cfg.cutoff)
    return fit_logistic(training, ("site_id",), max_steps=cfg.max_newton_steps, tol=cfg.newton_tolerance)


def weekly_origins(inputs: Inputs, cfg: ForecastConfig = DEFAULT_CONFIG, only: list[dt.date] | None = None) -> DataFrame:
    """The weekly origin calendar, optionally restricted to some origins."""
    origins = origin_dates(inputs.spark, cfg.origin_start, cfg.origin_end, cfg.origin_step_days, cfg.issue_lag_days)
    if only is not None:
        origins = origins.where(F.col("reference_datetime").isin(only))
    return origins.select("reference_datetime", "issue")


def reforecast_members(
    inputs: Inputs,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    only: list[dt.date] | None = None,
    keep_drivers: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Member predictions of every weekly origin from the single cutoff fit, and the fit."""
    fit = cutoff_fit(inputs, cfg)
    members = member_rows(inputs, fit, weekly_origins(inputs, cfg, only), ("site_id",), cfg, keep_drivers)
    return members, fit


def reforecast(inputs: Inputs, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """All members of all weekly origins, in the archive layout."""
    members, _ = reforecast_members(inputs, cfg)
    return reforecast_rows(members)


def store_reforecast(inputs: Inputs, path: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> list[dt.date]:
    """Write the member archive partitioned by origin, computing only origins not yet stored.

    Sites are fitted once, and ``STORED_ORIGINS`` origins are written at a time.  A
    stopped run restarts from the committed origin folders; the same seed rewrites
    identical rows.  Returns the origins written by this run.
    """
    spark = inputs.spark
    stored = {dt.date.fromisoformat(v) for v in list_partition_values(spark, path, "reference_datetime")}
    calendar = [r[0] for r in weekly_origins(inputs, cfg).select("reference_datetime").collect()]
    missing = [d for d in calendar if d not in stored]
    if not missing:
        return []
    fit = cutoff_fit(inputs, cfg)
    for at in range(0, len(missing), STORED_ORIGINS):
        origins = weekly_origins(inputs, cfg, missing[at : at + STORED_ORIGINS])
        rows = checkpointed(reforecast_rows(member_rows(inputs, fit, origins, ("site_id",), cfg)))
        write_partitioned(rows, path, ["reference_datetime"], spread_by=["site_id", "datetime"])
    now = {dt.date.fromisoformat(v) for v in list_partition_values(spark, path, "reference_datetime")}
    return sorted(now - stored)


def rolling_refit_reforecast(inputs: Inputs, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly reforecast refitting every site at every origin on the days before it."""
    weekly = weekly_origins(inputs, cfg).select("reference_datetime")
    origins = checkpointed(
        available_origins(inputs.forecast, cfg.origin_start, cfg.origin_end, cfg).join(weekly, "reference_datetime", "left_semi")
    )
    fit = fit_origins(inputs, origins, None, cfg.origin_end, cfg)
    return reforecast_rows(member_rows(inputs, fit, origins, ORIGIN_KEYS, cfg))
