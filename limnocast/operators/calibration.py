"""Recalibration of bloom probabilities by what came of a model's earlier forecasts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnocast.config import DEFAULT_PROJECT, LABEL_VARIABLE
from limnocast.functions.columns import nan_to_null
from limnocast.session import checkpointed

_STEPS = "model_id string, month date, mean double, n long, blooms double"


def rising_steps(mean: np.ndarray, n: np.ndarray, blooms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The non-decreasing step function of ``mean`` closest to the bloom rates, by least squares.

    Points come in order of ``mean``; each stands for ``n`` forecasts with ``blooms`` blooms.
    Neighbours whose rates don't rise are pooled until all rise.  Returns the lowest mean, the
    forecasts and the blooms of each step.  Steps found for parts of the range can be passed in
    again as points: the result is the same as for all points at once.
    """
    starts = np.append(True, mean[1:] != mean[:-1])
    while True:
        at = np.flatnonzero(starts)
        mean, n, blooms = mean[at], np.add.reduceat(n, at), np.add.reduceat(blooms, at)
        rate = blooms / n
        starts = np.append(True, rate[1:] > rate[:-1])
        if starts.all():
            return mean, n, blooms


def recalibrated_forecasts(archive: DataFrame, labels: DataFrame, project_id: str = DEFAULT_PROJECT) -> DataFrame:
    """Bloom forecasts with probabilities corrected by outcomes known when their month began.

    For each model and month of origin, the lessons are its forecasts, of all sites and lead
    times, for labelled days before that month.  ``calibrated`` is the value at ``mean`` of the
    non-decreasing function closest to their labels, or ``mean`` itself without lessons.

    Lessons are counted per distinct mean, then dealt into ranges of means, so that a model with
    very many forecasts is fitted by many tasks.  Each range keeps only its steps, which are few:
    their rates are distinct fractions, so n lessons make fewer than about n**(2/3) of them.
    """
    rows = archive.where(
        (F.col("project_id") == project_id)
        & (F.col("variable") == LABEL_VARIABLE)
        & (F.col("datetime") >= F.col("reference_datetime"))
        & nan_to_null("mean").isNotNull()
    ).join(labels.select("site_id", "datetime", "label"), ["site_id", "datetime"], "left")
    rows = checkpointed(
        rows.select(
            "model_id", "reference_datetime", "datetime", "site_id", "mean", "label", F.trunc("reference_datetime", "month").alias("month")
        )
    )
    months = sorted(month for (month,) in rows.select("month").distinct().collect())

    def steps_by_month(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        for model, points in pd.concat(parts).groupby("model_id", sort=False):
            for month in months:
                past = points[points["known"] <= month]
                if len(past):
                    mean, n, blooms = rising_steps(*(past[c].to_numpy() for c in ("mean", "n", "blooms")))
                    yield pd.DataFrame({"model_id": model, "month": month, "mean": mean, "n": n, "blooms": blooms})

    def one_function(steps: pd.DataFrame) -> pd.DataFrame:
        steps = steps.sort_values("mean")
        mean, n, blooms = rising_steps(*(steps[c].to_numpy() for c in ("mean", "n", "blooms")))
        first = steps.iloc[0]
        return pd.DataFrame(
            {"model_id": [first["model_id"]], "month": [first["month"]], "lessons": [n.sum()], "lows": [mean], "rates": [blooms / n]}
        )

    known = F.add_months(F.trunc("datetime", "month"), 1)
    lessons = rows.where(F.col("label").isNotNull()).groupBy("model_id", "mean", known.alias("known"))
    lessons = lessons.agg(F.count("*").alias("n"), F.sum("label").alias("blooms"))
    ranges = lessons.repartitionByRange("model_id", "mean").sortWithinPartitions("model_id", "mean")
    functions = (
        ranges.mapInPandas(steps_by_month, _STEPS)
        .groupBy("model_id", "month")
        .applyInPandas(one_function, "model_id string, month date, lessons long, lows array<double>, rates array<double>")
    )
    # How many steps begin at or below the mean, by bisection.
    halves = ", ".join(str(1 << k) for k in reversed(range(31)))
    below = F.expr(f"aggregate(array({halves}), 0, (at, half) -> if(get(lows, at + half - 1) <= mean, at + half, at))")
    return rows.join(functions, ["model_id", "month"], "left").select(
        "model_id",
        "reference_datetime",
        "datetime",
        "site_id",
        "mean",
        F.coalesce("lessons", F.lit(0)).cast("bigint").alias("lessons"),
        F.coalesce(F.get("rates", F.greatest(below, F.lit(1)) - 1), "mean").alias("calibrated"),
        "label",
    )
