"""The daily bloom forecast and the plans built from it.

One origin D: fit every site on labels and weather before D, push the
previous day's ensemble weather issue through 300 members carrying parameter,
weather and process uncertainty, and publish the mean member prediction for
D+1..D+30.  Fits and draws are keyed by ``(site_id, reference_datetime)``, so
a backfill over many dates runs every date's fit in the same Spark jobs and a
date's rows never depend on the other dates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from limnocast.config import DEFAULT_CONFIG, ForecastConfig
from limnocast.functions.columns import clamp01, inverse_logit, keyed_normal
from limnocast.operators.calendar import issue_sites
from limnocast.operators.ensemble import (
    SUBMISSION_COLUMNS,
    bounded_broadcast,
    ensemble_probability,
    forecast_cells,
    format_submission,
    member_predictions,
    validate_submission,
)
from limnocast.operators.model import (
    STATUS_OK,
    coefficient_draws,
    fit_logistic,
    linear_predictor,
    training_table,
)
from limnocast.operators.observations import label_series
from limnocast.operators.series import restrict_to_sites
from limnocast.operators.weather import daily_weather_features, member_weather_features
from limnocast.session import checkpointed
from limnocast.sources.sinks import path_exists, write_single_csv

ORIGIN_KEYS = ("site_id", "reference_datetime")
#: Forecast dates that a backfill fits together before it writes their files.
BACKFILL_DATES = 30


@dataclass(frozen=True)
class Inputs:
    """The raw input tables of the workflow."""

    targets: DataFrame
    history: DataFrame
    forecast: DataFrame
    summaries: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.targets.sparkSession


def _midnight(d: dt.date | None):
    return None if d is None else F.lit(dt.datetime.combine(d, dt.time())).cast("timestamp_ntz")


def features_between(
    history: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
    cfg: ForecastConfig,
    observed: DataFrame | None = None,
) -> DataFrame:
    """Daily weather features of days in ``[start, end)``; the bounds reach the Parquet scan.

    With ``observed``, only sites that have observations are aggregated.
    """
    if start is not None:
        history = history.where(F.col("datetime") >= _midnight(start))
    if end is not None:
        history = history.where(F.col("datetime") < _midnight(end))
    if observed is not None:
        history = restrict_to_sites(history, observed)
    return daily_weather_features(history, cfg.high_rad_threshold)


def available_origins(forecast: DataFrame, first: dt.date, last: dt.date, cfg: ForecastConfig) -> DataFrame:
    """(site, origin, issue) for origins in ``[first, last]`` whose issue exists."""
    lag = cfg.issue_lag_days
    lo, hi = first - dt.timedelta(days=lag), last - dt.timedelta(days=lag)
    return (
        issue_sites(forecast.where(F.col("reference_datetime").between(F.lit(lo), F.lit(hi))))
        .withColumn("reference_datetime", F.date_add("issue", lag))
    )


def fit_origins(
    inputs: Inputs,
    origins: DataFrame,
    start: dt.date | None,
    last_origin: dt.date,
    cfg: ForecastConfig,
) -> DataFrame:
    """Fits of every (site, origin) in ``origins``, each on the site's days in ``[start, origin)``.

    A training row is stored once, however many origins it trains.
    """
    labels = label_series(inputs.targets, cfg.project_id)
    feats = features_between(inputs.history, start, last_origin, cfg, observed=origins)
    rows = training_table(labels, feats, start, last_origin)
    return fit_logistic(
        rows,
        ORIGIN_KEYS,
        max_steps=cfg.max_newton_steps,
        tol=cfg.newton_tolerance,
        groups=origins,
        trains=F.col("datetime") < F.col("reference_datetime"),
    )


def issue_features(forecast: DataFrame, origins: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Daily member features of the issues that ``origins`` use, and of no others.

    The issue dates are taken from the origin calendar (one per origin, bounded
    by the date range), so the weather scan gets a literal ``IN`` filter that
    Parquet can use to skip row groups.
    """
    issues = [r[0] for r in origins.select("issue").distinct().collect()]
    return member_weather_features(forecast.where(F.col("reference_datetime").isin(issues)), cfg.high_rad_threshold)


def member_rows(
    inputs: Inputs,
    fit: DataFrame,
    origins: DataFrame,
    draw_keys: tuple[str, ...],
    cfg: ForecastConfig,
    keep_drivers: bool = False,
) -> DataFrame:
    """Member predictions for the given origins from their fits."""
    weather = issue_features(inputs.forecast, origins, cfg)
    cells = forecast_cells(weather, origins, cfg.horizon, cfg.n_members, cfg.n_weather_members)
    n_ok = fit.where(F.col("status") == STATUS_OK).count()
    draws = coefficient_draws(fit, draw_keys, cfg.n_members, cfg.seed, cfg.coefficient_digits)
    return member_predictions(
        cells, draws, draw_keys, n_ok, cfg.n_members, cfg.n_weather_members, cfg.seed, keep_drivers=keep_drivers
    )


def dated_fit(inputs: Inputs, origins: DataFrame, first: dt.date, last: dt.date, cfg: ForecastConfig) -> DataFrame:
    """Daily-job fits keyed by site and origin, trained from the daily start up to the origin."""
    return fit_origins(inputs, origins, cfg.daily_training_start, last, cfg)


def daily_members(
    inputs: Inputs, first: dt.date, last: dt.date, cfg: ForecastConfig = DEFAULT_CONFIG, only: list[dt.date] | None = None
) -> DataFrame:
    """Member predictions of the daily job for every origin in ``[first, last]`` (or of ``only`` these) with an issue."""
    origins = available_origins(inputs.forecast, first, last, cfg)
    if only is not None:
        origins = origins.where(F.col("reference_datetime").isin(only))
    origins = checkpointed(origins)
    fit = dated_fit(inputs, origins, first, last, cfg)
    return member_rows(inputs, fit, origins, ORIGIN_KEYS, cfg)


def member_predictions_for(inputs: Inputs, forecast_date: dt.date, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 300 members of one origin, every horizon 0..30 that has weather."""
    return daily_members(inputs, forecast_date, forecast_date, cfg)


def replay_daily_forecasts(
    inputs: Inputs, first: dt.date, last: dt.date, cfg: ForecastConfig = DEFAULT_CONFIG, only: list[dt.date] | None = None
) -> DataFrame:
    """Submission rows of the daily forecast for every date in ``[first, last]``, or for ``only`` these."""
    prob = ensemble_probability(daily_members(inputs, first, last, cfg, only))
    return format_submission(prob, cfg.model_id, cfg.project_id).select(*SUBMISSION_COLUMNS)


def daily_forecast(
    inputs: Inputs, forecast_date: dt.date | None = None, cfg: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The submission table of one forecast date (default: today): 30 daily probabilities per ``ok`` site."""
    forecast_date = forecast_date or dt.date.today()
    return replay_daily_forecasts(inputs, forecast_date, forecast_date, cfg)


class SubmissionRejected(ValueError):
    """The submission broke a rule and was not written."""


def submission_name(forecast_date: dt.date, cfg: ForecastConfig) -> str:
    return f"{cfg.theme}-{forecast_date.isoformat()}-{cfg.model_id}.csv"


def publish_submission(sub: DataFrame, out_dir: str, forecast_date: dt.date, cfg: ForecastConfig = DEFAULT_CONFIG) -> str:
    """Validate and write ``<theme>-<date>-<model_id>.csv``; nothing is written on a violation.

    Re-running for the same date replaces the file.
    """
    sub = checkpointed(sub)
    bad = [(r["rule"], r["violations"]) for r in validate_submission(sub).collect() if r["violations"]]
    if bad:
        raise SubmissionRejected(f"submission violates {bad}")
    return write_single_csv(sub.orderBy("site_id", "datetime"), out_dir, submission_name(forecast_date, cfg))


def publish_replay(
    inputs: Inputs, first: dt.date, last: dt.date, out_dir: str, cfg: ForecastConfig = DEFAULT_CONFIG
) -> list[dt.date]:
    """Backfill submission files, one per forecast date, skipping dates already written.

    Only dates with a weather issue and no file yet are fitted, ``BACKFILL_DATES`` at a
    time.  Returns the dates written by this run.  A file appears when it is complete, so
    a stopped run restarts where it left off.
    """
    issued = available_origins(inputs.forecast, first, last, cfg).select("reference_datetime").distinct().collect()
    folder = out_dir.rstrip("/")
    todo = sorted(d for (d,) in issued if not path_exists(inputs.spark, f"{folder}/{submission_name(d, cfg)}"))
    written = []
    for at in range(0, len(todo), BACKFILL_DATES):
        group = todo[at : at + BACKFILL_DATES]
        sub = checkpointed(replay_daily_forecasts(inputs, group[0], group[-1], cfg, group))
        for (day,) in sorted(sub.select("reference_datetime").distinct().collect()):
            publish_submission(sub.where(F.col("reference_datetime") == F.lit(day)), out_dir, day, cfg)
            written.append(day)
    return written


def mean_probability(weather: DataFrame, fit: DataFrame, cfg: ForecastConfig, kept: tuple[str, ...] = ()) -> DataFrame:
    """Probability per site, origin and valid date from the unrounded fit, mean over weather members.

    ``weather`` has member features with the origin in ``reference_datetime``.  Rows that differ
    in the columns ``kept`` stay apart.
    """
    ok = fit.where(F.col("status") == STATUS_OK).select(*ORIGIN_KEYS, "beta")
    rows = (
        weather.where(F.col("cumul_wind").isNotNull() & F.col("longwave").isNotNull() & F.col("high_rad").isNotNull())
        .where(F.datediff("datetime", "reference_datetime").between(0, cfg.horizon))
        .join(bounded_broadcast(ok, ok.count()), list(ORIGIN_KEYS))
        .withColumn("p", inverse_logit(linear_predictor(F.col("beta"), ("cumul_wind", "longwave", "high_rad"))))
    )
    return rows.groupBy("site_id", "reference_datetime", "datetime", *kept).agg(
        F.avg("p").alias("probability"), F.count(F.lit(1)).alias("members")
    )


def point_forecast(inputs: Inputs, forecast_date: dt.date, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Deterministic probability per site and valid date: unrounded fit, mean over weather members."""
    origins = available_origins(inputs.forecast, forecast_date, forecast_date, cfg)
    fit = dated_fit(inputs, origins, forecast_date, forecast_date, cfg)
    issue = forecast_date - dt.timedelta(days=cfg.issue_lag_days)
    weather = member_weather_features(
        inputs.forecast.where(F.col("reference_datetime") == F.lit(issue)), cfg.high_rad_threshold
    ).withColumn("reference_datetime", F.lit(forecast_date))
    return mean_probability(weather, fit, cfg).select(
        "site_id",
        "reference_datetime",
        "datetime",
        F.datediff("datetime", "reference_datetime").alias("horizon"),
        "probability",
        "members",
    )


def uncertainty_partition(members_with_drivers: DataFrame, fit: DataFrame, seed: str) -> DataFrame:
    """Variance of each forecast cell split into parameter, weather-driver and process parts.

    Each source is switched on alone, as in a one-at-a-time ensemble
    experiment: drawn coefficients on the cell's ensemble-mean drivers
    (parameter), the unrounded fit on each member's own drivers (weather),
    and the unrounded fit on mean drivers plus process noise (process).  The
    cell means come from a window on the cell key, which the final
    aggregation reuses, so the member rows are shuffled once.
    """
    ok = fit.where(F.col("status") == STATUS_OK).select("site_id", F.col("beta").alias("beta_hat"))
    cell = ["reference_datetime", "site_id", "datetime"]
    w = Window.partitionBy(*cell)
    rows = members_with_drivers.join(bounded_broadcast(ok, ok.count()), "site_id")
    for f in ("cumul_wind", "longwave", "high_rad"):
        rows = rows.withColumn(f"mean_{f}", F.avg(f).over(w))
    mean_feats = ("mean_cumul_wind", "mean_longwave", "mean_high_rad")
    drawn_eta = F.col("beta1") + F.col("beta2") * F.col("mean_cumul_wind") + F.col("beta3") * F.col(
        "mean_longwave"
    ) + F.col("beta4") * F.col("mean_high_rad")
    noise = keyed_normal(
        F.lit(seed), F.lit("noise"), F.col("site_id"), F.col("reference_datetime"), F.col("datetime"), F.col("member")
    ) * F.col("sigma")
    rows = rows.select(
        *cell,
        "prediction",
        inverse_logit(drawn_eta).alias("p_parameter"),
        inverse_logit(linear_predictor(F.col("beta_hat"), ("cumul_wind", "longwave", "high_rad"))).alias("p_weather"),
        clamp01(inverse_logit(linear_predictor(F.col("beta_hat"), mean_feats)) + noise).alias("p_process"),
    )
    parts = rows.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("members"),
        F.var_samp("prediction").alias("total_var"),
        F.var_samp("p_parameter").alias("parameter_var"),
        F.var_samp("p_weather").alias("weather_var"),
        F.var_samp("p_process").alias("process_var"),
    )
    total = F.col("parameter_var") + F.col("weather_var") + F.col("process_var")
    return parts.select(
        *cell,
        "members",
        "total_var",
        "parameter_var",
        "weather_var",
        "process_var",
        F.when(total > 0, F.col("parameter_var") / total).alias("parameter_share"),
        F.when(total > 0, F.col("weather_var") / total).alias("weather_share"),
        F.when(total > 0, F.col("process_var") / total).alias("process_share"),
    )
