"""Named jobs: each reads the input tables under ``root`` and returns one result.

Every function takes ``(spark, root)``, where ``root`` is the folder holding
``insitu_targets.parquet``, ``weather_history.parquet``,
``weather_forecast.parquet`` and ``forecast_summaries.parquet``, and returns
a DataFrame with the default parameters of the workflow.  The operators they
call take explicit parameters for other settings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnocast.config import DEFAULT_CONFIG, LABEL_VARIABLE
from limnocast.operators import (
    archive,
    baselines,
    calendar,
    calibration,
    ensemble,
    episodes,
    model,
    observations,
    quality,
    scoring,
    weather,
)
from limnocast.plans import carryover, evaluation, forecast, redelivery, reforecast as refc, selection
from limnocast.sources import tables
from limnocast.sources.tables import read_table

CFG = DEFAULT_CONFIG
# Default backfill range: five weeks around the summer issues of 2025.
REPLAY_FIRST = dt.date(2025, 5, 14)
REPLAY_LAST = dt.date(2025, 6, 18)
# Default snapshot moment of the archive.
ARCHIVE_MOMENT = dt.datetime(2025, 7, 1, 0, 0)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _inputs(spark: SparkSession, root: str) -> forecast.Inputs:
    return forecast.Inputs(
        targets=tables.read_observations(spark, root),
        history=tables.read_weather_history(spark, root),
        forecast=tables.read_weather_forecast(spark, root),
        summaries=tables.read_forecast_summaries(spark, root),
    )


def _labels(spark, root):
    return observations.label_series(_t(spark, root, "insitu_targets"), CFG.project_id)


def _archive(spark, root):
    return archive.merge_forecast_summaries(_t(spark, root, "forecast_summaries"))


def _scored(spark, root):
    observed = scoring.outcomes(_t(spark, root, "insitu_targets"), CFG.project_id)
    return scoring.scored_forecasts(_archive(spark, root), observed, CFG.project_id)


def _crps(spark, root):
    return scoring.crps_scores(_scored(spark, root))


def _origins(spark):
    return calendar.origin_dates(spark, CFG.origin_start, CFG.origin_end, CFG.origin_step_days, CFG.issue_lag_days)


def _cutoff_fit(spark, root):
    return refc.cutoff_fit(_inputs(spark, root), CFG)


def _cutoff_training(spark, root):
    feats = forecast.features_between(_t(spark, root, "weather_history"), None, CFG.cutoff, CFG)
    return model.training_table(_labels(spark, root), feats, None, CFG.cutoff)


# Observations --------------------------------------------------------------


def ingest_targets(spark: SparkSession, root: str) -> DataFrame:
    return observations.clean_targets(_t(spark, root, "insitu_targets"))


def label_series(spark: SparkSession, root: str) -> DataFrame:
    return _labels(spark, root)


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return observations.label_conflicts(_t(spark, root, "insitu_targets"), CFG.project_id)


def observation_panel(spark: SparkSession, root: str) -> DataFrame:
    return observations.observation_panel(_t(spark, root, "insitu_targets"), CFG.project_id)


def holdout_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return observations.holdout_outcomes(_t(spark, root, "insitu_targets"), CFG.cutoff, CFG.project_id)


def bloom_rates(spark: SparkSession, root: str) -> DataFrame:
    return observations.bloom_rates(_labels(spark, root))


def bloom_episodes(spark: SparkSession, root: str) -> DataFrame:
    observed = scoring.outcomes(_t(spark, root, "insitu_targets"), CFG.project_id)
    return episodes.bloom_episodes(_labels(spark, root), observed.where(F.col("variable") == "Chla_ugL_mean"))


def site_lookup(spark: SparkSession, root: str) -> DataFrame:
    return observations.site_lookup(_t(spark, root, "insitu_targets"))


# Weather -------------------------------------------------------------------


def ingest_weather_history(spark: SparkSession, root: str) -> DataFrame:
    return weather.clean_weather_history(_t(spark, root, "weather_history"))


def ingest_weather_forecast(spark: SparkSession, root: str) -> DataFrame:
    return weather.clean_weather_forecast(_t(spark, root, "weather_forecast"))


def daily_weather_features(spark: SparkSession, root: str) -> DataFrame:
    return weather.daily_weather_features(_t(spark, root, "weather_history"), CFG.high_rad_threshold)


def member_weather_features(spark: SparkSession, root: str) -> DataFrame:
    return weather.member_weather_features(_t(spark, root, "weather_forecast"), CFG.high_rad_threshold)


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    return weather.history_gaps(_t(spark, root, "weather_history"))


def issue_completeness(spark: SparkSession, root: str) -> DataFrame:
    return weather.issue_completeness(_t(spark, root, "weather_forecast"), CFG.n_weather_members, CFG.issue_days)


def weather_ensemble_spread(spark: SparkSession, root: str) -> DataFrame:
    return weather.weather_ensemble_spread(_t(spark, root, "weather_forecast"))


def weather_forecast_bias(spark: SparkSession, root: str) -> DataFrame:
    return weather.weather_forecast_bias(_t(spark, root, "weather_forecast"), _t(spark, root, "weather_history"))


def bias_corrected_drivers(spark: SparkSession, root: str) -> DataFrame:
    return weather.bias_corrected_drivers(
        _t(spark, root, "weather_forecast"), _t(spark, root, "weather_history"), CFG.high_rad_threshold
    )


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    return weather.feature_drift(daily_weather_features(spark, root), CFG.cutoff)


def approx_weather_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return weather.approx_weather_quantiles(_t(spark, root, "weather_history"))


# Calendars -----------------------------------------------------------------


def origin_calendar(spark: SparkSession, root: str) -> DataFrame:
    return calendar.origin_calendar(_origins(spark), _t(spark, root, "weather_forecast"))


def horizon_calendar(spark: SparkSession, root: str) -> DataFrame:
    return calendar.horizon_calendar(_origins(spark), _t(spark, root, "weather_forecast"), CFG.horizon)


def issue_for_origin(spark: SparkSession, root: str) -> DataFrame:
    return calendar.issue_for_origin(
        _t(spark, root, "weather_forecast"), CFG.origin_start, CFG.origin_end, CFG.origin_step_days, CFG.issue_lag_days
    )


def weather_member_assignment(spark: SparkSession, root: str) -> DataFrame:
    return calendar.weather_member_assignment(
        spark, _t(spark, root, "weather_forecast"), CFG.horizon, CFG.n_members, CFG.n_weather_members
    )


def forecast_grid_drivers(spark: SparkSession, root: str) -> DataFrame:
    origins = _origins(spark).select("reference_datetime", "issue")
    feats = forecast.issue_features(_t(spark, root, "weather_forecast"), origins, CFG)
    grid = ensemble.forecast_grid(feats, origins, CFG.horizon, CFG.n_members, CFG.n_weather_members)
    return grid.select(
        "reference_datetime", "site_id", "datetime", "member", "weather_member", "cumul_wind", "longwave", "high_rad"
    )


# Model ---------------------------------------------------------------------


def training_table(spark: SparkSession, root: str) -> DataFrame:
    return _cutoff_training(spark, root)


def fit_site_models(spark: SparkSession, root: str) -> DataFrame:
    return model.site_models(_cutoff_fit(spark, root))


def coefficient_table(spark: SparkSession, root: str) -> DataFrame:
    return model.coefficient_table(_cutoff_fit(spark, root), ("site_id",), CFG.coefficient_digits)


def residual_sigma(spark: SparkSession, root: str) -> DataFrame:
    return model.residual_sigma(_cutoff_fit(spark, root))


def fitted_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return model.fitted_probabilities(_cutoff_training(spark, root), _cutoff_fit(spark, root))


def coefficient_draws(spark: SparkSession, root: str) -> DataFrame:
    draws = model.coefficient_draws(_cutoff_fit(spark, root), ("site_id",), CFG.n_members, CFG.seed, CFG.coefficient_digits)
    return draws.drop("sigma")


def _later_training(spark, root):
    feats = forecast.features_between(_t(spark, root, "weather_history"), CFG.cutoff, None, CFG)
    return model.training_table(_labels(spark, root), feats, CFG.cutoff, None)


def predictor_selection(spark: SparkSession, root: str) -> DataFrame:
    return selection.predictor_selection(_cutoff_training(spark, root), _later_training(spark, root), cfg=CFG)


def shared_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    return selection.shared_model_comparison(_cutoff_training(spark, root), _later_training(spark, root), CFG)


# Ensembles and forecasts ---------------------------------------------------


def member_predictions(spark: SparkSession, root: str) -> DataFrame:
    return forecast.member_predictions_for(_inputs(spark, root), CFG.forecast_date, CFG)


def ensemble_probability(spark: SparkSession, root: str) -> DataFrame:
    return ensemble.ensemble_probability(member_predictions(spark, root))


def daily_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.daily_forecast(_inputs(spark, root), CFG.forecast_date, CFG)


def replay_daily_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return forecast.replay_daily_forecasts(_inputs(spark, root), REPLAY_FIRST, REPLAY_LAST, CFG)


def point_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.point_forecast(_inputs(spark, root), CFG.forecast_date, CFG)


def reforecast(spark: SparkSession, root: str) -> DataFrame:
    return refc.reforecast(_inputs(spark, root), CFG)


def rolling_refit_reforecast(spark: SparkSession, root: str) -> DataFrame:
    return refc.rolling_refit_reforecast(_inputs(spark, root), CFG)


def carryover_reforecast(spark: SparkSession, root: str) -> DataFrame:
    return carryover.carryover_reforecast(_inputs(spark, root), CFG)


def weather_redelivery_impact(spark: SparkSession, root: str) -> DataFrame:
    return redelivery.redelivery_impact(_inputs(spark, root), _t(spark, root, "weather_deliveries"), CFG)


def ensemble_moments(spark: SparkSession, root: str) -> DataFrame:
    members, _ = refc.reforecast_members(_inputs(spark, root), CFG)
    return ensemble.ensemble_moments(members)


def member_forecast_calibration(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    members, _ = refc.reforecast_members(inputs, CFG)
    outcomes = observations.holdout_outcomes(inputs.targets, CFG.cutoff, CFG.project_id)
    return scoring.rank_histogram(members, outcomes.withColumnRenamed(LABEL_VARIABLE, "observation"))


def uncertainty_partition(spark: SparkSession, root: str) -> DataFrame:
    members, fit = refc.reforecast_members(_inputs(spark, root), CFG, keep_drivers=True)
    return forecast.uncertainty_partition(members, fit, CFG.seed)


# Baselines and scoring -----------------------------------------------------


def climatology_baseline(spark: SparkSession, root: str) -> DataFrame:
    return baselines.climatology_baseline(
        _labels(spark, root), CFG.cutoff, CFG.origin_start, CFG.origin_end, CFG.origin_step_days, CFG.horizon
    )


def persistence_baseline(spark: SparkSession, root: str) -> DataFrame:
    return baselines.persistence_baseline(
        _labels(spark, root), CFG.origin_start, CFG.origin_end, CFG.origin_step_days, CFG.horizon
    )


def merge_forecast_summaries(spark: SparkSession, root: str) -> DataFrame:
    return _archive(spark, root)


def archive_as_of(spark: SparkSession, root: str) -> DataFrame:
    return archive.archive_as_of(_t(spark, root, "forecast_summaries"), ARCHIVE_MOMENT)


def baseline_window(spark: SparkSession, root: str) -> DataFrame:
    return archive.baseline_window(_archive(spark, root), start=CFG.evaluation_start, end=CFG.evaluation_end)


def submission_timeliness(spark: SparkSession, root: str) -> DataFrame:
    return archive.submission_timeliness(_t(spark, root, "forecast_summaries"))


def validate_submissions(spark: SparkSession, root: str) -> DataFrame:
    return archive.validate_submissions(_t(spark, root, "forecast_summaries"))


def approx_distinct_forecast_days(spark: SparkSession, root: str) -> DataFrame:
    return archive.approx_distinct_forecast_days(_t(spark, root, "forecast_summaries"))


def approx_heavy_models(spark: SparkSession, root: str) -> DataFrame:
    return archive.heavy_models(_t(spark, root, "forecast_summaries"))


def crps_scores(spark: SparkSession, root: str) -> DataFrame:
    return _crps(spark, root)


def score_by_date(spark: SparkSession, root: str) -> DataFrame:
    return scoring.score_by_date(_crps(spark, root), LABEL_VARIABLE, CFG.evaluation_start, CFG.evaluation_end)


def score_by_horizon(spark: SparkSession, root: str) -> DataFrame:
    return scoring.score_by_horizon(_crps(spark, root), LABEL_VARIABLE, CFG.evaluation_start, CFG.evaluation_end)


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return scoring.model_leaderboard(_crps(spark, root))


def paired_skill_vs_climatology(spark: SparkSession, root: str) -> DataFrame:
    return scoring.paired_skill_vs_climatology(_crps(spark, root))


def multi_model_ensemble(spark: SparkSession, root: str) -> DataFrame:
    observed = scoring.outcomes(_t(spark, root, "insitu_targets"), CFG.project_id)
    return scoring.multi_model_ensemble(_archive(spark, root), observed, CFG.project_id)


def bloom_onset_warnings(spark: SparkSession, root: str) -> DataFrame:
    return scoring.bloom_onset_warnings(_archive(spark, root), _labels(spark, root), project_id=CFG.project_id)


def skill_difference_test(spark: SparkSession, root: str) -> DataFrame:
    return scoring.skill_differences(_crps(spark, root))


def recalibrated_bloom_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return calibration.recalibrated_forecasts(_archive(spark, root), _labels(spark, root), CFG.project_id)


def brier_scores(spark: SparkSession, root: str) -> DataFrame:
    return scoring.brier_scores(_scored(spark, root))


def reliability_table(spark: SparkSession, root: str) -> DataFrame:
    return scoring.reliability_table(_scored(spark, root))


def approx_crps_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return scoring.approx_crps_quantiles(_crps(spark, root))


def _evaluation(spark: SparkSession, root: str):
    inputs = _inputs(spark, root)
    members, _ = refc.reforecast_members(inputs, CFG)
    base = archive.baseline_window(
        archive.merge_forecast_summaries(inputs.summaries), start=CFG.evaluation_start, end=CFG.evaluation_end
    )
    holdout = observations.holdout_outcomes(inputs.targets, CFG.cutoff, CFG.project_id)
    return evaluation.evaluate(members, base, holdout)


def evaluate_by_date(spark: SparkSession, root: str) -> DataFrame:
    return _evaluation(spark, root)[0]


def evaluate_by_horizon(spark: SparkSession, root: str) -> DataFrame:
    return _evaluation(spark, root)[1]


# Audits --------------------------------------------------------------------


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    names = ("insitu_targets", "weather_history", "weather_forecast", "forecast_summaries")
    return quality.data_quality_report({n: _t(spark, root, n) for n in names})


def site_inventory(spark: SparkSession, root: str) -> DataFrame:
    return quality.site_inventory(
        _labels(spark, root),
        _t(spark, root, "weather_history"),
        _t(spark, root, "weather_forecast"),
        _t(spark, root, "forecast_summaries"),
        _t(spark, root, "insitu_targets"),
    )

