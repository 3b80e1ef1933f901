"""Every query that has a reference SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from conftest import data_dir
from limnocast import jobs, streaming_jobs
from limnocast.operators import (
    archive,
    baselines,
    calendar,
    episodes,
    model,
    observations,
    quality,
    scoring,
    weather,
)

CASES = {
    "label_series": (jobs.label_series, observations.LABEL_SERIES_SQL),
    "label_conflicts": (jobs.label_conflicts, observations.LABEL_CONFLICTS_SQL),
    "ingest_targets": (jobs.ingest_targets, observations.INGEST_TARGETS_SQL),
    "observation_panel": (jobs.observation_panel, observations.OBSERVATION_PANEL_SQL),
    "holdout_outcomes": (jobs.holdout_outcomes, observations.HOLDOUT_OUTCOMES_SQL),
    "bloom_rates": (jobs.bloom_rates, observations.BLOOM_RATES_SQL),
    "site_lookup": (jobs.site_lookup, observations.SITE_LOOKUP_SQL),
    "daily_weather_features": (jobs.daily_weather_features, weather.DAILY_WEATHER_FEATURES_SQL),
    "member_weather_features": (jobs.member_weather_features, weather.MEMBER_WEATHER_FEATURES_SQL),
    "ingest_weather_history": (jobs.ingest_weather_history, weather.INGEST_WEATHER_HISTORY_SQL),
    "ingest_weather_forecast": (jobs.ingest_weather_forecast, weather.INGEST_WEATHER_FORECAST_SQL),
    "history_gaps": (jobs.history_gaps, weather.HISTORY_GAPS_SQL),
    "issue_completeness": (jobs.issue_completeness, weather.ISSUE_COMPLETENESS_SQL),
    "weather_ensemble_spread": (jobs.weather_ensemble_spread, weather.WEATHER_ENSEMBLE_SPREAD_SQL),
    "weather_forecast_bias": (jobs.weather_forecast_bias, weather.WEATHER_FORECAST_BIAS_SQL),
    "bias_corrected_drivers": (jobs.bias_corrected_drivers, weather.BIAS_CORRECTED_DRIVERS_SQL),
    "multi_model_ensemble": (jobs.multi_model_ensemble, scoring.MULTI_MODEL_ENSEMBLE_SQL),
    "bloom_onset_warnings": (jobs.bloom_onset_warnings, scoring.BLOOM_ONSET_WARNINGS_SQL),
    "bloom_episodes": (jobs.bloom_episodes, episodes.BLOOM_EPISODES_SQL),
    "skill_difference_test": (jobs.skill_difference_test, scoring.SKILL_DIFFERENCES_SQL),
    "stream_weather_issue_ingest": (streaming_jobs.stream_weather_issue_ingest, weather.LATEST_WEATHER_DELIVERIES_SQL),
    "feature_drift": (jobs.feature_drift, weather.FEATURE_DRIFT_SQL),
    "origin_calendar": (jobs.origin_calendar, calendar.ORIGIN_CALENDAR_SQL),
    "horizon_calendar": (jobs.horizon_calendar, calendar.HORIZON_CALENDAR_SQL),
    "issue_for_origin": (jobs.issue_for_origin, calendar.ISSUE_FOR_ORIGIN_SQL),
    "weather_member_assignment": (jobs.weather_member_assignment, calendar.WEATHER_MEMBER_ASSIGNMENT_SQL),
    "training_table": (jobs.training_table, model.TRAINING_TABLE_SQL),
    "merge_forecast_summaries": (jobs.merge_forecast_summaries, archive.MERGE_FORECAST_SUMMARIES_SQL),
    "archive_as_of": (jobs.archive_as_of, archive.ARCHIVE_AS_OF_SQL),
    "baseline_window": (jobs.baseline_window, archive.BASELINE_WINDOW_SQL),
    "submission_timeliness": (jobs.submission_timeliness, archive.SUBMISSION_TIMELINESS_SQL),
    "validate_submissions": (jobs.validate_submissions, archive.VALIDATE_SUBMISSIONS_SQL),
    "crps_scores": (jobs.crps_scores, scoring.CRPS_SCORES_SQL),
    "score_by_date": (jobs.score_by_date, scoring.SCORE_BY_DATE_SQL),
    "score_by_horizon": (jobs.score_by_horizon, scoring.SCORE_BY_HORIZON_SQL),
    "model_leaderboard": (jobs.model_leaderboard, scoring.MODEL_LEADERBOARD_SQL),
    "paired_skill_vs_climatology": (jobs.paired_skill_vs_climatology, scoring.PAIRED_SKILL_VS_CLIMATOLOGY_SQL),
    "brier_scores": (jobs.brier_scores, scoring.BRIER_SCORES_SQL),
    "reliability_table": (jobs.reliability_table, scoring.RELIABILITY_TABLE_SQL),
    "climatology_baseline": (jobs.climatology_baseline, baselines.CLIMATOLOGY_BASELINE_SQL),
    "persistence_baseline": (jobs.persistence_baseline, baselines.PERSISTENCE_BASELINE_SQL),
    "data_quality_report": (jobs.data_quality_report, quality.DATA_QUALITY_REPORT_SQL),
    "site_inventory": (jobs.site_inventory, quality.SITE_INVENTORY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    assert_same_rows(job(spark, root), sql, root)
