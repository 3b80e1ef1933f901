"""Parameters of the forecasting workflow and the names it depends on."""

from __future__ import annotations

import dataclasses
import datetime as dt

# The label series and the project whose rows count as observations.
LABEL_VARIABLE = "Bloom_binary_mean"
DEFAULT_PROJECT = "fwcast"

# The six observed variables of the lake targets, in output order.
OBSERVED_VARIABLES = (
    "Bloom_binary_mean",
    "Chla_ugL_mean",
    "Temp_C_mean",
    "DO_mgL_mean",
    "Secchi_m_sample",
    "Turb_NTU_mean",
)

# Weather variables the model uses, mapped to their feature column names.
WEATHER_FEATURES = {
    "air_temperature": "air_temperature",
    "northward_wind": "northward_wind",
    "eastward_wind": "eastward_wind",
    "surface_downwelling_shortwave_flux_in_air": "shortwave",
    "surface_downwelling_longwave_flux_in_air": "longwave",
}
KELVIN_OFFSET = 273.15

# Model terms after the intercept, and the names used in long tables.
MODEL_FEATURES = ("cumul_wind", "longwave", "high_rad")
TERM_NAMES = ("intercept", "cumul_wind", "longwave", "high_rad")

# Submission depth and chart label of the two reference sites.
SITE_DEPTHS = {"bvre": 1.5, "fcre": 1.6}
SITE_LABELS = {"bvre": "Beaverdam", "fcre": "Falling Creek"}

# Baseline models and the names of the series on the comparison charts.
CLIMATOLOGY = "climatology"
PERSISTENCE = "persistenceRW"
SERIES_OWN = "My Model"
SERIES_NAMES = {CLIMATOLOGY: "Climatology", PERSISTENCE: "Persistence"}


@dataclasses.dataclass(frozen=True)
class ForecastConfig:
    """Constants of the daily job and the reforecast."""

    horizon: int = 30
    n_members: int = 300
    n_weather_members: int = 31
    issue_days: int = 35
    high_rad_threshold: float = 150.0
    coefficient_digits: int | None = 2
    issue_lag_days: int = 1
    seed: str = "42"
    max_newton_steps: int = 25
    newton_tolerance: float = 1e-7
    model_id: str = "limnocast_logistic"
    project_id: str = DEFAULT_PROJECT
    theme: str = "biological"
    daily_training_start: dt.date = dt.date(2022, 7, 6)
    cutoff: dt.date = dt.date(2025, 1, 1)
    origin_start: dt.date = dt.date(2025, 1, 1)
    origin_end: dt.date = dt.date(2026, 1, 1)
    origin_step_days: int = 7
    evaluation_start: dt.date = dt.date(2025, 1, 1)
    evaluation_end: dt.date = dt.date(2026, 1, 1)
    forecast_date: dt.date = dt.date(2025, 6, 4)

    def replace(self, **changes) -> "ForecastConfig":
        return dataclasses.replace(self, **changes)


DEFAULT_CONFIG = ForecastConfig()
