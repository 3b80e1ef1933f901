"""Small composable operators on long series tables.

Each is a DataFrame-to-DataFrame step built from column expressions; the
pipelines compose them through ``DataFrame.transform``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnocast.config import KELVIN_OFFSET

# Distinct sites up to this many are broadcast to a semi join; beyond, shuffled.
SITE_BROADCAST_LIMIT = 1_000_000


def select_series(df: DataFrame, variable: str | None = None, site: str | None = None) -> DataFrame:
    """Rows of one variable and/or one site, matched exactly."""
    if variable is not None:
        df = df.where(F.col("variable") == variable)
    if site is not None:
        df = df.where(F.col("site_id") == site)
    return df


def time_window(
    df: DataFrame,
    start: dt.date | dt.datetime | None = None,
    end: dt.date | dt.datetime | None = None,
    inclusive_end: bool = False,
    column: str = "datetime",
) -> DataFrame:
    """Rows with ``start <= column`` and ``column < end`` (or ``<= end``); bounds reach the scan."""
    c = F.col(column)
    if start is not None:
        df = df.where(c >= F.lit(start))
    if end is not None:
        df = df.where(c <= F.lit(end) if inclusive_end else c < F.lit(end))
    return df


def temporal_split(df: DataFrame, cutoff: dt.date, column: str = "datetime") -> tuple[DataFrame, DataFrame]:
    """Training rows before the cutoff and holdout rows from it on."""
    return df.where(F.col(column) < F.lit(cutoff)), df.where(F.col(column) >= F.lit(cutoff))


def complete_cases(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows without a NULL in any of ``subset`` (all columns by default)."""
    return df.na.drop("any", subset=list(subset) if subset is not None else None)


def convert_units(df: DataFrame, offsets: Mapping[str, float] | None = None, value: str = "prediction") -> DataFrame:
    """Subtract a per-variable offset (kelvin to Celsius by default) from long rows."""
    offsets = offsets if offsets is not None else {"air_temperature": KELVIN_OFFSET}
    x = F.col(value)
    expr = x
    for variable, offset in offsets.items():
        expr = F.when(F.col("variable") == variable, x - F.lit(offset)).otherwise(expr)
    return df.withColumn(value, expr)


def wind_magnitude(north: Column, east: Column) -> Column:
    """L1 norm of the daily mean wind components."""
    return F.abs(north) + F.abs(east)


def threshold_flag(x: Column, at: float = 150.0) -> Column:
    """1.0 at or above ``at``, 0.0 below, NULL stays NULL."""
    return F.when(x < at, F.lit(0.0)).when(x >= at, F.lit(1.0))


def encode_binary(x: Column) -> Column:
    """0 stays 0.0, any other value becomes 1.0, NULL stays NULL."""
    return F.when(x == 0, F.lit(0.0)).when(x.isNotNull(), F.lit(1.0))


def future_only(df: DataFrame) -> DataFrame:
    """Rows whose valid date is after their origin."""
    return df.where(F.col("datetime") > F.col("reference_datetime"))


def with_horizon(df: DataFrame) -> DataFrame:
    """Lead time in whole days, for date or timestamp columns alike."""
    return df.withColumn("horizon", F.datediff(F.to_date("datetime"), F.to_date("reference_datetime")))


def restrict_to_sites(weather: DataFrame, observations: DataFrame) -> DataFrame:
    """Weather rows of sites that have observations (a semi join).

    The distinct sites are counted first and broadcast when they fit, so the
    weather rows are never shuffled for the filter.
    """
    sites = observations.select("site_id").distinct()
    n = sites.count()
    return weather.join(F.broadcast(sites) if n <= SITE_BROADCAST_LIMIT else sites, "site_id", "left_semi")


def unpivot_parameters(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Wide value columns to ``(parameter, prediction)`` rows; NULL values are kept."""
    return df.unpivot(list(keys), list(columns), "parameter", "prediction")


def append_forecasts(*dfs: DataFrame) -> DataFrame:
    """Union by column name, missing columns filled with NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
