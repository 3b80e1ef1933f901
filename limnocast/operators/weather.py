"""Weather history and ensemble forecasts: cleaning and daily features.

Exact repeated rows must count once, which needs a distinct pass over the raw
rows.  Each operator repartitions on its group key first, so the distinct and
the aggregations that follow it share one shuffle (a hash partitioning on the
group key also clusters every finer key).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnocast.config import KELVIN_OFFSET, WEATHER_FEATURES
from limnocast.functions.columns import nan_to_null
from limnocast.functions.partitions import partitioned_by
from limnocast.operators.series import threshold_flag, wind_magnitude

MODEL_VARIABLES = tuple(WEATHER_FEATURES)
FEATURE_COLUMNS = (
    "air_temperature",
    "northward_wind",
    "eastward_wind",
    "shortwave",
    "longwave",
    "cumul_wind",
    "high_rad",
)


def prepared(df: DataFrame, variables: Sequence[str] | None = MODEL_VARIABLES) -> DataFrame:
    """Rows of the given variables, NaN as NULL, with ``day`` = date of ``datetime``."""
    if variables is not None:
        df = df.where(F.col("variable").isin(list(variables)))
    return df.withColumn("prediction", nan_to_null("prediction")).withColumn(
        "day", F.to_date("datetime")
    )


def distinct_rows(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Drop exact repeats after hash-partitioning on ``partition_keys``."""
    return partitioned_by(df, *partition_keys).dropDuplicates(list(df.columns))


def high_rad_flag(shortwave: Column, threshold: float = 150.0) -> Column:
    """1.0 at or above the threshold, 0.0 below it, NULL stays NULL."""
    return threshold_flag(shortwave, threshold)


def features_from_means(means: dict[str, Column], threshold: float = 150.0) -> list[Column]:
    """The seven feature columns from daily means keyed by weather variable."""
    names = WEATHER_FEATURES
    north = means["northward_wind"]
    east = means["eastward_wind"]
    short = means["surface_downwelling_shortwave_flux_in_air"]
    return [
        (means["air_temperature"] - F.lit(KELVIN_OFFSET)).alias(names["air_temperature"]),
        north.alias(names["northward_wind"]),
        east.alias(names["eastward_wind"]),
        short.alias(names["surface_downwelling_shortwave_flux_in_air"]),
        means["surface_downwelling_longwave_flux_in_air"].alias(
            names["surface_downwelling_longwave_flux_in_air"]
        ),
        wind_magnitude(north, east).alias("cumul_wind"),
        high_rad_flag(short, threshold).alias("high_rad"),
    ]


def _daily_features(rows: DataFrame, keys: Sequence[str], threshold: float) -> DataFrame:
    deduped = distinct_rows(rows, keys)
    wide = deduped.groupBy(*keys).agg(
        *[
            F.avg(F.when(F.col("variable") == v, F.col("prediction"))).alias(f"m__{i}")
            for i, v in enumerate(MODEL_VARIABLES)
        ]
    )
    means = {v: F.col(f"m__{i}") for i, v in enumerate(MODEL_VARIABLES)}
    return wide.select(*keys, *features_from_means(means, threshold))


def daily_weather_features(history: DataFrame, threshold: float = 150.0) -> DataFrame:
    """Daily model features per site from hourly past weather.

    Means pool all hours and members of a day; the pivot is fused into one
    aggregation (``avg(when(variable = v, x))``).
    """
    rows = prepared(history).select("site_id", "datetime", "parameter", "variable", "prediction", "day")
    out = _daily_features(rows, ["site_id", "day"], threshold)
    return out.withColumnRenamed("day", "datetime").select("site_id", "datetime", *FEATURE_COLUMNS)


def member_weather_features(forecast: DataFrame, threshold: float = 150.0, kept: Sequence[str] = ()) -> DataFrame:
    """Daily model features per issue, site, valid day and weather member.

    Columns ``kept`` keep rows that differ in them apart; they come last.
    """
    rows = prepared(forecast).select(
        "reference_datetime", "site_id", "datetime", "parameter", "variable", "prediction", "day", *kept
    )
    keys = ["reference_datetime", "site_id", "day", "parameter", *kept]
    out = _daily_features(rows, keys, threshold)
    return out.select(
        "reference_datetime",
        "site_id",
        F.col("day").alias("datetime"),
        "parameter",
        *FEATURE_COLUMNS,
        *kept,
    )


def clean_weather_history(history: DataFrame) -> DataFrame:
    """Hourly past weather keyed by site, hour and variable.

    ``prediction`` is the mean of the distinct non-NULL values at a key,
    ``parameter`` the smallest member seen and ``rows`` the distinct input rows.
    The three aggregation levels run on one hash partitioning of the key.
    """
    key = ["site_id", "datetime", "variable"]
    rows = prepared(history, None).drop("day")
    level1 = partitioned_by(rows, *key).groupBy(*key, "prediction", "parameter").agg(F.lit(1).alias("one"))
    level2 = level1.groupBy(*key, "prediction").agg(
        F.min("parameter").alias("parameter"), F.count(F.lit(1)).alias("rows")
    )
    return level2.groupBy(*key).agg(
        F.avg("prediction").alias("prediction"),
        F.min("parameter").alias("parameter"),
        F.sum("rows").alias("rows"),
    ).select("site_id", "datetime", "variable", "prediction", "parameter", "rows")


def clean_weather_forecast(forecast: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Ensemble issues keyed by issue, site, valid time, member and variable.

    Columns ``kept`` must not vary within a key; they come last.
    """
    key = ["reference_datetime", "site_id", "datetime", "parameter", "variable", *kept]
    rows = prepared(forecast, None).drop("day")
    return (
        partitioned_by(rows, *key)
        .groupBy(*key, "prediction")
        .agg(F.lit(1).alias("one"))
        .groupBy(*key)
        .agg(F.avg("prediction").alias("prediction"))
        .withColumn(
            "horizon_hours",
            F.expr("timestampdiff(HOUR, cast(reference_datetime AS timestamp_ntz), datetime)").cast("int"),
        )
    )


def history_gaps(history: DataFrame) -> DataFrame:
    """Site-days, between a site's first and last day, lacking some model variable."""
    all_days = (
        history.groupBy("site_id")
        .agg(F.min(F.to_date("datetime")).alias("first"), F.max(F.to_date("datetime")).alias("last"))
        .select("site_id", F.explode(F.sequence("first", "last")).alias("day"))
    )
    present = (
        prepared(history)
        .where(F.col("prediction").isNotNull())
        .select("site_id", "day", "variable", "datetime")
    )
    hours = (
        partitioned_by(present, "site_id", "day")
        .dropDuplicates(["site_id", "day", "variable", "datetime"])
        .groupBy("site_id", "day")
        .agg(*[F.count(F.when(F.col("variable") == v, 1)).alias(f"h__{i}") for i, v in enumerate(MODEL_VARIABLES)])
    )
    counts = [F.coalesce(F.col(f"h__{i}"), F.lit(0)) for i in range(len(MODEL_VARIABLES))]
    missing = sum((F.when(c == 0, 1).otherwise(0) for c in counts), F.lit(0))
    return (
        all_days.join(hours, ["site_id", "day"], "left")
        .select(
            "site_id",
            F.col("day").alias("datetime"),
            F.least(*counts).cast("bigint").alias("hours_min"),
            missing.cast("int").alias("variables_missing"),
        )
        .where(F.col("variables_missing") > 0)
    )


def issue_completeness(forecast: DataFrame, n_members: int = 31, issue_days: int = 35) -> DataFrame:
    """Per site and issue: members, valid days and complete member-days."""
    rows = prepared(forecast, None)
    keys = ["reference_datetime", "site_id"]
    flags = [
        (F.count(F.when((F.col("variable") == v) & F.col("prediction").isNotNull(), 1)) > 0).alias(f"p__{i}")
        for i, v in enumerate(MODEL_VARIABLES)
    ]
    per_member_day = (
        rows.groupBy(*keys, "parameter", "day")
        .agg(*flags)
        .withColumn(
            "present",
            F.when(F.expr(" AND ".join(f"p__{i}" for i in range(len(MODEL_VARIABLES)))), 1).otherwise(0),
        )
    )
    return (
        per_member_day.groupBy(*keys)
        .agg(
            F.count_distinct("parameter").alias("members"),
            F.count_distinct("day").alias("days"),
            F.max("day").alias("last_day"),
            F.sum("present").cast("bigint").alias("member_days"),
        )
        .withColumn("complete", F.col("member_days") == F.lit(n_members * issue_days))
    )


def weather_ensemble_spread(forecast: DataFrame) -> DataFrame:
    """Spread of the weather ensemble per issue, site, valid day and variable."""
    keys = ["reference_datetime", "site_id", "day", "variable"]
    rows = prepared(forecast, None)
    member_values = (
        distinct_rows(rows, keys)
        .groupBy(*keys, "parameter")
        .agg(F.avg("prediction").alias("value"))
    )
    return member_values.groupBy(*keys).agg(
        F.count("value").alias("members"),
        F.avg("value").alias("ens_mean"),
        F.stddev_samp("value").alias("ens_sd"),
    ).where(F.col("members") > 0).select(
        "reference_datetime",
        "site_id",
        F.col("day").alias("datetime"),
        "variable",
        F.datediff("day", "reference_datetime").alias("lead"),
        "members",
        "ens_mean",
        "ens_sd",
    )


def forecast_errors(forecast: DataFrame, history: DataFrame) -> DataFrame:
    """Ensemble-mean daily forecasts ``f`` beside the past weather ``o`` of their valid day, by lead day."""
    fkeys = ["reference_datetime", "site_id", "day", "variable"]
    f = (
        distinct_rows(prepared(forecast, None), fkeys)
        .groupBy(*fkeys)
        .agg(F.avg("prediction").alias("f"))
        .where(F.col("f").isNotNull())
    )
    hkeys = ["site_id", "day", "variable"]
    o = (
        distinct_rows(prepared(history, None), hkeys)
        .groupBy(*hkeys)
        .agg(F.avg("prediction").alias("o"))
        .where(F.col("o").isNotNull())
    )
    return f.join(o, hkeys).withColumn("lead", F.datediff("day", "reference_datetime"))


def weather_forecast_bias(forecast: DataFrame, history: DataFrame) -> DataFrame:
    """Bias and mean absolute error of ensemble-mean daily forecasts by lead day."""
    return forecast_errors(forecast, history).groupBy("site_id", "variable", "lead").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("f") - F.col("o")).alias("bias"),
        F.avg(F.abs(F.col("f") - F.col("o"))).alias("mae"),
    )


def bias_corrected_drivers(forecast: DataFrame, history: DataFrame, threshold: float = 150.0) -> DataFrame:
    """Daily member features less the bias that was known when their issue was made.

    The bias of a site, variable and lead day is the mean error of earlier forecasts with that
    lead whose valid day lies before the issue date, or 0 without any, so later weather never
    changes an issue.  ``corrected`` counts the variables with at least one such error.  Wind
    and radiation features follow from the corrected means.

    Errors and issues of one site, variable and lead are sorted by day together, so that each
    issue takes a running mean; such a group has one row per issue, whatever the ensemble's size.
    """
    keys = ["reference_datetime", "site_id", "datetime"]
    features = member_weather_features(forecast, threshold)
    past = forecast_errors(forecast.where(F.col("variable").isin(list(MODEL_VARIABLES))), history)
    past = past.select("site_id", "variable", "lead", "day", (F.col("f") - F.col("o")).alias("error"))
    days = forecast.where(F.col("variable").isin(list(MODEL_VARIABLES)))
    days = days.select("reference_datetime", "site_id", F.to_date("datetime").alias("datetime")).distinct()
    asked = days.select(*keys, F.explode(F.array(*map(F.lit, MODEL_VARIABLES))).alias("variable"))
    asked = asked.withColumns({"lead": F.datediff("datetime", "reference_datetime"), "day": F.col("reference_datetime")})
    before = Window.partitionBy("site_id", "variable", "lead").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    known = (
        asked.unionByName(past, allowMissingColumns=True)
        .withColumn("bias", F.avg("error").over(before))
        .where(F.col("reference_datetime").isNotNull())
    )
    bias = known.groupBy(*keys).agg(
        *[F.max(F.when(F.col("variable") == v, F.col("bias"))).alias(f"bias_{c}") for v, c in WEATHER_FEATURES.items()],
        F.count("bias").cast("int").alias("corrected"),
    )
    less = {c: F.col(c) - F.coalesce(f"bias_{c}", F.lit(0.0)) for c in WEATHER_FEATURES.values()}
    corrected = features.join(bias, keys).withColumns(less)
    derived = {
        "cumul_wind": wind_magnitude(F.col("northward_wind"), F.col("eastward_wind")),
        "high_rad": high_rad_flag(F.col("shortwave"), threshold),
    }
    return corrected.withColumns(derived).select(*keys, "parameter", *FEATURE_COLUMNS, "corrected")


def feature_drift(features: DataFrame, cutoff: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Feature means in the training and holdout periods per site and month."""
    period = F.when(F.col("datetime") < F.lit(cutoff), F.lit("train")).otherwise(F.lit("holdout"))
    return features.groupBy("site_id", period.alias("period"), F.month("datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("cumul_wind").alias("cumul_wind"),
        F.avg("longwave").alias("longwave"),
        F.avg("high_rad").alias("high_rad"),
    )


def approx_weather_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per site, variable and month.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / accuracy), so no group is ever sorted or gathered in one place.
    """
    rows = prepared(history, None).where(F.col("prediction").isNotNull()).drop("day")
    keys = ["site_id", "variable", "month"]
    rows = rows.withColumn("month", F.month("datetime"))
    q = F.percentile_approx("prediction", [0.05, 0.5, 0.95], accuracy)
    return (
        distinct_rows(rows, keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            *keys,
            "n",
            F.col("q")[0].alias("p05"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p95"),
        )
    )


_NAN = "CASE WHEN isnan(prediction) THEN NULL ELSE prediction END"
_MODEL_VARS_SQL = ", ".join(f"'{v}'" for v in MODEL_VARIABLES)

DAILY_WEATHER_FEATURES_SQL = f"""
WITH r AS (
  SELECT DISTINCT site_id, datetime, parameter, variable, {_NAN} AS x
  FROM weather_history WHERE variable IN ({_MODEL_VARS_SQL})
), m AS (
  SELECT site_id, CAST(datetime AS DATE) AS datetime,
    avg(CASE WHEN variable = 'air_temperature' THEN x END) AS t,
    avg(CASE WHEN variable = 'northward_wind' THEN x END) AS n,
    avg(CASE WHEN variable = 'eastward_wind' THEN x END) AS e,
    avg(CASE WHEN variable = 'surface_downwelling_shortwave_flux_in_air' THEN x END) AS s,
    avg(CASE WHEN variable = 'surface_downwelling_longwave_flux_in_air' THEN x END) AS l
  FROM r GROUP BY site_id, CAST(datetime AS DATE)
)
SELECT site_id, datetime, t - 273.15 AS air_temperature, n AS northward_wind, e AS eastward_wind,
  s AS shortwave, l AS longwave, abs(n) + abs(e) AS cumul_wind,
  CASE WHEN s < 150 THEN 0.0 WHEN s >= 150 THEN 1.0 END AS high_rad
FROM m
"""

MEMBER_WEATHER_FEATURES_SQL = f"""
WITH r AS (
  SELECT DISTINCT reference_datetime, site_id, datetime, parameter, variable, {_NAN} AS x
  FROM weather_forecast WHERE variable IN ({_MODEL_VARS_SQL})
), m AS (
  SELECT reference_datetime, site_id, CAST(datetime AS DATE) AS datetime, parameter,
    avg(CASE WHEN variable = 'air_temperature' THEN x END) AS t,
    avg(CASE WHEN variable = 'northward_wind' THEN x END) AS n,
    avg(CASE WHEN variable = 'eastward_wind' THEN x END) AS e,
    avg(CASE WHEN variable = 'surface_downwelling_shortwave_flux_in_air' THEN x END) AS s,
    avg(CASE WHEN variable = 'surface_downwelling_longwave_flux_in_air' THEN x END) AS l
  FROM r GROUP BY reference_datetime, site_id, CAST(datetime AS DATE), parameter
)
SELECT reference_datetime, site_id, datetime, parameter, t - 273.15 AS air_temperature,
  n AS northward_wind, e AS eastward_wind, s AS shortwave, l AS longwave,
  abs(n) + abs(e) AS cumul_wind,
  CASE WHEN s < 150 THEN 0.0 WHEN s >= 150 THEN 1.0 END AS high_rad
FROM m
"""

INGEST_WEATHER_HISTORY_SQL = f"""
WITH r AS (
  SELECT DISTINCT site_id, datetime, parameter, variable, {_NAN} AS x FROM weather_history
), v AS (
  SELECT site_id, datetime, variable, x, min(parameter) AS parameter, count(*) AS rows
  FROM r GROUP BY site_id, datetime, variable, x
)
SELECT site_id, datetime, variable, avg(x) AS prediction, min(parameter) AS parameter,
       sum(rows)::BIGINT AS rows
FROM v GROUP BY site_id, datetime, variable
"""

INGEST_WEATHER_FORECAST_SQL = f"""
WITH r AS (
  SELECT DISTINCT reference_datetime, site_id, datetime, parameter, variable, {_NAN} AS x
  FROM weather_forecast
)
SELECT reference_datetime, site_id, datetime, parameter, variable, avg(x) AS prediction,
  CAST(date_diff('hour', CAST(reference_datetime AS TIMESTAMP), datetime) AS INTEGER) AS horizon_hours
FROM r GROUP BY reference_datetime, site_id, datetime, parameter, variable
"""

HISTORY_GAPS_SQL = f"""
WITH span AS (
  SELECT site_id, min(CAST(datetime AS DATE)) AS a, max(CAST(datetime AS DATE)) AS b
  FROM weather_history GROUP BY site_id
), days AS (
  SELECT site_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span
), h AS (
  SELECT site_id, CAST(datetime AS DATE) AS day, variable, count(DISTINCT datetime) AS hours
  FROM weather_history
  WHERE variable IN ({_MODEL_VARS_SQL}) AND prediction IS NOT NULL AND NOT isnan(prediction)
  GROUP BY ALL
), w AS (
  SELECT d.site_id, d.day,
    coalesce(max(CASE WHEN variable = 'air_temperature' THEN hours END), 0) AS h1,
    coalesce(max(CASE WHEN variable = 'northward_wind' THEN hours END), 0) AS h2,
    coalesce(max(CASE WHEN variable = 'eastward_wind' THEN hours END), 0) AS h3,
    coalesce(max(CASE WHEN variable = 'surface_downwelling_shortwave_flux_in_air' THEN hours END), 0) AS h4,
    coalesce(max(CASE WHEN variable = 'surface_downwelling_longwave_flux_in_air' THEN hours END), 0) AS h5
  FROM days d LEFT JOIN h ON d.site_id = h.site_id AND d.day = h.day GROUP BY d.site_id, d.day
)
SELECT site_id, day AS datetime, least(h1, h2, h3, h4, h5)::BIGINT AS hours_min,
  CAST((h1 = 0)::INT + (h2 = 0)::INT + (h3 = 0)::INT + (h4 = 0)::INT + (h5 = 0)::INT AS INTEGER)
    AS variables_missing
FROM w WHERE h1 = 0 OR h2 = 0 OR h3 = 0 OR h4 = 0 OR h5 = 0
"""

ISSUE_COMPLETENESS_SQL = f"""
WITH md AS (
  SELECT reference_datetime, site_id, parameter, CAST(datetime AS DATE) AS day,
    count(DISTINCT CASE WHEN variable IN ({_MODEL_VARS_SQL}) AND prediction IS NOT NULL
                         AND NOT isnan(prediction) THEN variable END) = 5 AS present
  FROM weather_forecast GROUP BY ALL
)
SELECT reference_datetime, site_id, count(DISTINCT parameter) AS members,
  count(DISTINCT day) AS days, max(day) AS last_day,
  sum(CASE WHEN present THEN 1 ELSE 0 END)::BIGINT AS member_days,
  sum(CASE WHEN present THEN 1 ELSE 0 END) = 31 * 35 AS complete
FROM md GROUP BY reference_datetime, site_id
"""

WEATHER_ENSEMBLE_SPREAD_SQL = f"""
WITH r AS (
  SELECT DISTINCT reference_datetime, site_id, datetime, parameter, variable, {_NAN} AS x
  FROM weather_forecast
), m AS (
  SELECT reference_datetime, site_id, CAST(datetime AS DATE) AS day, variable, parameter,
         avg(x) AS v
  FROM r GROUP BY ALL
)
SELECT reference_datetime, site_id, day AS datetime, variable,
  CAST(day - reference_datetime AS INTEGER) AS lead, count(v) AS members,
  avg(v) AS ens_mean, stddev_samp(v) AS ens_sd
FROM m GROUP BY reference_datetime, site_id, day, variable HAVING count(v) > 0
"""

WEATHER_FORECAST_BIAS_SQL = f"""
WITH fr AS (
  SELECT DISTINCT reference_datetime, site_id, datetime, parameter, variable, {_NAN} AS x
  FROM weather_forecast
), f AS (
  SELECT reference_datetime, site_id, CAST(datetime AS DATE) AS day, variable, avg(x) AS f
  FROM fr GROUP BY ALL HAVING avg(x) IS NOT NULL
), hr AS (
  SELECT DISTINCT site_id, datetime, parameter, variable, {_NAN} AS x FROM weather_history
), o AS (
  SELECT site_id, CAST(datetime AS DATE) AS day, variable, avg(x) AS o
  FROM hr GROUP BY ALL HAVING avg(x) IS NOT NULL
)
SELECT f.site_id, f.variable, CAST(f.day - f.reference_datetime AS INTEGER) AS lead,
  count(*) AS n, avg(f - o) AS bias, avg(abs(f - o)) AS mae
FROM f JOIN o ON f.site_id = o.site_id AND f.day = o.day AND f.variable = o.variable
GROUP BY ALL
"""

FEATURE_DRIFT_SQL = f"""
WITH d AS ({DAILY_WEATHER_FEATURES_SQL})
SELECT site_id, CASE WHEN datetime < DATE '2025-01-01' THEN 'train' ELSE 'holdout' END AS period,
  CAST(month(datetime) AS INTEGER) AS month, count(*) AS days, avg(cumul_wind) AS cumul_wind,
  avg(longwave) AS longwave, avg(high_rad) AS high_rad
FROM d GROUP BY ALL
"""

_CORRECTED = {
    "air_temperature": "air_temperature",
    "northward_wind": "northward_wind",
    "eastward_wind": "eastward_wind",
    "shortwave": "surface_downwelling_shortwave_flux_in_air",
    "longwave": "surface_downwelling_longwave_flux_in_air",
}

BIAS_CORRECTED_DRIVERS_SQL = f"""
WITH fr AS (
  SELECT DISTINCT reference_datetime, site_id, datetime, parameter, variable, {_NAN} AS x FROM weather_forecast
), f AS (
  SELECT reference_datetime, site_id, CAST(datetime AS DATE) AS day, variable, avg(x) AS f FROM fr GROUP BY ALL
), hr AS (
  SELECT DISTINCT site_id, datetime, parameter, variable, {_NAN} AS x FROM weather_history
), o AS (
  SELECT site_id, CAST(datetime AS DATE) AS day, variable, avg(x) AS o FROM hr GROUP BY ALL
), e AS (
  SELECT f.site_id, f.variable, f.day, f.day - f.reference_datetime AS lead, f.f - o.o AS error
  FROM f JOIN o ON f.site_id = o.site_id AND f.day = o.day AND f.variable = o.variable WHERE f.f - o.o IS NOT NULL
), b AS (
  SELECT i.reference_datetime, i.site_id, i.day, e.variable, avg(e.error) AS bias
  FROM (SELECT DISTINCT reference_datetime, site_id, day FROM f) i
  JOIN e ON e.site_id = i.site_id AND e.lead = i.day - i.reference_datetime AND e.day < i.reference_datetime
  GROUP BY ALL
), w AS (
  SELECT reference_datetime, site_id, day, count(*) FILTER (variable IN ({_MODEL_VARS_SQL})) AS corrected,
    {", ".join(f"max(bias) FILTER (variable = '{v}') AS b_{c}" for c, v in _CORRECTED.items())}
  FROM b GROUP BY ALL
), c AS (
  SELECT m.reference_datetime, m.site_id, m.datetime, m.parameter,
    {", ".join(f"m.{c} - coalesce(w.b_{c}, 0) AS {c}" for c in _CORRECTED)}, coalesce(w.corrected, 0)::INTEGER AS corrected
  FROM ({MEMBER_WEATHER_FEATURES_SQL}) m LEFT JOIN w
    ON m.reference_datetime = w.reference_datetime AND m.site_id = w.site_id AND m.datetime = w.day
)
SELECT reference_datetime, site_id, datetime, parameter, {", ".join(_CORRECTED)},
  abs(northward_wind) + abs(eastward_wind) AS cumul_wind,
  CASE WHEN shortwave < 150 THEN 0.0 WHEN shortwave >= 150 THEN 1.0 END AS high_rad, corrected
FROM c
"""

LATEST_WEATHER_DELIVERIES_SQL = f"""
WITH d AS (
  SELECT DISTINCT * REPLACE ({_NAN} AS prediction) FROM weather_deliveries
  QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY reference_datetime, site_id)
)
SELECT reference_datetime, site_id, datetime, parameter, variable, avg(prediction) AS prediction,
  date_diff('hour', CAST(reference_datetime AS TIMESTAMP), datetime)::INTEGER AS horizon_hours, delivered_at
FROM d GROUP BY ALL
"""
