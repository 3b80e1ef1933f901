"""Forecast calendars: origins, valid dates, issues and weather-member rotation.

Calendars are generated from their parameters with ``sequence`` and
``explode``; their size depends on the date range, not on the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def weather_member(horizon: Column, member: Column, n_members: int = 300, n_weather: int = 31) -> Column:
    """Weather member driving forecast member ``member`` on horizon day ``horizon``.

    A counter that starts at 1, steps before each use and wraps after
    ``n_weather - 1`` gives ``(1 + n_members * horizon + member) mod n_weather``.
    """
    return F.pmod(F.lit(1) + F.lit(n_members) * horizon + member, F.lit(n_weather)).cast("int")


def origin_dates(
    spark: SparkSession,
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date = dt.date(2026, 1, 1),
    step_days: int = 7,
    issue_lag_days: int = 1,
) -> DataFrame:
    """Origins ``start + step*k`` on or before ``end``, with their index and issue date."""
    n = (end - start).days // step_days + 1 if end >= start else 0
    return (
        spark.range(n)
        .select(
            F.date_add(F.lit(start), (F.col("id") * step_days).cast("int")).alias("reference_datetime"),
            F.col("id").cast("int").alias("origin_index"),
        )
        .withColumn("issue", F.date_sub("reference_datetime", issue_lag_days))
    )


def issue_sites(forecast: DataFrame) -> DataFrame:
    """Distinct (issue, site) pairs present in the weather forecasts."""
    return forecast.select(F.col("reference_datetime").alias("issue"), "site_id").distinct()


def origin_calendar(origins: DataFrame, forecast: DataFrame) -> DataFrame:
    """Origins with the number of sites that have the previous day's issue."""
    counts = issue_sites(forecast).groupBy("issue").agg(F.count(F.lit(1)).alias("issue_sites"))
    return origins.join(counts, "issue", "left").select(
        "reference_datetime",
        "origin_index",
        "issue",
        F.coalesce("issue_sites", F.lit(0)).cast("bigint").alias("issue_sites"),
    )


def horizon_dates(origins: DataFrame, horizon: int = 30) -> DataFrame:
    """One row per origin and horizon day 0..horizon, both ends included."""
    return origins.select(
        "reference_datetime",
        *[c for c in origins.columns if c != "reference_datetime"],
        F.posexplode(
            F.sequence(F.col("reference_datetime"), F.date_add("reference_datetime", horizon))
        ).alias("horizon", "datetime"),
    )


def horizon_calendar(origins: DataFrame, forecast: DataFrame, horizon: int = 30) -> DataFrame:
    """Valid dates of each origin with the sites the previous day's issue covers."""
    covered = (
        forecast.select(
            F.col("reference_datetime").alias("issue"),
            "site_id",
            F.to_date("datetime").alias("datetime"),
        )
        .distinct()
        .groupBy("issue", "datetime")
        .agg(F.count(F.lit(1)).alias("covered_sites"))
    )
    grid = horizon_dates(origins.select("reference_datetime", "issue"), horizon)
    return grid.join(covered, ["issue", "datetime"], "left").select(
        "reference_datetime",
        F.col("horizon").cast("int").alias("horizon"),
        "datetime",
        F.coalesce("covered_sites", F.lit(0)).cast("bigint").alias("covered_sites"),
    )


def origin_sequence(
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date = dt.date(2026, 1, 1),
    step_days: int = 7,
) -> Column:
    """Array of origin dates ``start + step*k`` on or before ``end``."""
    return F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {int(step_days)} DAYS"))


def issue_for_origin(
    forecast: DataFrame,
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date = dt.date(2026, 1, 1),
    step_days: int = 7,
    issue_lag_days: int = 1,
) -> DataFrame:
    """Each origin and site paired with the previous day's issue and its availability.

    Origins are generated per site from the date parameters, so the grid grows
    with origins x sites and never with the weather rows.
    """
    sites = forecast.select("site_id").distinct()
    available = issue_sites(forecast).withColumn("available", F.lit(True))
    return (
        sites.select("site_id", F.explode(origin_sequence(start, end, step_days)).alias("reference_datetime"))
        .withColumn("issue", F.date_sub("reference_datetime", issue_lag_days))
        .join(available, ["issue", "site_id"], "left")
        .select(
            "reference_datetime",
            "site_id",
            "issue",
            F.coalesce("available", F.lit(False)).alias("available"),
        )
    )


def weather_member_assignment(
    spark: SparkSession,
    forecast: DataFrame,
    horizon: int = 30,
    n_members: int = 300,
    n_weather: int = 31,
) -> DataFrame:
    """Weather member of every (horizon, member) and whether the data holds it."""
    seen = forecast.select(F.col("parameter").alias("weather_member")).distinct().withColumn("seen", F.lit(True))
    grid = (
        spark.range(horizon + 1)
        .select(F.col("id").cast("int").alias("horizon"))
        .select("horizon", F.explode(F.sequence(F.lit(1), F.lit(n_members))).alias("member"))
        .withColumn("weather_member", weather_member(F.col("horizon"), F.col("member"), n_members, n_weather))
    )
    return grid.join(seen, "weather_member", "left").select(
        "horizon", "member", "weather_member", F.coalesce("seen", F.lit(False)).alias("member_seen")
    )


_ORIGINS_SQL = """
SELECT CAST(d AS DATE) AS reference_datetime, CAST(row_number() OVER (ORDER BY d) - 1 AS INTEGER)
  AS origin_index, CAST(d - INTERVAL 1 DAY AS DATE) AS issue
FROM unnest(generate_series(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 7 DAY)) t(d)
"""

ORIGIN_CALENDAR_SQL = f"""
WITH o AS ({_ORIGINS_SQL}),
s AS (SELECT reference_datetime AS issue, count(DISTINCT site_id) AS n FROM weather_forecast GROUP BY 1)
SELECT o.reference_datetime, o.origin_index, o.issue, coalesce(s.n, 0)::BIGINT AS issue_sites
FROM o LEFT JOIN s ON o.issue = s.issue
"""

HORIZON_CALENDAR_SQL = f"""
WITH o AS ({_ORIGINS_SQL}),
g AS (SELECT reference_datetime, issue, CAST(h AS INTEGER) AS horizon,
             CAST(reference_datetime + CAST(h AS INTEGER) AS DATE) AS datetime
      FROM o, range(0, 31) r(h)),
c AS (SELECT reference_datetime AS issue, CAST(datetime AS DATE) AS datetime,
             count(DISTINCT site_id) AS n FROM weather_forecast GROUP BY 1, 2)
SELECT g.reference_datetime, g.horizon, g.datetime, coalesce(c.n, 0)::BIGINT AS covered_sites
FROM g LEFT JOIN c ON g.issue = c.issue AND g.datetime = c.datetime
"""

ISSUE_FOR_ORIGIN_SQL = f"""
WITH o AS ({_ORIGINS_SQL}),
s AS (SELECT DISTINCT site_id FROM weather_forecast),
a AS (SELECT DISTINCT reference_datetime AS issue, site_id FROM weather_forecast)
SELECT o.reference_datetime, s.site_id, o.issue, a.issue IS NOT NULL AS available
FROM o CROSS JOIN s LEFT JOIN a ON a.issue = o.issue AND a.site_id = s.site_id
"""

WEATHER_MEMBER_ASSIGNMENT_SQL = """
WITH g AS (
  SELECT CAST(h AS INTEGER) AS horizon, CAST(m AS INTEGER) AS member,
         CAST((1 + 300 * h + m) % 31 AS INTEGER) AS weather_member
  FROM range(0, 31) a(h), range(1, 301) b(m)
), s AS (SELECT DISTINCT parameter FROM weather_forecast)
SELECT horizon, member, weather_member, s.parameter IS NOT NULL AS member_seen
FROM g LEFT JOIN s ON s.parameter = g.weather_member
"""
