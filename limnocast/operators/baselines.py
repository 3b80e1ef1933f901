"""Baseline forecasts of the bloom label: day-of-year climatology and persistence.

Both are built per site and origin from the label series.  Origins and
horizons are generated per site from the date parameters (``explode`` of a
``sequence``), so the grids grow with sites x origins x horizons and need no
cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from limnocast.operators.calendar import origin_sequence


def site_origin_horizons(
    sites: DataFrame,
    start: dt.date,
    end: dt.date,
    step_days: int,
    horizon: int,
) -> DataFrame:
    """One row per site, origin and horizon day 0..horizon."""
    return (
        sites.select("site_id", F.explode(origin_sequence(start, end, step_days)).alias("reference_datetime"))
        .select(
            "site_id",
            "reference_datetime",
            F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("horizon"),
        )
        .withColumn("datetime", F.date_add("reference_datetime", F.col("horizon")))
    )


def climatology_baseline(
    labels: DataFrame,
    cutoff: dt.date = dt.date(2025, 1, 1),
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date = dt.date(2026, 1, 1),
    step_days: int = 7,
    horizon: int = 30,
) -> DataFrame:
    """Mean and sample sd of the site's observations on the same month and day before the cutoff.

    The statistics are aggregated once per site and calendar day (at most 366
    rows per site) and joined to the grid on ``(site, month, day)``; 29
    February only matches itself.
    """
    stats = (
        labels.where(F.col("observation").isNotNull() & (F.col("datetime") < F.lit(cutoff)))
        .groupBy("site_id", F.month("datetime").alias("m"), F.dayofmonth("datetime").alias("d"))
        .agg(
            F.avg("observation").alias("mean"),
            F.stddev_samp("observation").alias("sd"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    grid = site_origin_horizons(labels.select("site_id").distinct(), start, end, step_days, horizon).select(
        "site_id",
        "reference_datetime",
        "datetime",
        F.month("datetime").alias("m"),
        F.dayofmonth("datetime").alias("d"),
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return grid.join(stats, ["site_id", "m", "d"], "left").select(
        "site_id",
        "reference_datetime",
        "datetime",
        F.when(n > 0, F.col("mean")).alias("mean"),
        F.when(n > 1, F.col("sd")).alias("sd"),
        n.alias("n"),
    )


def persistence_baseline(
    labels: DataFrame,
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date = dt.date(2026, 1, 1),
    step_days: int = 7,
    horizon: int = 30,
    sd_scale: float = 0.1,
) -> DataFrame:
    """Last observation strictly before each origin, with sd ``sd_scale * sqrt(h)``.

    An as-of join in two steps.  Each observed day goes to the first origin it
    can serve (index ``floor((day - start) / step) + 1``, or 0 before the
    start), and the latest value per site and origin bucket is kept
    (``max_by``, combined map-side).  The buckets are then carried forward
    over the origins with ``last(..., ignorenulls)``: that window holds one
    row per origin of one site, however many observations the site has.
    """
    n_origins = (end - start).days // step_days + 1 if end >= start else 0
    days = F.datediff(F.col("datetime"), F.lit(start))
    bucket = F.when(days < 0, F.lit(0)).otherwise(F.floor(days / F.lit(step_days)).cast("int") + F.lit(1))
    latest = (
        labels.where(F.col("observation").isNotNull())
        .groupBy("site_id", bucket.alias("k"))
        .agg(
            F.max_by("observation", "datetime").alias("v"),
            F.max("datetime").alias("seen"),
        )
        .where(F.col("k") < n_origins)
    )
    grid = labels.select("site_id").distinct().select(
        "site_id", F.explode(F.sequence(F.lit(0), F.lit(n_origins - 1))).alias("k")
    )
    w = Window.partitionBy("site_id").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = grid.join(latest, ["site_id", "k"], "left").select(
        "site_id",
        F.date_add(F.lit(start), F.col("k") * step_days).alias("reference_datetime"),
        F.last("v", ignorenulls=True).over(w).alias("mean"),
        F.last("seen", ignorenulls=True).over(w).alias("last_observed"),
    )
    return carried.select(
        "site_id",
        "reference_datetime",
        F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("h"),
        "mean",
        "last_observed",
    ).select(
        "site_id",
        "reference_datetime",
        F.date_add("reference_datetime", F.col("h")).alias("datetime"),
        "mean",
        "last_observed",
        (F.lit(sd_scale) * F.sqrt(F.col("h").cast("double"))).alias("sd"),
    )


def _labels_sql() -> str:
    from limnocast.operators.observations import LABEL_SERIES_SQL

    return LABEL_SERIES_SQL


_GRID_SQL = """
SELECT s.site_id, CAST(o AS DATE) AS reference_datetime, CAST(h AS INTEGER) AS h,
       CAST(o + CAST(h AS INTEGER) * INTERVAL 1 DAY AS DATE) AS datetime
FROM (SELECT DISTINCT site_id FROM l) s,
     unnest(generate_series(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 7 DAY)) t(o),
     range(0, 31) r(h)
"""

CLIMATOLOGY_BASELINE_SQL = f"""
WITH l AS ({_labels_sql()}),
g AS ({_GRID_SQL}),
st AS (
  SELECT site_id, month(datetime) AS m, day(datetime) AS d, avg(observation) AS mean,
         stddev_samp(observation) AS sd, count(*) AS n
  FROM l WHERE observation IS NOT NULL AND datetime < DATE '2025-01-01' GROUP BY ALL
)
SELECT g.site_id, g.reference_datetime, g.datetime,
  CASE WHEN coalesce(st.n, 0) > 0 THEN st.mean END AS mean,
  CASE WHEN coalesce(st.n, 0) > 1 THEN st.sd END AS sd, coalesce(st.n, 0)::BIGINT AS n
FROM g LEFT JOIN st ON g.site_id = st.site_id AND month(g.datetime) = st.m AND day(g.datetime) = st.d
"""

PERSISTENCE_BASELINE_SQL = f"""
WITH l AS ({_labels_sql()}),
g AS ({_GRID_SQL}),
last AS (
  SELECT g.site_id, g.reference_datetime, max(l.datetime) AS last_observed
  FROM (SELECT DISTINCT site_id, reference_datetime FROM g) g
  LEFT JOIN l ON l.site_id = g.site_id AND l.datetime < g.reference_datetime
                 AND l.observation IS NOT NULL
  GROUP BY ALL
)
SELECT g.site_id, g.reference_datetime, g.datetime, l.observation AS mean, last.last_observed,
       0.1 * sqrt(g.h) AS sd
FROM g JOIN last USING (site_id, reference_datetime)
LEFT JOIN l ON l.site_id = g.site_id AND l.datetime = last.last_observed
"""
