"""Lake observations: cleaning, the bloom label, panels and outcomes.

Observations are long (one row per site, time, variable).  All operators here
aggregate per site and day with min/max/count, which combine map-side before
the shuffle; none needs a distinct pass over the raw rows except where a row
count is part of the result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnocast.config import (
    DEFAULT_PROJECT,
    LABEL_VARIABLE,
    OBSERVED_VARIABLES,
    SITE_DEPTHS,
    SITE_LABELS,
)
from limnocast.functions.columns import lookup, nan_to_null, single_value
from limnocast.functions.partitions import partitioned_by
from limnocast.operators.series import encode_binary


def with_day(df: DataFrame) -> DataFrame:
    """Observation rows with ``day`` (date part of ``datetime``) and NaN as NULL."""
    return df.withColumn("day", F.to_date("datetime")).withColumn(
        "observation", nan_to_null("observation")
    )


def clean_targets(targets: DataFrame) -> DataFrame:
    """One row per project, site, day, variable and depth, conflicts flagged.

    ``variable`` is kept byte for byte.  ``rows`` counts distinct input rows,
    so the rows are de-duplicated first; the repartition on the group key lets
    the de-duplication and the aggregation share a single shuffle.
    """
    keys = ["project_id", "site_id", "day", "variable", "depth_m"]
    rows = with_day(targets)
    return (
        partitioned_by(rows, *keys)
        .dropDuplicates([*targets.columns, "day"])
        .groupBy(*keys)
        .agg(
            F.min("duration").alias("duration"),
            F.min("observation").alias("lo"),
            F.max("observation").alias("hi"),
            F.count(F.lit(1)).alias("rows"),
        )
        .select(
            "project_id",
            "site_id",
            F.col("day").alias("datetime"),
            "duration",
            "depth_m",
            "variable",
            single_value(F.col("lo"), F.col("hi")).alias("observation"),
            F.coalesce(F.col("lo") != F.col("hi"), F.lit(False)).alias("conflict"),
            "rows",
        )
    )


def _variable_rows(targets: DataFrame, variables: Sequence[str], project_id: str) -> DataFrame:
    return with_day(
        targets.where((F.col("project_id") == project_id) & F.col("variable").isin(list(variables)))
    )


def daily_values(
    targets: DataFrame,
    variables: Sequence[str] = (LABEL_VARIABLE,),
    project_id: str = DEFAULT_PROJECT,
) -> DataFrame:
    """Per site, day and variable: the single distinct non-NULL value or NULL.

    Depth and the other columns never split a site-day.  Columns: ``site_id,
    datetime, variable, value, conflict`` where ``conflict`` means two or more
    distinct non-NULL values.
    """
    return (
        _variable_rows(targets, variables, project_id)
        .groupBy("site_id", "day", "variable")
        .agg(F.min("observation").alias("lo"), F.max("observation").alias("hi"))
        .select(
            "site_id",
            F.col("day").alias("datetime"),
            "variable",
            single_value(F.col("lo"), F.col("hi")).alias("value"),
            F.coalesce(F.col("lo") != F.col("hi"), F.lit(False)).alias("conflict"),
        )
    )


def label_series(targets: DataFrame, project_id: str = DEFAULT_PROJECT) -> DataFrame:
    """The daily bloom label per site, coded 0 or 1; conflicting site-days are left out."""
    return (
        daily_values(targets, (LABEL_VARIABLE,), project_id)
        .where(F.col("conflict").isNull() | ~F.col("conflict"))
        .select(
            "site_id",
            "datetime",
            F.col("value").alias("observation"),
            encode_binary(F.col("value")).alias("label"),
        )
    )


def label_conflicts(targets: DataFrame, project_id: str = DEFAULT_PROJECT) -> DataFrame:
    """Site-days whose bloom label rows disagree, with the distinct-row count."""
    rows = _variable_rows(targets, (LABEL_VARIABLE,), project_id)
    keys = ["site_id", "day"]
    return (
        partitioned_by(rows, *keys)
        .dropDuplicates([*targets.columns, "day"])
        .groupBy(*keys)
        .agg(
            F.count_distinct("observation").alias("n_values"),
            F.min("observation").alias("min_value"),
            F.max("observation").alias("max_value"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("n_values") >= 2)
        .select("site_id", F.col("day").alias("datetime"), "n_values", "min_value", "max_value", "rows")
    )


def observation_panel(targets: DataFrame, project_id: str = DEFAULT_PROJECT) -> DataFrame:
    """One row per site and day, one column per observed variable.

    The pivot is fused into the aggregation (``min``/``max`` under ``when``),
    which is one shuffle instead of the two of ``groupBy().pivot()``.
    """
    rows = _variable_rows(targets, OBSERVED_VARIABLES, project_id)
    aggs = []
    for v in OBSERVED_VARIABLES:
        x = F.when(F.col("variable") == v, F.col("observation"))
        aggs += [F.min(x).alias(f"{v}__lo"), F.max(x).alias(f"{v}__hi")]
    wide = rows.groupBy("site_id", "day").agg(*aggs)
    conflicts = sum(
        (F.when(F.col(f"{v}__lo") != F.col(f"{v}__hi"), 1).otherwise(0) for v in OBSERVED_VARIABLES),
        F.lit(0),
    )
    return wide.select(
        "site_id",
        F.col("day").alias("datetime"),
        *[single_value(F.col(f"{v}__lo"), F.col(f"{v}__hi")).alias(v) for v in OBSERVED_VARIABLES],
        conflicts.cast("int").alias("conflicts"),
    )


def holdout_outcomes(
    targets: DataFrame,
    cutoff: dt.date = dt.date(2025, 1, 1),
    project_id: str = DEFAULT_PROJECT,
) -> DataFrame:
    """Observed bloom outcomes from the cutoff on, one row per site and day."""
    rows = _variable_rows(targets, (LABEL_VARIABLE,), project_id).where(F.col("day") >= F.lit(cutoff))
    out = rows.groupBy("site_id", "day").agg(
        F.min("depth_m").alias("d_lo"),
        F.max("depth_m").alias("d_hi"),
        F.min("observation").alias("lo"),
        F.max("observation").alias("hi"),
    )
    return out.select(
        "site_id",
        F.col("day").alias("datetime"),
        single_value(F.col("d_lo"), F.col("d_hi")).alias("depth_m"),
        single_value(F.col("lo"), F.col("hi")).alias(LABEL_VARIABLE),
        F.coalesce(F.col("lo") != F.col("hi"), F.lit(False)).alias("conflict"),
    )


def bloom_rates(labels: DataFrame) -> DataFrame:
    """Observed bloom frequency per site, year and month from the label series."""
    return (
        labels.groupBy(
            "site_id",
            F.year("datetime").alias("year"),
            F.month("datetime").alias("month"),
        )
        .agg(
            F.count("label").alias("days"),
            F.count(F.when(F.col("label") == 1, 1)).alias("blooms"),
        )
        .withColumn(
            "rate",
            F.when(F.col("days") > 0, F.col("blooms") / F.col("days")),
        )
    )


def site_lookup(targets: DataFrame) -> DataFrame:
    """Submission depth and chart label per site; unknown sites get NULL."""
    return (
        targets.select("site_id")
        .distinct()
        .select(
            "site_id",
            lookup("site_id", SITE_DEPTHS, "double").alias("depth_m"),
            lookup("site_id", SITE_LABELS, "string").alias("site_label"),
        )
    )


LABEL_SERIES_SQL = """
WITH r AS (
  SELECT site_id, CAST(datetime AS DATE) AS day,
         CASE WHEN isnan(observation) THEN NULL ELSE observation END AS obs
  FROM insitu_targets
  WHERE project_id = 'fwcast' AND variable = 'Bloom_binary_mean'
), g AS (
  SELECT site_id, day, min(obs) AS lo, max(obs) AS hi FROM r GROUP BY site_id, day
)
SELECT site_id, day AS datetime, lo AS observation,
       CASE WHEN lo = 0 THEN 0.0 WHEN lo IS NOT NULL THEN 1.0 END AS label
FROM g WHERE lo IS NULL OR lo = hi
"""

LABEL_CONFLICTS_SQL = """
WITH r AS (
  SELECT DISTINCT project_id, site_id, datetime, duration, depth_m, variable,
         CASE WHEN isnan(observation) THEN NULL ELSE observation END AS obs
  FROM insitu_targets
  WHERE project_id = 'fwcast' AND variable = 'Bloom_binary_mean'
)
SELECT site_id, CAST(datetime AS DATE) AS datetime, count(DISTINCT obs) AS n_values,
       min(obs) AS min_value, max(obs) AS max_value, count(*) AS rows
FROM r GROUP BY site_id, CAST(datetime AS DATE) HAVING count(DISTINCT obs) >= 2
"""

INGEST_TARGETS_SQL = """
WITH r AS (
  SELECT DISTINCT project_id, site_id, datetime, duration, depth_m, variable,
         CASE WHEN isnan(observation) THEN NULL ELSE observation END AS obs
  FROM insitu_targets
)
SELECT project_id, site_id, CAST(datetime AS DATE) AS datetime, min(duration) AS duration,
       depth_m, variable,
       CASE WHEN min(obs) = max(obs) THEN min(obs) END AS observation,
       coalesce(min(obs) <> max(obs), false) AS conflict, count(*) AS rows
FROM r GROUP BY project_id, site_id, CAST(datetime AS DATE), variable, depth_m
"""

OBSERVATION_PANEL_SQL = """
WITH r AS (
  SELECT site_id, CAST(datetime AS DATE) AS day, variable,
         CASE WHEN isnan(observation) THEN NULL ELSE observation END AS obs
  FROM insitu_targets
  WHERE project_id = 'fwcast' AND variable IN ('Bloom_binary_mean', 'Chla_ugL_mean',
        'Temp_C_mean', 'DO_mgL_mean', 'Secchi_m_sample', 'Turb_NTU_mean')
), v AS (
  SELECT site_id, day, variable, min(obs) AS lo, max(obs) AS hi FROM r GROUP BY ALL
)
SELECT site_id, day AS datetime,
  max(CASE WHEN variable = 'Bloom_binary_mean' AND lo = hi THEN lo END) AS Bloom_binary_mean,
  max(CASE WHEN variable = 'Chla_ugL_mean' AND lo = hi THEN lo END) AS Chla_ugL_mean,
  max(CASE WHEN variable = 'Temp_C_mean' AND lo = hi THEN lo END) AS Temp_C_mean,
  max(CASE WHEN variable = 'DO_mgL_mean' AND lo = hi THEN lo END) AS DO_mgL_mean,
  max(CASE WHEN variable = 'Secchi_m_sample' AND lo = hi THEN lo END) AS Secchi_m_sample,
  max(CASE WHEN variable = 'Turb_NTU_mean' AND lo = hi THEN lo END) AS Turb_NTU_mean,
  CAST(sum(CASE WHEN lo <> hi THEN 1 ELSE 0 END) AS INTEGER) AS conflicts
FROM v GROUP BY site_id, day
"""

HOLDOUT_OUTCOMES_SQL = """
WITH r AS (
  SELECT site_id, CAST(datetime AS DATE) AS day, depth_m,
         CASE WHEN isnan(observation) THEN NULL ELSE observation END AS obs
  FROM insitu_targets
  WHERE project_id = 'fwcast' AND variable = 'Bloom_binary_mean'
    AND CAST(datetime AS DATE) >= DATE '2025-01-01'
)
SELECT site_id, day AS datetime,
  CASE WHEN min(depth_m) = max(depth_m) THEN min(depth_m) END AS depth_m,
  CASE WHEN min(obs) = max(obs) THEN min(obs) END AS Bloom_binary_mean,
  coalesce(min(obs) <> max(obs), false) AS conflict
FROM r GROUP BY site_id, day
"""

BLOOM_RATES_SQL = f"""
WITH l AS ({LABEL_SERIES_SQL})
SELECT site_id, CAST(year(datetime) AS INTEGER) AS year, CAST(month(datetime) AS INTEGER) AS month,
       count(label) AS days, count(CASE WHEN label = 1 THEN 1 END) AS blooms,
       CASE WHEN count(label) > 0
            THEN count(CASE WHEN label = 1 THEN 1 END) / count(label) END AS rate
FROM l GROUP BY ALL
"""

SITE_LOOKUP_SQL = """
SELECT site_id,
  CASE site_id WHEN 'bvre' THEN 1.5::DOUBLE WHEN 'fcre' THEN 1.6::DOUBLE END AS depth_m,
  CASE site_id WHEN 'bvre' THEN 'Beaverdam' WHEN 'fcre' THEN 'Falling Creek' END AS site_label
FROM (SELECT DISTINCT site_id FROM insitu_targets)
"""
