"""Data-quality audits of the input tables and a per-site inventory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limnocast.functions.partitions import partitioned_by

# Natural key of each input table, used to count conflicting keys.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "insitu_targets": ("project_id", "site_id", "datetime", "variable", "depth_m"),
    "weather_history": ("site_id", "datetime", "variable"),
    "weather_forecast": ("reference_datetime", "site_id", "datetime", "parameter", "variable"),
    "forecast_summaries": ("project_id", "model_id", "reference_datetime", "datetime", "site_id", "variable", "pub_datetime"),
}


def table_quality(name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per column: rows, NULLs, NaNs, repeated rows and conflicting keys.

    Three chained aggregations on one hash partitioning of the natural key:
    distinct rows with their multiplicity, then per key, then the totals.
    """
    cols = list(df.columns)
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    # A hash of the natural key leads every grouping, so shuffles hash and
    # sorts compare one long before the string columns.
    hk = F.xxhash64(*key).alias("__hk")
    level1 = partitioned_by(df.select("*", hk), "__hk").groupBy("__hk", *cols).agg(F.count(F.lit(1)).alias("__c"))
    per_col = []
    for c in cols:
        per_col.append(F.sum(F.when(F.col(c).isNull(), F.col("__c")).otherwise(0)).alias(f"null__{c}"))
        if c in doubles:
            per_col.append(F.sum(F.when(F.isnan(c), F.col("__c")).otherwise(0)).alias(f"nan__{c}"))
    level2 = level1.groupBy("__hk", *key).agg(
        F.sum("__c").alias("__rows"), F.count(F.lit(1)).alias("__distinct"), *per_col
    )
    level3 = level2.agg(
        F.sum("__rows").alias("rows"),
        F.sum("__distinct").alias("distinct_rows"),
        F.count(F.when(F.col("__distinct") >= 2, 1)).alias("conflicting_keys"),
        *[F.sum(f"null__{c}").alias(f"null__{c}") for c in cols],
        *[F.sum(f"nan__{c}").alias(f"nan__{c}") for c in cols if c in doubles],
    )
    entries = ", ".join(
        f"'{c}', CAST(`null__{c}` AS BIGINT), " + (f"CAST(`nan__{c}` AS BIGINT)" if c in doubles else "CAST(0 AS BIGINT)")
        for c in cols
    )
    return level3.selectExpr(
        f"'{name}' AS table_name",
        "CAST(rows AS BIGINT) AS rows",
        "CAST(rows - distinct_rows AS BIGINT) AS repeated_rows",
        "CAST(conflicting_keys AS BIGINT) AS conflicting_keys",
        f"stack({len(cols)}, {entries}) AS (column_name, nulls, nans)",
    ).select("table_name", "column_name", "rows", "nulls", "nans", "repeated_rows", "conflicting_keys")


def data_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The dirt of every input table, per table and column."""
    out = None
    for name, df in tables.items():
        part = table_quality(name, df, NATURAL_KEYS[name])
        out = part if out is None else out.unionByName(part)
    return out


def site_inventory(
    labels: DataFrame,
    history: DataFrame,
    forecast: DataFrame,
    summaries: DataFrame,
    targets: DataFrame,
) -> DataFrame:
    """One line per site: label period and counts, weather days, issues and other models."""
    sites = (
        targets.select("site_id")
        .unionByName(history.select("site_id"))
        .unionByName(forecast.select("site_id"))
        .unionByName(summaries.select("site_id"))
        .distinct()
    )
    lab = labels.groupBy("site_id").agg(
        F.min("datetime").alias("first_label"),
        F.max("datetime").alias("last_label"),
        F.count("label").alias("labels"),
        F.count(F.when(F.col("label") == 1, 1)).alias("blooms"),
    )
    hist = history.select("site_id", F.to_date("datetime").alias("d")).distinct().groupBy("site_id").agg(
        F.count(F.lit(1)).alias("history_days")
    )
    issues = forecast.select("site_id", "reference_datetime").distinct().groupBy("site_id").agg(
        F.count(F.lit(1)).alias("issues")
    )
    models = summaries.select("site_id", "model_id").distinct().groupBy("site_id").agg(
        F.count(F.lit(1)).alias("models")
    )
    zero = F.lit(0).cast("bigint")
    return (
        sites.join(lab, "site_id", "left")
        .join(hist, "site_id", "left")
        .join(issues, "site_id", "left")
        .join(models, "site_id", "left")
        .select(
            "site_id",
            "first_label",
            "last_label",
            F.coalesce("labels", zero).alias("labels"),
            F.coalesce("blooms", zero).alias("blooms"),
            F.coalesce("history_days", zero).alias("history_days"),
            F.coalesce("issues", zero).alias("issues"),
            F.coalesce("models", zero).alias("models"),
        )
    )


def _quality_sql(name: str, columns: Sequence[str], doubles: Sequence[str]) -> str:
    key = ", ".join(NATURAL_KEYS[name])
    per_col = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls, "
        + (f"count(CASE WHEN isnan({c}) THEN 1 END)" if c in doubles else "0")
        + f" AS nans FROM {name}"
        for c in columns
    )
    return f"""
SELECT '{name}' AS table_name, c.column_name,
  (SELECT count(*) FROM {name})::BIGINT AS rows, c.nulls::BIGINT AS nulls, c.nans::BIGINT AS nans,
  ((SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})))::BIGINT
    AS repeated_rows,
  (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {name}) GROUP BY ALL
                         HAVING count(*) >= 2))::BIGINT AS conflicting_keys
FROM ({per_col}) c
"""


def _report_sql() -> str:
    from limnocast.sources.tables import SCHEMAS

    parts = []
    for name in NATURAL_KEYS:
        cols = [c for c, _ in SCHEMAS[name]]
        doubles = [c for c, t in SCHEMAS[name] if t == "double"]
        parts.append(_quality_sql(name, cols, doubles))
    return " UNION ALL ".join(f"({p})" for p in parts)


DATA_QUALITY_REPORT_SQL = _report_sql()


def _inventory_sql() -> str:
    from limnocast.operators.observations import LABEL_SERIES_SQL

    return f"""
WITH l AS ({LABEL_SERIES_SQL}),
s AS (SELECT site_id FROM insitu_targets UNION SELECT site_id FROM weather_history
      UNION SELECT site_id FROM weather_forecast UNION SELECT site_id FROM forecast_summaries),
a AS (SELECT site_id, min(datetime) AS first_label, max(datetime) AS last_label,
             count(label) AS labels, count(CASE WHEN label = 1 THEN 1 END) AS blooms
      FROM l GROUP BY site_id),
h AS (SELECT site_id, count(DISTINCT CAST(datetime AS DATE)) AS history_days FROM weather_history GROUP BY 1),
i AS (SELECT site_id, count(DISTINCT reference_datetime) AS issues FROM weather_forecast GROUP BY 1),
m AS (SELECT site_id, count(DISTINCT model_id) AS models FROM forecast_summaries GROUP BY 1)
SELECT s.site_id, a.first_label, a.last_label, coalesce(a.labels, 0)::BIGINT AS labels,
  coalesce(a.blooms, 0)::BIGINT AS blooms, coalesce(h.history_days, 0)::BIGINT AS history_days,
  coalesce(i.issues, 0)::BIGINT AS issues, coalesce(m.models, 0)::BIGINT AS models
FROM s LEFT JOIN a USING (site_id) LEFT JOIN h USING (site_id) LEFT JOIN i USING (site_id)
LEFT JOIN m USING (site_id)
"""


SITE_INVENTORY_SQL = _inventory_sql()
