"""The forecast archive: upserts of submitted summaries, snapshots and audits.

A forecast is identified by project, model, origin, valid date, site and
variable.  Its publications are compared in two aggregations on one shuffle of
that key; nothing is joined back to the raw rows.

The stored archive is a folder of three tables, each partitioned by
``ARCHIVE_PARTITIONS``: ``published`` holds every distinct submitted row,
``current`` the latest publication of each forecast, and ``ambiguous`` the
forecasts whose latest publications disagree.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from limnocast.config import CLIMATOLOGY, DEFAULT_PROJECT, LABEL_VARIABLE, PERSISTENCE
from limnocast.functions.partitions import partitioned_by
from limnocast.session import checkpointed
from limnocast.sources.sinks import path_exists, replace_partitions, write_partitioned
from limnocast.sources.tables import conform, ddl, read_tree

FORECAST_KEY = ("project_id", "model_id", "reference_datetime", "datetime", "site_id", "variable")
ARCHIVE_COLUMNS = (
    "model_id",
    "reference_datetime",
    "datetime",
    "site_id",
    "variable",
    "family",
    "mean",
    "sd",
    "pub_datetime",
    "project_id",
    "duration",
)


def latest_versions(summaries: DataFrame) -> DataFrame:
    """Per forecast key: the latest publication's smallest and largest payload, and the version count.

    Two aggregation levels on one hash partitioning of the key: per key and
    publication the min and max of ``(family, mean, sd, duration)``, then per
    key the number of publications and, via ``max`` over a struct led by the
    publication time, the extremes of the latest one.
    """
    key = list(FORECAST_KEY)
    payload = F.struct("family", "mean", "sd", "duration")
    # A 64-bit hash of the key leads the grouping: the shuffle hashes one long
    # and the sort compares long prefixes before the long model-name strings.
    per_pub = (
        partitioned_by(summaries.select("*", F.xxhash64(*key).alias("__h")), "__h")
        .groupBy("__h", *key, "pub_datetime")
        .agg(F.min(payload).alias("lo"), F.max(payload).alias("hi"))
    )
    return (
        per_pub.groupBy("__h", *key)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.max(F.struct("pub_datetime", "lo", "hi")).alias("latest"),
        )
        .drop("__h")
    )


def merge_forecast_summaries(summaries: DataFrame) -> DataFrame:
    """The current archive: the latest publication of every forecast.

    Exact repeats count once; a forecast whose latest rows still differ in
    family, mean or sd is ambiguous and left out (see ``ambiguous_forecasts``).
    Equal rows that differ only in ``duration`` keep the smallest.
    """
    return _agreed(latest_versions(summaries))


def _agree() -> Column:
    """Whether the latest publications of a forecast say the same."""
    lo, hi = F.col("latest.lo"), F.col("latest.hi")
    return F.struct(lo["family"], lo["mean"], lo["sd"]).eqNullSafe(F.struct(hi["family"], hi["mean"], hi["sd"]))


def _agreed(latest: DataFrame) -> DataFrame:
    lo = F.col("latest.lo")
    return latest.where(_agree()).select(
        "model_id",
        "reference_datetime",
        "datetime",
        "site_id",
        "variable",
        lo["family"].alias("family"),
        lo["mean"].alias("mean"),
        lo["sd"].alias("sd"),
        F.col("latest.pub_datetime").alias("pub_datetime"),
        "project_id",
        lo["duration"].alias("duration"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def _disagreeing(latest: DataFrame) -> DataFrame:
    pub = F.col("latest.pub_datetime").alias("pub_datetime")
    return latest.where(~_agree()).select(*FORECAST_KEY, F.col("latest.lo.duration").alias("duration"), pub, "versions")


def ambiguous_forecasts(summaries: DataFrame) -> DataFrame:
    """Forecast keys whose latest publications disagree: the side table of the merge."""
    return _disagreeing(latest_versions(summaries))


def archive_as_of(summaries: DataFrame, moment: dt.datetime) -> DataFrame:
    """The archive as it stood at ``moment`` (publications up to and including it)."""
    return merge_forecast_summaries(summaries.where(F.col("pub_datetime") <= F.lit(moment).cast("timestamp_ntz")))


ARCHIVE_PARTITIONS = ("project_id", "duration", "variable", "model_id")
#: How the rows of one partition are dealt to several files if they are many.
ARCHIVE_ORDER = ("reference_datetime", "site_id", "datetime")


def store_archive(spark: SparkSession, deliveries: DataFrame, path: str) -> None:
    """Upsert a delivery of summaries into the stored archive at ``path``.

    Only the stored rows of the delivered projects, variables and models are read, by
    literal partition filters, and only their partitions are rewritten.  Applying a
    delivery again changes nothing, so a stopped upsert is repeated.  ``current_archive``
    and ``read_baselines`` read the result.
    """
    deliveries = checkpointed(partitioned_by(conform(deliveries, "forecast_summaries"), *FORECAST_KEY).dropDuplicates())
    touched = [c for c in ARCHIVE_PARTITIONS if c != "duration"]
    values = deliveries.agg(*[F.collect_set(c).alias(c) for c in touched]).first()
    within = reduce(Column.__and__, [F.col(c).isin(values[c]) for c in touched])

    rows = deliveries
    if path_exists(spark, f"{path}/published"):
        stored = read_tree(spark, f"{path}/published", "forecast_summaries").where(within)
        rows = checkpointed(partitioned_by(stored.unionByName(deliveries), *FORECAST_KEY).dropDuplicates())
    write_partitioned(rows, f"{path}/published", ARCHIVE_PARTITIONS, spread_by=ARCHIVE_ORDER)
    latest = checkpointed(latest_versions(rows))
    replace_partitions(_agreed(latest), f"{path}/current", ARCHIVE_PARTITIONS, within, spread_by=ARCHIVE_ORDER)
    replace_partitions(_disagreeing(latest), f"{path}/ambiguous", ARCHIVE_PARTITIONS, within, spread_by=ARCHIVE_ORDER)


def current_archive(spark: SparkSession, path: str) -> DataFrame:
    """The latest publication of every forecast in the stored archive at ``path``."""
    schema = f"{ddl('forecast_summaries')}, versions bigint"
    if not path_exists(spark, f"{path}/current"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/current").select(*ARCHIVE_COLUMNS, "versions")


def baseline_window(
    archive: DataFrame,
    models: Sequence[str] = (CLIMATOLOGY, PERSISTENCE),
    project_id: str = DEFAULT_PROJECT,
    duration: str = "P1D",
    variable: str = LABEL_VARIABLE,
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date = dt.date(2026, 1, 1),
) -> DataFrame:
    """The baseline models' current forecasts with valid dates in ``[start, end]``."""
    return archive.where(
        F.col("model_id").isin(list(models))
        & (F.col("project_id") == project_id)
        & (F.col("duration") == duration)
        & (F.col("variable") == variable)
        & F.col("datetime").between(F.lit(start), F.lit(end))
    ).select("model_id", "reference_datetime", "datetime", "site_id", "mean", "sd")


def submission_timeliness(summaries: DataFrame) -> DataFrame:
    """Per model: origins, publication delays, late and resubmitted origins."""
    per_origin = summaries.groupBy("model_id", "reference_datetime").agg(
        F.min("pub_datetime").alias("first"),
        F.count_distinct("pub_datetime").alias("versions"),
    )
    delay = F.expr("timestampdiff(MICROSECOND, cast(reference_datetime AS timestamp_ntz), first)") / F.lit(3.6e9)
    return (
        per_origin.withColumn("delay", delay)
        .groupBy("model_id")
        .agg(
            F.count(F.lit(1)).alias("origins"),
            F.avg("delay").alias("mean_delay_hours"),
            F.max("delay").alias("max_delay_hours"),
            F.count(F.when(F.col("delay") > 24, 1)).alias("late_origins"),
            F.count(F.when(F.col("versions") > 1, 1)).alias("resubmitted_origins"),
        )
    )


SUBMISSION_RULES = (
    "key_null",
    "duplicate_key",
    "past_date",
    "bad_family",
    "mean_missing",
    "bad_sd",
    "bad_probability",
    "bad_duration",
)


def validate_submissions(summaries: DataFrame) -> DataFrame:
    """Violation counts per model, origin and rule; clean submissions are absent.

    The rows are first grouped by submission and forecast key (which also
    counts duplicate keys), then by submission; both levels combine map-side.
    """
    key = ["model_id", "reference_datetime", "site_id", "datetime", "variable", "pub_datetime"]
    fam = F.col("family")
    indicators = {
        "key_null": F.col("site_id").isNull() | F.col("datetime").isNull() | F.col("variable").isNull(),
        "past_date": F.col("datetime") < F.col("reference_datetime"),
        "bad_family": ~F.coalesce(fam.isin("normal", "bernoulli"), F.lit(False)),
        "mean_missing": F.col("mean").isNull(),
        "bad_sd": (fam == "normal") & (F.col("sd").isNull() | (F.col("sd") < 0)),
        "bad_probability": (fam == "bernoulli") & ((F.col("mean") < 0) | (F.col("mean") > 1)),
        "bad_duration": ~F.coalesce(F.col("duration") == "P1D", F.lit(False)),
    }
    level1 = summaries.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(c, 1)).alias(n) for n, c in indicators.items()],
    )
    level2 = level1.groupBy("model_id", "reference_datetime").agg(
        F.sum(F.col("rows") - 1).alias("duplicate_key"),
        *[F.sum(n).alias(n) for n in indicators],
    )
    stacked = ", ".join(f"'{n}', CAST({n} AS BIGINT)" for n in SUBMISSION_RULES)
    return level2.selectExpr(
        "model_id", "reference_datetime", f"stack({len(SUBMISSION_RULES)}, {stacked}) AS (rule, violations)"
    ).where(F.col("violations") > 0)


def approx_distinct_forecast_days(summaries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (site, valid date) pairs per model and variable (HyperLogLog++)."""
    return summaries.groupBy("model_id", "variable").agg(
        F.approx_count_distinct(F.concat_ws("|", "site_id", F.col("datetime").cast("string")), rsd).alias("site_days"),
        F.count(F.lit(1)).alias("rows"),
    )


def heavy_models(summaries: DataFrame, min_share: float = 0.045) -> DataFrame:
    """Models holding at least ``min_share`` of all archive rows, with their row counts.

    Counts are combined map-side per model, so the shuffle carries one row per
    model and task whatever the skew; the total is a window over that small
    result.
    """
    counts = summaries.groupBy("model_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = F.sum("rows_estimate").over(Window.partitionBy())
    return (
        counts.withColumn("__total", total)
        .where(F.col("rows_estimate") >= F.lit(min_share) * F.col("__total"))
        .select("model_id", "rows_estimate")
    )


MERGE_FORECAST_SUMMARIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM forecast_summaries),
m AS (
  SELECT *, max(pub_datetime) OVER (PARTITION BY project_id, model_id, reference_datetime,
              datetime, site_id, variable) AS latest,
         count(DISTINCT pub_datetime) OVER (PARTITION BY project_id, model_id,
              reference_datetime, datetime, site_id, variable) AS versions
  FROM d
), t AS (
  SELECT * FROM m WHERE pub_datetime = latest
), a AS (
  SELECT project_id, model_id, reference_datetime, datetime, site_id, variable
  FROM (SELECT DISTINCT project_id, model_id, reference_datetime, datetime, site_id, variable,
               family, mean, sd FROM t)
  GROUP BY ALL HAVING count(*) > 1
)
SELECT model_id, reference_datetime, datetime, site_id, variable, family, mean, sd,
       pub_datetime, project_id, duration, versions
FROM t ANTI JOIN a USING (project_id, model_id, reference_datetime, datetime, site_id, variable)
QUALIFY row_number() OVER (PARTITION BY project_id, model_id, reference_datetime, datetime,
                                        site_id, variable ORDER BY duration) = 1
"""

BASELINE_WINDOW_SQL = f"""
SELECT model_id, reference_datetime, datetime, site_id, mean, sd
FROM ({MERGE_FORECAST_SUMMARIES_SQL})
WHERE model_id IN ('climatology', 'persistenceRW') AND project_id = 'fwcast' AND duration = 'P1D'
  AND variable = 'Bloom_binary_mean' AND datetime BETWEEN DATE '2025-01-01' AND DATE '2026-01-01'
"""

SUBMISSION_TIMELINESS_SQL = """
WITH o AS (
  SELECT model_id, reference_datetime, min(pub_datetime) AS first,
         count(DISTINCT pub_datetime) AS versions
  FROM forecast_summaries GROUP BY ALL
), d AS (
  SELECT *, epoch_us(first - CAST(reference_datetime AS TIMESTAMP)) / 3.6e9 AS delay FROM o
)
SELECT model_id, count(*) AS origins, avg(delay) AS mean_delay_hours, max(delay) AS max_delay_hours,
  count(CASE WHEN delay > 24 THEN 1 END) AS late_origins,
  count(CASE WHEN versions > 1 THEN 1 END) AS resubmitted_origins
FROM d GROUP BY model_id
"""

VALIDATE_SUBMISSIONS_SQL = """
WITH s AS (
  SELECT model_id, reference_datetime,
    count(CASE WHEN site_id IS NULL OR datetime IS NULL OR variable IS NULL THEN 1 END) AS key_null,
    count(*) - count(DISTINCT (site_id, datetime, variable, pub_datetime)) AS duplicate_key,
    count(CASE WHEN datetime < reference_datetime THEN 1 END) AS past_date,
    count(CASE WHEN family IS NULL OR family NOT IN ('normal', 'bernoulli') THEN 1 END) AS bad_family,
    count(CASE WHEN mean IS NULL THEN 1 END) AS mean_missing,
    count(CASE WHEN family = 'normal' AND (sd IS NULL OR sd < 0) THEN 1 END) AS bad_sd,
    count(CASE WHEN family = 'bernoulli' AND (mean < 0 OR mean > 1) THEN 1 END) AS bad_probability,
    count(CASE WHEN duration IS NULL OR duration <> 'P1D' THEN 1 END) AS bad_duration
  FROM forecast_summaries GROUP BY ALL
)
SELECT model_id, reference_datetime, rule, CAST(violations AS BIGINT) AS violations FROM s
UNPIVOT (violations FOR rule IN (key_null, duplicate_key, past_date, bad_family, mean_missing,
                                 bad_sd, bad_probability, bad_duration))
WHERE violations > 0
"""

ARCHIVE_AS_OF_SQL = MERGE_FORECAST_SUMMARIES_SQL.replace(
    "WITH d AS (SELECT DISTINCT * FROM forecast_summaries)",
    "WITH d AS (SELECT DISTINCT * FROM forecast_summaries WHERE pub_datetime <= TIMESTAMP '2025-07-01 00:00:00')",
)
