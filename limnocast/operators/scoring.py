"""Scoring forecasts against observed outcomes.

Every current forecast of the archive is paired with the observed outcome of
its site, valid day and variable and scored with the Gaussian CRPS.  The
summaries (by date, by horizon, leaderboards, skill, calibration) are
aggregations of that scored table; callers that need several of them persist
it once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from limnocast.config import CLIMATOLOGY, DEFAULT_PROJECT, LABEL_VARIABLE, PERSISTENCE
from limnocast.operators.archive import MERGE_FORECAST_SUMMARIES_SQL
from limnocast.operators.observations import LABEL_SERIES_SQL
from limnocast.operators.series import select_series, time_window, with_horizon
from limnocast.functions.columns import (
    clamp01,
    crps_normal,
    crps_normal_sql,
    mean_if_complete,
    nan_to_null,
    single_value,
)


def outcomes(targets: DataFrame, project_id: str = DEFAULT_PROJECT) -> DataFrame:
    """Observed value per site, day and exact variable name; NULL if none or conflicting."""
    return (
        targets.where(F.col("project_id") == project_id)
        .select(
            "site_id",
            F.to_date("datetime").alias("datetime"),
            "variable",
            nan_to_null("observation").alias("observation"),
        )
        .groupBy("site_id", "datetime", "variable")
        .agg(F.min("observation").alias("lo"), F.max("observation").alias("hi"))
        .select("site_id", "datetime", "variable", single_value(F.col("lo"), F.col("hi")).alias("observation"))
    )


def scored_forecasts(archive: DataFrame, observed: DataFrame, project_id: str = DEFAULT_PROJECT) -> DataFrame:
    """Archive rows of a project with horizon, outcome and CRPS (mean and sd kept)."""
    f = archive.where(F.col("project_id") == project_id).select(
        "model_id", "reference_datetime", "datetime", "site_id", "variable", "family", "mean", "sd"
    )
    return (
        f.join(observed, ["site_id", "datetime", "variable"], "left")
        .transform(with_horizon)
        .withColumn("crps", crps_normal(F.col("observation"), F.col("mean"), F.col("sd")))
    )


def multi_model_ensemble(
    archive: DataFrame, observed: DataFrame, project_id: str = DEFAULT_PROJECT, left_out: Sequence[str] = (CLIMATOLOGY, PERSISTENCE)
) -> DataFrame:
    """All models' current forecasts as one mixture per site, variable, origin and valid date, scored.

    Models count equally.  The mixture's variance is the mean of the models' variances plus the
    variance of their means.  Forecasts without a valid mean and spread, those of the past and
    those of the models ``left_out`` don't take part.
    """
    mean, sd = nan_to_null("mean"), nan_to_null("sd")
    spread = F.when((F.col("family") == "normal") & (sd >= 0), sd * sd).when(
        (F.col("family") == "bernoulli") & mean.between(0, 1), mean * (1 - mean)
    )
    keys = ["reference_datetime", "datetime", "site_id", "variable"]
    members = archive.where(
        (F.col("project_id") == project_id)
        & ~F.col("model_id").isin(list(left_out))
        & (F.col("datetime") >= F.col("reference_datetime"))
    ).select(*keys, mean.alias("mean"), spread.alias("spread"))
    mixed = members.where("mean is not null and spread is not null").groupBy(*keys).agg(
        F.count("*").alias("models"),
        F.avg("mean").alias("mean"),
        F.sqrt(F.avg("spread") + F.var_pop("mean")).alias("sd"),
    )
    scored = mixed.join(observed, ["site_id", "datetime", "variable"], "left")
    crps = crps_normal(F.col("observation"), F.col("mean"), F.col("sd")).alias("crps")
    return scored.select(*keys, "models", "mean", "sd", "observation", crps)


def bloom_onset_warnings(
    archive: DataFrame, labels: DataFrame, warning: float = 0.5, project_id: str = DEFAULT_PROJECT
) -> DataFrame:
    """How often each model, by lead time, warned of blooms that started and of ones that didn't.

    Only days count whose site had no bloom on its last labelled day before.  A forecast warns
    from a mean of ``warning`` on.
    """
    last = F.lag("label").over(Window.partitionBy("site_id").orderBy("datetime"))
    days = labels.where(F.col("label").isNotNull()).withColumn("last", last).where("last = 0").select("site_id", "datetime", "label")
    forecasts = archive.where(
        (F.col("project_id") == project_id)
        & (F.col("variable") == LABEL_VARIABLE)
        & nan_to_null("mean").isNotNull()
        & (F.col("datetime") > F.col("reference_datetime"))
    )
    onset, warns = F.col("label") == 1, F.col("mean") >= warning
    counts = (
        forecasts.join(days, ["site_id", "datetime"])
        .transform(with_horizon)
        .groupBy("model_id", "horizon")
        .agg(
            F.count_if(onset).alias("onsets"),
            F.count_if(onset & warns).alias("hits"),
            F.count_if(~onset).alias("quiet"),
            F.count_if(~onset & warns).alias("false_alarms"),
        )
    )
    return counts.withColumns(
        {"hit_rate": F.expr("try_divide(hits, onsets)"), "false_alarm_rate": F.expr("try_divide(false_alarms, quiet)")}
    )


def rank_histogram(members: DataFrame, outcomes: DataFrame, bins: int = 10) -> DataFrame:
    """Where outcomes fall among the ensemble members, by site and lead time.

    ``members`` has a ``prediction`` per origin, site, valid date and member, ``outcomes`` an
    ``observation`` per site and date; NULLs don't count.  Of n members, b lie below the outcome and
    e equal it: the forecast's weight is spread evenly from b / (n + 1) to (b + e + 1) / (n + 1).
    An ensemble of the right spread gives all ``bins`` the same ``frequency``.
    """
    key = ["site_id", "reference_datetime", "datetime"]
    y, x = F.col("observation"), F.col("prediction")
    rows = members.where(x.isNotNull()).join(outcomes.where(y.isNotNull()), ["site_id", "datetime"])
    ranks = rows.groupBy(*key).agg(F.count("*").alias("n"), F.count_if(x < y).alias("b"), F.count_if(x == y).alias("e"))
    low, high = F.col("b") / (F.col("n") + 1), (F.col("b") + F.col("e") + 1) / (F.col("n") + 1)
    share = [
        F.greatest(F.least(high, F.lit((k + 1) / bins)) - F.greatest(low, F.lit(k / bins)), F.lit(0.0)) / (high - low)
        for k in range(bins)
    ]
    by_lead = ranks.transform(with_horizon).groupBy("site_id", "horizon")
    found = by_lead.agg(F.count("*").alias("forecasts"), F.array(*map(F.avg, share)).alias("shares"))
    return found.select("site_id", "horizon", "forecasts", F.posexplode("shares").alias("at", "frequency")).select(
        "site_id", "horizon", (F.col("at") + 1).alias("bin"), "forecasts", "frequency"
    )


def crps_scores(scored: DataFrame) -> DataFrame:
    """The published score table."""
    return scored.select(
        "model_id", "reference_datetime", "datetime", "site_id", "variable", "horizon", "observation", "crps"
    )


def score_by_date(
    scores: DataFrame,
    variable: str = LABEL_VARIABLE,
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date = dt.date(2026, 1, 1),
) -> DataFrame:
    """Mean CRPS per model, site and valid date; NULL when any origin's score is NULL."""
    rows = time_window(select_series(scores, variable), start, end, inclusive_end=True)
    return rows.groupBy("model_id", "site_id", "datetime").agg(
        mean_if_complete("crps").alias("mean_crps"), F.count(F.lit(1)).alias("n")
    )


def score_by_horizon(
    scores: DataFrame,
    variable: str = LABEL_VARIABLE,
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date = dt.date(2026, 1, 1),
) -> DataFrame:
    """Mean CRPS per model, site and horizon over rows with outcome, score and keys."""
    rows = scores.where(
        (F.col("variable") == variable)
        & F.col("datetime").between(F.lit(start), F.lit(end))
        & F.col("observation").isNotNull()
        & F.col("crps").isNotNull()
        & F.col("model_id").isNotNull()
        & F.col("site_id").isNotNull()
        & F.col("reference_datetime").isNotNull()
    )
    return rows.groupBy("model_id", "site_id", "horizon").agg(
        F.avg("crps").alias("mean_crps"), F.count(F.lit(1)).alias("n")
    )


def model_leaderboard(scores: DataFrame) -> DataFrame:
    """Models ranked per variable by mean CRPS; equal means share a rank.

    Sites and origins are counted over one row per forecast run, since two distinct
    counts make Spark copy each row they read.
    """
    rows = scores.where(F.col("crps").isNotNull() & (F.col("horizon") >= 0))
    runs = rows.groupBy("variable", "model_id", "site_id", "reference_datetime").agg(
        F.count(F.lit(1)).alias("n"), F.sum("crps").alias("crps")
    )
    board = runs.groupBy("variable", "model_id").agg(
        F.sum("n").alias("n"),
        F.count_distinct("site_id").alias("sites"),
        F.count_distinct("reference_datetime").alias("origins"),
        (F.sum("crps") / F.sum("n")).alias("mean_crps"),
    )
    return board.withColumn("rank", F.rank().over(Window.partitionBy("variable").orderBy("mean_crps")).cast("int"))


def paired_skill_vs_climatology(scores: DataFrame, reference: str = CLIMATOLOGY) -> DataFrame:
    """Skill against the reference model on exactly the same forecasts."""
    keys = ["site_id", "variable", "reference_datetime", "datetime"]
    scored = scores.where(F.col("crps").isNotNull())
    ref = scored.where(F.col("model_id") == reference).select(*keys, F.col("crps").alias("ref_crps"))
    pairs = scored.where(F.col("model_id") != reference).join(ref, keys)
    return (
        pairs.groupBy("model_id", "variable", "site_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("crps").alias("crps_model"),
            F.avg("ref_crps").alias("crps_climatology"),
        )
        .withColumn(
            "skill",
            F.when(
                F.col("crps_climatology") != 0,
                F.lit(1.0) - F.col("crps_model") / F.col("crps_climatology"),
            ),
        )
    )


def skill_differences(scores: DataFrame) -> DataFrame:
    """Mean CRPS of every two models on the forecasts both made, and the standard error of the difference.

    Forecasts valid in the same month count as dependent, so the error comes from monthly sums;
    with a single month it is NULL.  Pairs are summed as the join finds them, within its tasks:
    only one row per pair of models, month and task is shuffled.
    """
    keys = ["variable", "site_id", "reference_datetime", "datetime"]
    rows = scores.where(F.col("crps").isNotNull() & (F.col("horizon") >= 0))
    side = lambda x: rows.select(*keys, F.col("model_id").alias(f"model_{x}"), F.col("crps").alias(f"crps_{x}"))
    pair = ["variable", "model_a", "model_b"]
    shared = side("a").join(side("b"), keys).where("model_a < model_b")
    monthly = shared.groupBy(*pair, F.trunc("datetime", "month").alias("month")).agg(
        F.count("*").alias("n"), F.sum("crps_a").alias("a"), F.sum("crps_b").alias("b")
    )
    totals = monthly.groupBy(*pair).agg(
        F.sum("n").alias("n"),
        F.count("*").alias("months"),
        (F.sum("a") / F.sum("n")).alias("crps_a"),
        (F.sum("b") / F.sum("n")).alias("crps_b"),
        F.collect_list(F.struct("n", (F.col("a") - F.col("b")).alias("difference"))).alias("by_month"),
    )
    excess = lambda m: m["difference"] - m["n"] * (F.col("crps_a") - F.col("crps_b"))
    squares = F.aggregate("by_month", F.lit(0.0), lambda total, m: total + excess(m) * excess(m))
    error = F.sqrt(F.col("months") / (F.col("months") - 1) * squares) / F.col("n")
    return totals.select(*pair, "n", "months", "crps_a", "crps_b", F.when(F.col("months") > 1, error).alias("std_error"))


def _probability_rows(scored: DataFrame, variable: str) -> DataFrame:
    return scored.where(
        (F.col("variable") == variable)
        & F.col("mean").isNotNull()
        & F.col("observation").isNotNull()
        & (F.col("horizon") >= 0)
    )


def brier_scores(scored: DataFrame, variable: str = LABEL_VARIABLE) -> DataFrame:
    """Brier score per model and horizon, the forecast mean clipped to [0, 1]."""
    p = clamp01(F.col("mean"))
    return (
        _probability_rows(scored, variable)
        .groupBy("model_id", "horizon")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg((p - F.col("observation")) * (p - F.col("observation"))).alias("brier"),
            F.avg("observation").alias("base_rate"),
        )
    )


def reliability_table(scored: DataFrame, variable: str = LABEL_VARIABLE) -> DataFrame:
    """Observed frequency per tenth of forecast probability, per model."""
    rows = _probability_rows(scored, variable).where(F.col("mean").between(0.0, 1.0))
    b = F.least(F.floor(F.col("mean") * 10), F.lit(9)).cast("int")
    return rows.groupBy("model_id", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("mean").alias("mean_forecast"),
        F.avg("observation").alias("observed_rate"),
    )


def approx_crps_quantiles(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of CRPS per variable and model."""
    q = F.percentile_approx("crps", [0.5, 0.9], accuracy)
    return (
        scores.where(F.col("crps").isNotNull())
        .groupBy("variable", "model_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("variable", "model_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def _scores_sql() -> str:
    crps = crps_normal_sql("observation", "mean", "sd")
    return f"""
WITH a AS ({MERGE_FORECAST_SUMMARIES_SQL}),
o AS (
  SELECT site_id, CAST(datetime AS DATE) AS day, variable,
    CASE WHEN min(x) = max(x) THEN min(x) END AS y
  FROM (SELECT site_id, datetime, variable,
               CASE WHEN isnan(observation) THEN NULL ELSE observation END AS x
        FROM insitu_targets WHERE project_id = 'fwcast')
  GROUP BY ALL
), s AS (
  SELECT a.model_id, a.reference_datetime, a.datetime, a.site_id, a.variable, a.mean, a.sd,
    CAST(a.datetime - a.reference_datetime AS INTEGER) AS horizon, o.y AS observation
  FROM a LEFT JOIN o ON a.site_id = o.site_id AND a.datetime = o.day AND a.variable = o.variable
  WHERE a.project_id = 'fwcast'
)
SELECT *, {crps} AS crps FROM s
"""


SCORED_FORECASTS_SQL = _scores_sql()

CRPS_SCORES_SQL = f"""
SELECT model_id, reference_datetime, datetime, site_id, variable, horizon, observation, crps
FROM ({SCORED_FORECASTS_SQL})
"""

SCORE_BY_DATE_SQL = f"""
SELECT model_id, site_id, datetime,
  CASE WHEN count(crps) = count(*) THEN avg(crps) END AS mean_crps, count(*) AS n
FROM ({SCORED_FORECASTS_SQL})
WHERE variable = 'Bloom_binary_mean' AND datetime BETWEEN DATE '2025-01-01' AND DATE '2026-01-01'
GROUP BY ALL
"""

SCORE_BY_HORIZON_SQL = f"""
SELECT model_id, site_id, horizon, avg(crps) AS mean_crps, count(*) AS n
FROM ({SCORED_FORECASTS_SQL})
WHERE variable = 'Bloom_binary_mean' AND datetime BETWEEN DATE '2025-01-01' AND DATE '2026-01-01'
  AND observation IS NOT NULL AND crps IS NOT NULL
GROUP BY ALL
"""

MODEL_LEADERBOARD_SQL = f"""
WITH b AS (
  SELECT variable, model_id, count(*) AS n, count(DISTINCT site_id) AS sites,
    count(DISTINCT reference_datetime) AS origins, avg(crps) AS mean_crps
  FROM ({SCORED_FORECASTS_SQL}) WHERE crps IS NOT NULL AND horizon >= 0 GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY variable ORDER BY mean_crps) AS INTEGER) AS rank FROM b
"""

PAIRED_SKILL_VS_CLIMATOLOGY_SQL = f"""
WITH s AS (SELECT * FROM ({SCORED_FORECASTS_SQL}) WHERE crps IS NOT NULL),
p AS (
  SELECT m.model_id, m.variable, m.site_id, m.crps AS cm, c.crps AS cc
  FROM s m JOIN s c ON c.model_id = 'climatology' AND m.site_id = c.site_id
    AND m.variable = c.variable AND m.reference_datetime = c.reference_datetime
    AND m.datetime = c.datetime
  WHERE m.model_id <> 'climatology'
)
SELECT model_id, variable, site_id, count(*) AS n, avg(cm) AS crps_model, avg(cc) AS crps_climatology,
  CASE WHEN avg(cc) <> 0 THEN 1 - avg(cm) / avg(cc) END AS skill
FROM p GROUP BY ALL
"""

SKILL_DIFFERENCES_SQL = f"""
WITH s AS (SELECT * FROM ({CRPS_SCORES_SQL}) WHERE crps IS NOT NULL AND horizon >= 0), p AS (
  SELECT a.variable, a.model_id AS model_a, b.model_id AS model_b, date_trunc('month', a.datetime) AS month,
    a.crps AS ca, b.crps AS cb
  FROM s a JOIN s b USING (variable, site_id, reference_datetime, datetime) WHERE a.model_id < b.model_id
), t AS (
  SELECT variable, model_a, model_b, count(*) AS n, count(DISTINCT month) AS months, avg(ca) AS crps_a, avg(cb) AS crps_b,
    avg(ca - cb) AS d
  FROM p GROUP BY ALL
), e AS (
  SELECT variable, model_a, model_b, month, sum(ca - cb - d) AS e FROM p JOIN t USING (variable, model_a, model_b) GROUP BY ALL
), v AS (SELECT variable, model_a, model_b, sum(e * e) AS v FROM e GROUP BY ALL)
SELECT variable, model_a, model_b, n, months, crps_a, crps_b,
  CASE WHEN months > 1 THEN sqrt(months / (months - 1) * v) / n END AS std_error
FROM t JOIN v USING (variable, model_a, model_b)
"""

BRIER_SCORES_SQL = f"""
SELECT model_id, horizon, count(*) AS n,
  avg((least(greatest(mean, 0.0), 1.0) - observation) ^ 2) AS brier, avg(observation) AS base_rate
FROM ({SCORED_FORECASTS_SQL})
WHERE variable = 'Bloom_binary_mean' AND mean IS NOT NULL AND observation IS NOT NULL AND horizon >= 0
GROUP BY ALL
"""

RELIABILITY_TABLE_SQL = f"""
SELECT model_id, CAST(least(floor(mean * 10), 9) AS INTEGER) AS bin, count(*) AS n,
  avg(mean) AS mean_forecast, avg(observation) AS observed_rate
FROM ({SCORED_FORECASTS_SQL})
WHERE variable = 'Bloom_binary_mean' AND mean IS NOT NULL AND observation IS NOT NULL AND horizon >= 0
  AND mean BETWEEN 0 AND 1
GROUP BY ALL
"""

MULTI_MODEL_ENSEMBLE_SQL = f"""
WITH a AS (
  SELECT reference_datetime, datetime, site_id, variable, family,
    CASE WHEN NOT isnan(mean) THEN mean END AS m, CASE WHEN NOT isnan(sd) THEN sd END AS s
  FROM ({MERGE_FORECAST_SUMMARIES_SQL})
  WHERE project_id = 'fwcast' AND model_id NOT IN ('climatology', 'persistenceRW') AND datetime >= reference_datetime
), v AS (
  SELECT *, CASE family WHEN 'normal' THEN CASE WHEN s >= 0 THEN s * s END
    WHEN 'bernoulli' THEN CASE WHEN m BETWEEN 0 AND 1 THEN m - m * m END END AS var FROM a
), g AS (
  SELECT reference_datetime, datetime, site_id, variable, count(*) AS models, avg(m) AS mean,
    sqrt(avg(var) + var_pop(m)) AS sd
  FROM v WHERE m IS NOT NULL AND var IS NOT NULL GROUP BY ALL
), o AS (
  SELECT site_id, CAST(datetime AS DATE) AS datetime, variable,
    CASE WHEN min(observation) = max(observation) THEN min(observation) END AS observation
  FROM insitu_targets WHERE project_id = 'fwcast' AND NOT isnan(observation) GROUP BY ALL
)
SELECT g.*, o.observation, {crps_normal_sql("o.observation", "g.mean", "g.sd")} AS crps
FROM g LEFT JOIN o ON g.site_id = o.site_id AND g.datetime = o.datetime AND g.variable = o.variable
"""

BLOOM_ONSET_WARNINGS_SQL = f"""
WITH l AS (
  SELECT site_id, datetime, label, lag(label) OVER (PARTITION BY site_id ORDER BY datetime) AS before
  FROM ({LABEL_SERIES_SQL}) WHERE label IS NOT NULL
), f AS (
  SELECT a.model_id, CAST(a.datetime - a.reference_datetime AS INTEGER) AS horizon, l.label, a.mean >= 0.5 AS warns
  FROM ({MERGE_FORECAST_SUMMARIES_SQL}) a JOIN l ON a.site_id = l.site_id AND a.datetime = l.datetime
  WHERE l.before = 0 AND a.project_id = 'fwcast' AND a.variable = 'Bloom_binary_mean'
    AND a.mean IS NOT NULL AND NOT isnan(a.mean) AND a.datetime > a.reference_datetime
), c AS (
  SELECT model_id, horizon, count(*) FILTER (label = 1) AS onsets, count(*) FILTER (label = 1 AND warns) AS hits,
    count(*) FILTER (label = 0) AS quiet, count(*) FILTER (label = 0 AND warns) AS false_alarms
  FROM f GROUP BY ALL
)
SELECT *, hits / nullif(onsets, 0) AS hit_rate, false_alarms / nullif(quiet, 0) AS false_alarm_rate FROM c
"""
