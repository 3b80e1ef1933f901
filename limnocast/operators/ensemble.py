"""Ensemble forecasts: the member grid, member predictions and their summaries.

The grid of origin x site x valid date x member is never built and then
joined.  Each weather-member feature row of an issue already names its
origin, site, valid day and weather member; the forecast members that the
rotation ``(1 + n*h + m) mod W`` assigns to it are the arithmetic progression
``m0, m0 + W, ...`` and are generated in place.  A site's coefficient draws
join these rows as one array, before the members expand, so members are never
shuffled on their way to a summary.  Only rows whose weather exists are
produced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnocast.config import LABEL_VARIABLE, MODEL_FEATURES, SITE_DEPTHS
from limnocast.functions.columns import clamp01, inverse_logit, keyed_normal, lookup
from limnocast.operators.series import future_only, unpivot_parameters

# Tables with at most this many rows are broadcast to the weather rows; larger
# ones are joined by shuffle.
BROADCAST_ROW_LIMIT = 2_000_000
#: Bytes of coefficient draws up to which they are broadcast.
BROADCAST_DRAW_BYTES = 128 << 20
#: Decimal digits of published probabilities.
PREDICTION_DIGITS = 9


def bounded_broadcast(df: DataFrame, n_rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint only when the caller has counted the rows and they fit."""
    return F.broadcast(df) if n_rows <= limit else df


def forecast_cells(
    member_features: DataFrame,
    origins: DataFrame,
    horizon: int = 30,
    n_members: int = 300,
    n_weather: int = 31,
) -> DataFrame:
    """Weather rows (origin, site, valid date, weather member) with the first forecast member each drives.

    ``member_features`` is keyed by ``reference_datetime`` (the issue), site,
    valid day and ``parameter``; ``origins`` has ``reference_datetime`` and
    ``issue`` (one row per origin, or per site and origin when it also has
    ``site_id``).  Every ``n_weather``-th member after ``first_member`` has the
    same weather.
    """
    on = ["issue", "site_id"] if "site_id" in origins.columns else ["issue"]
    o = origins.select(*on, F.col("reference_datetime").alias("origin"))
    w = member_features.withColumnRenamed("reference_datetime", "issue").where(
        F.col("parameter").between(0, n_weather - 1)
    )
    h = F.datediff("datetime", "origin")
    first = F.pmod(F.col("parameter") - F.lit(1) - F.lit(n_members) * F.col("horizon"), F.lit(n_weather))
    first = F.when(first == 0, F.lit(n_weather)).otherwise(first)
    # One row per origin (or site and origin): counted, then broadcast when it fits.
    return (
        w.join(bounded_broadcast(o, o.count()), on)
        .withColumn("horizon", h)
        .where(F.col("horizon").between(0, horizon))
        .withColumn("first_member", first)
        .where(F.col("first_member") <= n_members)
        .select(
            F.col("origin").alias("reference_datetime"),
            "site_id",
            "datetime",
            "first_member",
            F.col("parameter").cast("int").alias("weather_member"),
            *[c for c in ("horizon", "air_temperature", "cumul_wind", "longwave", "high_rad")],
        )
    )


def _driven_members(n_members: int, n_weather: int) -> Column:
    """The members that a weather row drives, as an array."""
    return F.sequence(F.col("first_member").cast("int"), F.lit(n_members), F.lit(n_weather))


def forecast_grid(
    member_features: DataFrame,
    origins: DataFrame,
    horizon: int = 30,
    n_members: int = 300,
    n_weather: int = 31,
) -> DataFrame:
    """Grid cells (origin, site, valid date, member) that have weather, with their drivers.

    The inputs are those of ``forecast_cells``.
    """
    cells = forecast_cells(member_features, origins, horizon, n_members, n_weather)
    columns = [c for c in cells.columns if c != "first_member"]
    return cells.select(*columns[:3], F.explode(_driven_members(n_members, n_weather)).alias("member"), *columns[3:])


def member_predictions(
    cells: DataFrame,
    draws: DataFrame,
    draw_keys: Sequence[str] = ("site_id",),
    n_groups: int | None = None,
    n_members: int = 300,
    n_weather: int = 31,
    seed: str = "42",
    features: Sequence[str] = MODEL_FEATURES,
    keep_drivers: bool = False,
) -> DataFrame:
    """Each member's probability under its drawn coefficients, plus process noise.

    ``cells`` are weather rows with their first member; ``draws`` holds
    ``draw_keys, member, beta1..beta4, sigma`` for every member of ``n_groups``
    groups.  A group's draws become one array, which its weather rows get by a
    join; then each row expands to its members, who pick their entries.  Noise is
    a keyed normal of ``(seed, 'noise', site, origin, valid date, member)``
    scaled by the group's ``sigma``; the clamp to [0, 1] keeps NULL as NULL.
    """
    terms = [f"beta{i}" for i in range(1, len(features) + 2)]
    held = F.array_sort(F.collect_list(F.struct("member", *terms, "sigma"))).alias("draws")
    by_group = draws.groupBy(*draw_keys).agg(held)
    if n_groups is not None and n_groups * n_members * 8 * (len(terms) + 2) <= BROADCAST_DRAW_BYTES:
        by_group = F.broadcast(by_group)
    own = F.transform(_driven_members(n_members, n_weather), lambda m: F.element_at("draws", m))
    kept = [c for c in cells.columns if c != "first_member"]
    rows = cells.join(by_group, list(draw_keys)).select(*kept, F.inline(own))
    eta = F.col("beta1")
    for i, f in enumerate(features, start=2):
        eta = eta + F.col(f"beta{i}") * F.col(f)
    noise = keyed_normal(
        F.lit(seed), F.lit("noise"), F.col("site_id"), F.col("reference_datetime"), F.col("datetime"), F.col("member")
    ) * F.col("sigma")
    out = rows.withColumn("probability", inverse_logit(eta)).withColumn("prediction", clamp01(F.col("probability") + noise))
    cols = ["site_id", "reference_datetime", "datetime", "member", "weather_member", "probability", "prediction"]
    if keep_drivers:
        cols += [*features, *terms, "sigma"]
    return out.select(*cols)


def ensemble_probability(members: DataFrame) -> DataFrame:
    """Mean of non-NULL member predictions per site, origin and valid date."""
    return members.groupBy("site_id", "reference_datetime", "datetime").agg(
        F.round(F.avg("prediction"), 12).alias("prob"),
        F.count(F.lit(1)).alias("members"),
        F.count("prediction").alias("members_used"),
    )


def ensemble_moments(members: DataFrame, value: str = "prediction") -> DataFrame:
    """Member count, mean and sample sd per origin, site and valid date.

    Mean and sd are NULL when any member is NULL; sd is NULL for one member.
    """
    x = F.col(value)
    complete = F.count(x) == F.count(F.lit(1))
    return members.groupBy("reference_datetime", "site_id", "datetime").agg(
        F.count(F.lit(1)).alias("members"),
        F.when(complete, F.avg(x)).alias("mean_pred"),
        F.when(complete, F.stddev_samp(x)).alias("sd_pred"),
    )


def reforecast_rows(members: DataFrame) -> DataFrame:
    """Member rows in the archive layout (``parameter`` is the member number)."""
    return members.select(
        "datetime",
        "site_id",
        F.col("member").alias("parameter"),
        "prediction",
        "reference_datetime",
        F.lit(LABEL_VARIABLE).alias("variable"),
    )


SUBMISSION_COLUMNS = (
    "datetime",
    "reference_datetime",
    "duration",
    "site_id",
    "family",
    "depth_m",
    "parameter",
    "variable",
    "prediction",
    "model_id",
    "project_id",
)


def format_submission(prob: DataFrame, model_id: str, project_id: str, depths=SITE_DEPTHS) -> DataFrame:
    """Future valid dates of an ensemble probability table in the submission layout.

    Sums over members differ in their last bits with the partitioning; predictions are
    rounded well above that, so that reruns publish equal rows.
    """
    long = unpivot_parameters(
        future_only(prob).select("site_id", "reference_datetime", "datetime", "prob"),
        ["site_id", "reference_datetime", "datetime"],
        ["prob"],
    )
    return long.select(
        "datetime",
        "reference_datetime",
        F.lit("P1D").alias("duration"),
        "site_id",
        F.lit("bernoulli").alias("family"),
        lookup("site_id", depths, "double").alias("depth_m"),
        "parameter",
        F.lit(LABEL_VARIABLE).alias("variable"),
        F.round("prediction", PREDICTION_DIGITS).alias("prediction"),
        F.lit(model_id).alias("model_id"),
        F.lit(project_id).alias("project_id"),
    )


def validate_submission(sub: DataFrame, keys: Sequence[str] = ("reference_datetime", "site_id", "datetime")) -> DataFrame:
    """Rule violations of a submission table as ``(rule, violations)`` rows.

    Rules: the eleven columns exist; keys are non-NULL and unique; prediction
    lies in [0, 1]; the valid date is after the origin; family, parameter and
    duration carry their fixed values.  All counts come from one aggregation
    plus one grouped duplicate count.
    """
    spark = sub.sparkSession
    missing = [c for c in SUBMISSION_COLUMNS if c not in sub.columns]
    if missing:
        return spark.createDataFrame([("missing_columns", len(missing))], "rule string, violations bigint")
    keys = list(keys)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    checks = {
        "key_null": null_key,
        "prediction_range": F.col("prediction").isNull() | (F.col("prediction") < 0) | (F.col("prediction") > 1),
        "not_future": ~F.coalesce(F.col("datetime") > F.col("reference_datetime"), F.lit(False)),
        "bad_family": ~F.coalesce((F.col("family") == "bernoulli") & (F.col("parameter") == "prob"), F.lit(False)),
        "bad_duration": ~F.coalesce(F.col("duration") == "P1D", F.lit(False)),
    }
    per_key = sub.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(F.when(cond, 1).otherwise(0)).alias(name) for name, cond in checks.items()],
    )
    totals = per_key.agg(
        F.sum(F.col("rows") - 1).alias("duplicate_key"),
        *[F.sum(name).alias(name) for name in checks],
    )
    names = ["duplicate_key", *checks]
    stacked = ", ".join(f"'{n}', CAST(coalesce({n}, 0) AS BIGINT)" for n in names)
    return totals.selectExpr(f"stack({len(names)}, {stacked}) AS (rule, violations)")
