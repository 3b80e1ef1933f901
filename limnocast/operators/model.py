"""Per-site logistic regression fitted by Newton's method on Spark.

MLlib fits one model per call, which would mean a driver loop over sites.
Here every group (a site, or a site and origin) is fitted at once: each Newton
step is one join of the current coefficients to the training rows and one
grouped aggregation of the gradient and Hessian sums (combined map-side, so a
group of any size costs one partial row per task).  The small systems, one per
group, are solved by Gauss-Jordan elimination over arrays, so the whole fit
runs inside the JVM.  Each step's coefficients go to the checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnocast.config import MODEL_FEATURES, TERM_NAMES
from limnocast.functions.columns import inverse_logit, keyed_normal
from limnocast.operators.series import complete_cases
from limnocast.session import checkpointed

# Groups up to this many are joined to the training rows by broadcast; beyond
# it the coefficient table is shuffled like any other join side.
BROADCAST_GROUP_LIMIT = 200_000

STATUS_OK = "ok"
STATUS_ONE_CLASS = "one_class"
STATUS_SINGULAR = "singular"
STATUS_NOT_CONVERGED = "not_converged"


def training_table(
    labels: DataFrame,
    features: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = dt.date(2025, 1, 1),
) -> DataFrame:
    """Label beside same-day weather features, complete cases, ``start <= day < end``."""
    window = F.lit(True)
    if start is not None:
        window = window & (F.col("datetime") >= F.lit(start))
    if end is not None:
        window = window & (F.col("datetime") < F.lit(end))
    lab = labels.where(window & F.col("label").isNotNull()).select("site_id", "datetime", "label")
    feat = complete_cases(
        features.where(window), ["air_temperature", "northward_wind", "eastward_wind", "shortwave", "longwave"]
    )
    return lab.join(feat, ["site_id", "datetime"]).select(
        "site_id", "datetime", "label", "cumul_wind", "longwave", "high_rad", "air_temperature"
    )


def linear_predictor(beta: Column, features: Sequence[str]) -> Column:
    """``beta[0] + sum(beta[j] * x_j)`` for an array column of coefficients."""
    eta = beta[0]
    for j, f in enumerate(features, start=1):
        eta = eta + beta[j] * F.col(f)
    return eta


def _pairs(k: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(k) for j in range(i, k)]


def _coef(i: int) -> str:
    return f"b_{i}"


def _q(name: str) -> str:
    return f"`{name}`"


def _eta_sql(features: Sequence[str]) -> str:
    return " + ".join([_coef(0)] + [f"{_coef(j)} * {_q(f)}" for j, f in enumerate(features, start=1)])


# The per-step expressions are written as SQL text: the JVM parses each
# statement in one call, where building the same trees from Python Column
# objects costs thousands of gateway round trips per Newton step.


def _sums(
    rows: DataFrame,
    keys: Sequence[str],
    label: str,
    features: Sequence[str],
    with_resid: bool,
    carried: Sequence[str] = (),
    used: Sequence[str] = (),
) -> DataFrame:
    """Gradient and Hessian sums per group under its current coefficients ``b_0..b_k``.

    The coefficients are constant within a group, so they are grouping keys
    rather than carried aggregates; the aggregation stays a code-generated
    hash aggregation with a map-side partial step.

    ``used`` names a key column per feature, 1 if the group's model has the feature and 0
    if not.  Then the feature counts as zero, and a one on the diagonal keeps its
    coefficient at zero without making the system singular.
    """
    k = len(features) + 1
    xs = ["1.0"] + ([f"({_q(f)} * {_q(u)})" for f, u in zip(features, used, strict=True)] if used else [_q(f) for f in features])
    y = _q(label)
    aggs = ["count(1) AS n", f"min({y}) AS y_min", f"max({y}) AS y_max"]
    for i, j in _pairs(k):
        unused = f" + (1.0 - {_q(used[i - 1])})" if used and i == j and i else ""
        aggs.append(f"sum(__w * {xs[i]} * {xs[j]}){unused} AS h_{i}_{j}")
    for i in range(k):
        aggs.append(f"sum(({y} - __p) * {xs[i]}) AS g_{i}")
    eta = f"({_eta_sql(features)})"
    aggs.append(f"sum({y} * {eta} - greatest({eta}, 0D) - log1p(exp(-abs({eta})))) AS likelihood")
    if with_resid:
        aggs += [f"stddev_samp({y} - __p) AS sigma", f"avg({y} - __p) AS mean_residual"]
    with_p = rows.selectExpr("*", f"1.0 / (1.0 + exp(-({_eta_sql(features)}))) AS __p").selectExpr(
        "*", "__p * (1.0 - __p) AS __w"
    )
    return with_p.groupBy(*keys, *[_coef(i) for i in range(k)], *carried).agg(*[F.expr(e) for e in aggs])


def _solve_columns(df: DataFrame, k: int, eps: float = 1e-10) -> DataFrame:
    """Solve every row's ``H delta = g`` and invert ``H`` with column arithmetic.

    ``H`` is scaled to unit diagonal, ``C = D^-1 H D^-1``, and the augmented
    matrix ``[C | D^-1 g | I]`` is reduced by Gauss-Jordan elimination in one
    ``aggregate`` over the pivot index.  A pivot at or below ``eps`` (or a zero
    diagonal) marks the row singular.  Adds ``delta_i`` (the Newton step),
    ``var_i`` (diagonal of ``H^-1``) and ``singular``; everything stays in the
    JVM and the plan size does not grow with the elimination.
    """

    def h(i, j):
        i, j = min(i, j), max(i, j)
        return f"h_{i}_{j}"

    scale = [f"CASE WHEN {h(i, i)} > 0 THEN sqrt({h(i, i)}) END AS __d{i}" for i in range(k)]
    rows = []
    for i in range(k):
        cells = [f"{h(i, j)} / (__d{i} * __d{j})" for j in range(k)]
        cells.append(f"g_{i} / __d{i}")
        cells += ["1.0D" if j == i else "0.0D" for j in range(k)]
        rows.append("array(" + ", ".join(cells) + ")")
    matrix = "array(" + ", ".join(rows) + ") AS __m"
    eliminate = f"""
      aggregate(sequence(0, {k - 1}), named_struct('m', __m, 'ok', __m IS NOT NULL
                  AND NOT exists(__m, r -> exists(r, x -> x IS NULL OR isnan(x)))),
        (acc, p) -> CASE WHEN acc.ok AND acc.m[p][p] > {eps!r} THEN named_struct(
            'm', transform(acc.m, (r, i) -> CASE WHEN i = p
                   THEN transform(r, x -> x / acc.m[p][p])
                   ELSE zip_with(r, acc.m[p], (x, y) -> x - acc.m[i][p] * y / acc.m[p][p]) END),
            'ok', true)
          ELSE named_struct('m', acc.m, 'ok', false) END) AS __r
    """
    base = [c for c in df.columns]
    out = [_q(c) for c in base]
    for i in range(k):
        out.append(f"CASE WHEN __r.ok THEN __r.m[{i}][{k}] / __d{i} END AS delta_{i}")
        out.append(f"CASE WHEN __r.ok THEN __r.m[{i}][{k + 1 + i}] / (__d{i} * __d{i}) END AS var_{i}")
    out.append("NOT coalesce(__r.ok, false) AS singular")
    return (
        df.selectExpr("*", *scale)
        .selectExpr("*", matrix)
        .selectExpr(*[_q(c) for c in base], *[f"__d{i}" for i in range(k)], eliminate)
        .selectExpr(*out)
    )


def _newton_step(sums: DataFrame, keys: Sequence[str], k: int, tol: float, first: bool) -> DataFrame:
    """One Newton update per group, with the status of groups that stop here.

    A step that lowered the likelihood is taken back half way to the last accepted
    coefficients ``at_i`` instead, so the fit can't overshoot a finite maximum.
    """
    solved = _solve_columns(sums, k)
    new = [f"({_coef(i)} + delta_{i})" for i in range(k)]
    finite = " AND ".join(f"(delta_{i} IS NOT NULL AND NOT isnan(delta_{i}) AND abs(delta_{i}) < double('inf'))" for i in range(k))
    step = "greatest(" + ", ".join(f"abs(delta_{i})" for i in range(k)) + ")"
    size = "greatest(" + ", ".join(f"abs({e})" for e in new) + ")"
    first_sql = "true" if first else "false"
    lower = "(reached IS NOT NULL AND (isnan(likelihood) OR likelihood < reached - 1e-9 * (1.0 + abs(reached))))"
    status = (
        f"CASE WHEN {first_sql} AND y_min = y_max THEN '{STATUS_ONE_CLASS}' "
        f"WHEN {first_sql} AND singular THEN '{STATUS_SINGULAR}' "
        f"WHEN {lower} THEN NULL "
        f"WHEN NOT ({finite}) THEN '{STATUS_NOT_CONVERGED}' "
        f"WHEN {step} <= {tol!r} * (1.0 + {size}) THEN '{STATUS_OK}' END AS status"
    )
    coefs = [
        f"CASE WHEN {lower} THEN (at_{i} + {_coef(i)}) / 2 WHEN {finite} THEN {new[i]} ELSE {_coef(i)} END AS {_coef(i)}" for i in range(k)
    ]
    accepted = [f"CASE WHEN {lower} THEN at_{i} ELSE {_coef(i)} END AS at_{i}" for i in range(k)]
    reached = f"CASE WHEN {lower} THEN reached ELSE likelihood END AS reached"
    return solved.selectExpr(*[_q(c) for c in keys], *coefs, *accepted, reached, status, "n")


def _join_groups(
    rows: DataFrame, groups: DataFrame, own: Sequence[str], n_groups: int, trains: Column | None = None
) -> DataFrame:
    """Training rows beside each group they train; ``own`` are the keys that the rows have."""
    small = F.broadcast(groups) if n_groups <= BROADCAST_GROUP_LIMIT else groups
    joined = rows.join(small, list(own))
    return joined if trains is None else joined.where(trains)


def fit_logistic(
    training: DataFrame,
    keys: Sequence[str] = ("site_id",),
    label: str = "label",
    features: Sequence[str] = MODEL_FEATURES,
    max_steps: int = 40,
    tol: float = 1e-7,
    groups: DataFrame | None = None,
    trains: Column | None = None,
    used: Sequence[str] = (),
) -> DataFrame:
    """Maximum-likelihood logistic regression per group, with a fit status.

    By default a row trains the group whose ``keys`` it has.  If models share rows,
    ``groups`` lists the groups, and a row trains all those that agree with it in the
    keys it has and for which the condition ``trains`` holds, which may use any of its
    columns.  Such rows are stored once and meet their groups anew in each step.

    ``used`` names a key column per feature, 1 in groups whose model has the feature and 0 in
    the others, whose coefficient for it is 0.  So models of unlike features share all passes.

    Returns one row per group: ``keys, status, n, beta, se, sigma,
    mean_residual, log_likelihood`` where ``beta`` and ``se`` are arrays (intercept first),
    ``sigma`` is the sample sd of the response residuals.  Numbers are NULL
    unless ``status`` is ``ok``.  Status ``one_class``: all labels equal;
    ``singular``: the design columns are linearly dependent; ``not_converged``:
    no finite maximum was reached within ``max_steps`` Newton steps.

    The training rows are checkpointed once.  Each Newton step joins the current
    coefficients to them and writes one row per group to the checkpoint folder, so a
    lost executor repeats no earlier step.  Results are rounded to ten digits after the
    point, which hides the order in which partitions were summed.
    """
    keys = list(keys)
    k = len(features) + 1
    own = [c for c in keys if c in training.columns]
    numbers = [label, *features]
    carried = [c for c in training.columns if c not in (*own, *numbers)] if trains is not None else []
    rows = checkpointed(training.select(*own, *carried, *[F.col(c).cast("double").alias(c) for c in numbers]))
    trained = rows
    if groups is not None:
        groups = groups.select(*keys).distinct()
        trained = _join_groups(rows, groups, own, groups.count(), trains)
    coefs, at = [_coef(i) for i in range(k)], [f"at_{i}" for i in range(k)]
    # Start from the intercept-only solution, logit of the mean label.
    rate = F.avg(label)
    start = F.when((rate > 0) & (rate < 1), F.log(rate / (F.lit(1.0) - rate))).otherwise(F.lit(0.0))
    beta = checkpointed(
        trained.groupBy(*keys)
        .agg(start.alias(coefs[0]), F.count(F.lit(1)).alias("n"))
        .select(*keys, coefs[0], *[F.lit(0.0).alias(c) for c in coefs[1:]], *[F.lit(0.0).alias(c) for c in at], F.lit(None).cast("double").alias("reached"), "n")
    )
    n_groups = all_groups = beta.count()
    left, done = beta.withColumn("status", F.lit(None).cast("string")), None
    for it in range(max_steps):
        if n_groups == 0:
            break
        joined = _join_groups(rows, beta.drop("n"), own, n_groups, trains)
        stepped = checkpointed(_newton_step(_sums(joined, keys, label, features, False, [*at, "reached"], used), keys, k, tol, it == 0))
        finished = stepped.where(F.col("status").isNotNull())
        done = finished if done is None else done.unionByName(finished)
        left = stepped.where(F.col("status").isNull())
        beta = left.drop("status")
        n_groups = beta.count()
    left = left.withColumn("status", F.lit(STATUS_NOT_CONVERGED))
    done = left if done is None else done.unionByName(left) if n_groups else done
    ok = done.where(F.col("status") == STATUS_OK).select(*keys, *coefs)
    final = _solve_columns(_sums(_join_groups(rows, ok, own, all_groups, trains), keys, label, features, True, used=used), k)
    exact = lambda c: F.round(c, 10)
    errors = final.select(
        *keys,
        F.array(*[exact(F.sqrt(F.col(f"var_{i}"))) for i in range(k)]).alias("se"),
        exact("sigma").alias("sigma"),
        exact("mean_residual").alias("mean_residual"),
        exact("likelihood").alias("log_likelihood"),
    )
    return checkpointed(
        done.join(errors, keys, "left").select(
            *keys,
            "status",
            F.col("n").cast("bigint").alias("n"),
            F.when(F.col("status") == STATUS_OK, F.array(*[exact(c) for c in coefs])).alias("beta"),
            "se",
            "sigma",
            "mean_residual",
            "log_likelihood",
        )
    )


def site_models(fit: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """The fit as one wide row per group, as published."""
    keys = list(keys)
    return fit.select(
        *keys,
        "status",
        "n",
        *[F.col("beta")[i].alias(f"b_{t}") for i, t in enumerate(TERM_NAMES)],
        *[F.col("se")[i].alias(f"se_{t}") for i, t in enumerate(TERM_NAMES)],
        "sigma",
    )


def coefficient_table(fit: DataFrame, keys: Sequence[str] = ("site_id",), digits: int | None = 2) -> DataFrame:
    """Long table of model terms of ``ok`` groups: estimate, rounded estimate, standard error.

    Rounding is half to even (``bround``): 0.004 gives 0.00 and -0.125 gives -0.12.
    """
    keys = list(keys)
    terms = F.array(*[F.lit(t) for t in TERM_NAMES])
    zipped = F.arrays_zip(F.col("beta").alias("estimate"), F.col("se").alias("std_error"), terms.alias("term"))
    rounded = F.bround("estimate", digits) if digits is not None else F.col("estimate")
    return (
        fit.where(F.col("status") == STATUS_OK)
        .select(*keys, F.posexplode(zipped).alias("pos", "t"))
        .select(
            *keys,
            (F.col("pos") + 1).cast("int").alias("term_index"),
            F.col("t.term").alias("term"),
            F.col("t.estimate").alias("estimate"),
            F.col("t.std_error").alias("std_error"),
        )
        .withColumn("rounded", rounded)
        .select(*keys, "term_index", "term", "estimate", "rounded", "std_error")
    )


def coefficient_draws(
    fit: DataFrame,
    keys: Sequence[str] = ("site_id",),
    n_members: int = 300,
    seed: str = "42",
    digits: int | None = 2,
) -> DataFrame:
    """Independent normal draws per group, member and term around the rounded estimates.

    Each draw is a keyed normal of ``(seed, 'draw', keys..., member, term)``,
    so the rows do not depend on partitioning and can be recomputed anywhere.
    Columns: ``keys, member, beta1..beta4, sigma``.
    """
    keys = list(keys)
    ok = fit.where(F.col("status") == STATUS_OK)
    members = ok.select(*keys, "beta", "se", "sigma", F.explode(F.sequence(F.lit(1), F.lit(n_members))).alias("member"))
    cols = []
    for i in range(len(TERM_NAMES)):
        centre = F.bround(F.col("beta")[i], digits) if digits is not None else F.col("beta")[i]
        z = keyed_normal(F.lit(seed), F.lit("draw"), *[F.col(c) for c in keys], F.col("member"), F.lit(i + 1))
        cols.append((centre + F.col("se")[i] * z).alias(f"beta{i + 1}"))
    return members.select(*keys, F.col("member").cast("int").alias("member"), *cols, "sigma")


def fitted_probabilities(
    training: DataFrame, fit: DataFrame, keys: Sequence[str] = ("site_id",), features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """In-sample probability and response residual of every training row of ``ok`` groups."""
    keys = list(keys)
    ok = fit.where(F.col("status") == STATUS_OK).select(*keys, "beta")
    p = inverse_logit(linear_predictor(F.col("beta"), features))
    return (
        training.join(ok, keys)
        .select(*keys, "datetime", "label", p.alias("probability"))
        .withColumn("residual", F.col("label") - F.col("probability"))
    )


def residual_sigma(fit: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Process-noise scale per ``ok`` group: sd and mean of the response residuals."""
    return fit.where(F.col("status") == STATUS_OK).select(*keys, "n", "sigma", "mean_residual")


def _training_sql() -> str:
    from limnocast.operators.observations import LABEL_SERIES_SQL
    from limnocast.operators.weather import DAILY_WEATHER_FEATURES_SQL

    return f"""
WITH l AS ({LABEL_SERIES_SQL}), f AS ({DAILY_WEATHER_FEATURES_SQL})
SELECT l.site_id, l.datetime, l.label, f.cumul_wind, f.longwave, f.high_rad, f.air_temperature
FROM l JOIN f ON l.site_id = f.site_id AND l.datetime = f.datetime
WHERE l.datetime < DATE '2025-01-01' AND l.label IS NOT NULL AND f.air_temperature IS NOT NULL
  AND f.northward_wind IS NOT NULL AND f.eastward_wind IS NOT NULL AND f.shortwave IS NOT NULL
  AND f.longwave IS NOT NULL
"""


TRAINING_TABLE_SQL = _training_sql()
