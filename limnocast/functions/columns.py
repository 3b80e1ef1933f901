"""Column expressions shared by the operators.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so it
runs inside whole-stage code generation with no Python on the hot path.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

TWO_POW_52 = float(2**52)
INV_SQRT_PI = 1.0 / math.sqrt(math.pi)
INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; Spark's ``avg`` would otherwise propagate NaN."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def single_value(lo: Column, hi: Column) -> Column:
    """The one distinct non-NULL value when ``min == max``, else NULL."""
    return F.when(lo == hi, lo)


def keyed_uniform(*parts: ColumnOrName) -> Column:
    """Uniform (0, 1) draw that depends only on its key.

    The key is ``concat_ws('|', parts...)``; the first 13 hex digits of its MD5
    (52 bits) give ``(h + 0.5) / 2^52``.  The same key gives the same number on
    any partitioning, in any order and in any engine that has MD5.
    """
    key = F.concat_ws("|", *[_col(p).cast("string") for p in parts])
    h = F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("bigint")
    return (h.cast("double") + F.lit(0.5)) / F.lit(TWO_POW_52)


def keyed_normal(*parts: ColumnOrName) -> Column:
    """Standard normal draw from a key (Box-Muller on two keyed uniforms).

    Key columns must not be NULL: ``concat_ws`` would skip them silently.
    """
    ua = keyed_uniform(*parts, F.lit("a"))
    ub = keyed_uniform(*parts, F.lit("b"))
    return F.sqrt(F.lit(-2.0) * F.log(ua)) * F.cos(F.lit(2.0 * math.pi) * ub)


def inverse_logit(eta: ColumnOrName) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(eta)))


def clamp01(c: ColumnOrName) -> Column:
    """Clamp to [0, 1]; NULL stays NULL (``least``/``greatest`` alone would not)."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), c))
    )


def normal_pdf(z: ColumnOrName) -> Column:
    z = _col(z)
    return F.lit(INV_SQRT_2PI) * F.exp(F.lit(-0.5) * z * z)


# Coefficients of Hart's double-precision rational approximation of the
# standard normal distribution function, as published by West (2005),
# "Better approximations to cumulative normal functions": numerator of the
# central branch (highest power first), then the denominator, then the
# continued-fraction tail.
_HART_NUM = (
    3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
    112.079291497871, 221.213596169931, 220.206867912376,
)
_HART_DEN = (
    8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
    296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752,
)
_HART_SWITCH = 7.07106781186547
_HART_TAIL_SHIFT = 0.65
_SQRT_2PI = 2.506628274631


def _horner(coeffs: tuple[float, ...], x: Column) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_cdf(z: ColumnOrName) -> Column:
    """Standard normal distribution function, absolute error below 1e-15.

    Spark SQL has no ``erf``; this is Hart's rational approximation, written
    with column arithmetic only.
    """
    z = _col(z)
    a = F.abs(z)
    e = F.exp(F.lit(-0.5) * a * a)
    central = e * _horner(_HART_NUM, a) / _horner(_HART_DEN, a)
    tail_den = a + F.lit(_HART_TAIL_SHIFT)
    for k in (4.0, 3.0, 2.0, 1.0):
        tail_den = a + F.lit(k) / tail_den
    tail = e / tail_den / F.lit(_SQRT_2PI)
    lower = F.when(a > F.lit(37.0), F.lit(0.0)).when(a < F.lit(_HART_SWITCH), central).otherwise(tail)
    return F.when(z > 0, F.lit(1.0) - lower).otherwise(lower)


def crps_normal(y: ColumnOrName, mean: ColumnOrName, sd: ColumnOrName) -> Column:
    """Continuous ranked probability score of N(mean, sd) against outcome ``y``.

    Closed form of Gneiting and Raftery (2007):
    ``sd * (z * (2 Phi(z) - 1) + 2 phi(z) - 1/sqrt(pi))`` with ``z = (y - mean) / sd``.
    ``sd = 0`` gives ``|y - mean|``; NULL inputs or a negative ``sd`` give NULL.
    The branch comes before the division, so ANSI mode never divides by zero.
    """
    y, mean, sd = _col(y), _col(mean), _col(sd)
    safe_sd = F.when(sd > 0, sd).otherwise(F.lit(1.0))
    z = (y - mean) / safe_sd
    smooth = safe_sd * (
        z * (F.lit(2.0) * normal_cdf(z) - F.lit(1.0))
        + F.lit(2.0) * normal_pdf(z)
        - F.lit(INV_SQRT_PI)
    )
    return (
        F.when(y.isNull() | mean.isNull() | sd.isNull() | (sd < 0), F.lit(None).cast("double"))
        .when(sd == 0, F.abs(y - mean))
        .otherwise(smooth)
    )


def lookup(c: ColumnOrName, mapping: Mapping[str, object], value_type: str) -> Column:
    """Exact-match lookup from a small literal mapping; unknown keys give NULL."""
    if not mapping:
        return F.lit(None).cast(value_type)
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v).cast(value_type)])
    return F.try_element_at(F.create_map(*pairs), _col(c))


def mean_if_complete(x: ColumnOrName) -> Column:
    """Mean over a group, NULL if any value is NULL (R's ``mean`` without ``na.rm``)."""
    x = _col(x)
    return F.when(F.count(x) == F.count(F.lit(1)), F.avg(x))



def normal_cdf_sql(z: str) -> str:
    """The same normal distribution function as SQL text, for reference queries in other engines."""

    def horner(coeffs):
        acc = repr(coeffs[0])
        for c in coeffs[1:]:
            acc = f"({acc}) * abs({z}) + {c!r}"
        return acc

    e = f"exp(-0.5 * ({z}) * ({z}))"
    central = f"{e} * ({horner(_HART_NUM)}) / ({horner(_HART_DEN)})"
    tail_den = f"(abs({z}) + {_HART_TAIL_SHIFT!r})"
    for k in (4.0, 3.0, 2.0, 1.0):
        tail_den = f"(abs({z}) + {k!r} / {tail_den})"
    tail = f"{e} / {tail_den} / {_SQRT_2PI!r}"
    lower = (
        f"(CASE WHEN abs({z}) > 37.0 THEN 0.0 WHEN abs({z}) < {_HART_SWITCH!r} "
        f"THEN {central} ELSE {tail} END)"
    )
    return f"(CASE WHEN ({z}) > 0 THEN 1.0 - {lower} ELSE {lower} END)"


def crps_normal_sql(y: str, mean: str, sd: str) -> str:
    """SQL text of ``crps_normal``."""
    z = f"(({y}) - ({mean})) / ({sd})"
    pdf = f"({INV_SQRT_2PI!r} * exp(-0.5 * {z} * {z}))"
    smooth = f"({sd}) * ({z} * (2.0 * {normal_cdf_sql(z)} - 1.0) + 2.0 * {pdf} - {INV_SQRT_PI!r})"
    return (
        f"(CASE WHEN ({y}) IS NULL OR ({mean}) IS NULL OR ({sd}) IS NULL OR ({sd}) < 0 THEN NULL "
        f"WHEN ({sd}) = 0 THEN abs(({y}) - ({mean})) ELSE {smooth} END)"
    )
