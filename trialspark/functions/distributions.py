"""Tail probabilities and quantiles of Student's t and Fisher's F distributions.

Tail probabilities are Spark column expressions: the regularised incomplete beta function is
called inside the JVM through ``reflect`` on Apache Commons Math, which ships with Spark, so
the p-value of a test stays in generated code.

Quantiles need an inversion that no built-in provides.  They are only ever taken on aggregated
rows (one per test), so a vectorised pandas UDF over a few rows does the work.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from trialspark.session import ship_package

_BETA_CLASS = "org.apache.commons.math3.special.Beta"


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b) evaluated in the JVM; null when any argument is null or out of range."""
    x, a, b = x.cast("double"), a.cast("double"), b.cast("double")
    ok = x.isNotNull() & a.isNotNull() & b.isNotNull() & (a > 0) & (b > 0) & x.between(0.0, 1.0)
    value = F.reflect(F.lit(_BETA_CLASS), F.lit("regularizedBeta"), x, a, b).cast("double")
    return F.when(ok, value)


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t: ``I(df / (df + t^2); df/2, 1/2)``."""
    df = df.cast("double")
    return regularized_beta(F.try_divide(df, df + t * t), df / 2.0, F.lit(0.5))


def f_upper_p(f: Column, d1: Column, d2: Column) -> Column:
    """Upper tail ``P(F > f)`` on (d1, d2) degrees of freedom: ``I(d2 / (d2 + d1 f); d2/2, d1/2)``."""
    d1, d2 = d1.cast("double"), d2.cast("double")
    return regularized_beta(F.try_divide(d2, d2 + d1 * f), d2 / 2.0, d1 / 2.0)


# --------------------------------------------------------------------------------------------
# Quantiles, by inverting the regularised incomplete beta function
# --------------------------------------------------------------------------------------------

def _beta_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz evaluation)."""
    tiny, eps = 1e-300, 1e-15
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        h *= step
        if abs(step - 1.0) < eps:
            break
    return h


def incomplete_beta(x: float, a: float, b: float) -> float:
    """Regularised incomplete beta I_x(a, b) in plain Python."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_fraction(b, a, 1.0 - x) / b


def inverse_incomplete_beta(p: float, a: float, b: float) -> float:
    """The x in [0, 1] with I_x(a, b) = p, by bisection (the function is increasing in x)."""
    lo, hi = 0.0, 1.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if incomplete_beta(mid, a, b) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-17:
            break
    return 0.5 * (lo + hi)


def t_quantile_value(p: float, df: float) -> float:
    """Quantile of Student's t on ``df`` degrees of freedom."""
    if p is None or df is None or not (0.0 < p < 1.0) or not df > 0:
        return float("nan")
    if p == 0.5:
        return 0.0
    tail = 2.0 * min(p, 1.0 - p)
    x = inverse_incomplete_beta(tail, df / 2.0, 0.5)
    t = math.sqrt(df * (1.0 / x - 1.0)) if x > 0 else float("inf")
    return t if p > 0.5 else -t


def f_quantile_value(p: float, d1: float, d2: float) -> float:
    """Quantile of Fisher's F on (d1, d2) degrees of freedom."""
    if p is None or d1 is None or d2 is None or not (0.0 < p < 1.0) or not (d1 > 0 and d2 > 0):
        return float("nan")
    x = inverse_incomplete_beta(p, d1 / 2.0, d2 / 2.0)
    return d2 * x / (d1 * (1.0 - x)) if x < 1.0 else float("inf")


def _nan_to_none(series: pd.Series) -> pd.Series:
    return series.astype("float64")


@pandas_udf(DoubleType())
def _t_quantile_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    return _nan_to_none(pd.Series([t_quantile_value(a, b) for a, b in zip(p, df)]))


@pandas_udf(DoubleType())
def _f_quantile_udf(p: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _nan_to_none(pd.Series([f_quantile_value(a, b, c) for a, b, c in zip(p, d1, d2)]))


def t_quantile(p: Column, df: Column) -> Column:
    """Student's t quantile; null when the arguments are null or out of range."""
    ship_package()
    q = _t_quantile_udf(p.cast("double"), df.cast("double"))
    return F.when(~F.isnan(q), q)


def f_quantile(p: Column, d1: Column, d2: Column) -> Column:
    """Fisher's F quantile; null when the arguments are null or out of range."""
    ship_package()
    q = _f_quantile_udf(p.cast("double"), d1.cast("double"), d2.cast("double"))
    return F.when(~F.isnan(q), q)
