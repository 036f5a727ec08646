"""Student's t distribution: CDF and quantile, plus Spark column wrappers.

Spark SQL has no t distribution.  The CDF uses the regularized incomplete beta
function (continued fraction, modified Lentz); the quantile inverts it by
bisection.  Both are evaluated inside Arrow-batched pandas UDFs on the small
tables of per-group degrees of freedom, never per raw row.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _betacf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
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
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(lbeta)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_cdf(t: float, df: float) -> float:
    """P(T <= t) for Student's t with ``df`` degrees of freedom."""
    if math.isnan(t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 1.0 if t > 0 else 0.0
    tail = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
    return 1.0 - tail if t > 0 else tail


def t_sf_two_sided(t: float, df: float) -> float:
    """Two-sided p-value of a t statistic."""
    if math.isnan(t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


@lru_cache(maxsize=4096)
def t_ppf(p: float, df: float) -> float:
    """Quantile of Student's t: the t with ``t_cdf(t, df) == p``."""
    if df <= 0 or not 0.0 < p < 1.0:
        return float("nan")
    if p == 0.5:
        return 0.0
    if p < 0.5:
        return -t_ppf(1.0 - p, df)
    lo, hi = 0.0, 1.0
    while t_cdf(hi, df) < p:
        hi *= 2.0
        if hi > 1e12:
            return float("inf")
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-14 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)


@F.pandas_udf(T.DoubleType())
def _t_quantile_udf(prob: pd.Series, df: pd.Series) -> pd.Series:
    out = np.full(len(df), np.nan)
    for i, (p, d) in enumerate(zip(prob.to_numpy(dtype=float), df.to_numpy(dtype=float))):
        if not (np.isnan(p) or np.isnan(d)) and d > 0:
            out[i] = t_ppf(float(p), float(d))
    return pd.Series(out)


@F.pandas_udf(T.DoubleType())
def _t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    out = np.full(len(df), np.nan)
    for i, (tv, d) in enumerate(zip(t.to_numpy(dtype=float), df.to_numpy(dtype=float))):
        if not (np.isnan(tv) or np.isnan(d)) and d > 0:
            out[i] = t_sf_two_sided(float(tv), float(d))
    return pd.Series(out)


def t_quantile(prob: Column | float, df: Column) -> Column:
    """Column of Student-t quantiles; null where ``df`` is null or not positive."""
    p = prob if isinstance(prob, Column) else F.lit(float(prob))
    d = df.cast(T.DoubleType())
    return F.when(d > 0, _t_quantile_udf(p.cast(T.DoubleType()), d))


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Column of two-sided p-values of t statistics; null where ``df`` is null or not positive."""
    d = df.cast(T.DoubleType())
    return F.when((d > 0) & t.isNotNull(), _t_two_sided_udf(t.cast(T.DoubleType()), d))
