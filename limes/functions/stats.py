"""Distribution functions and formatting used on small result rows.

Spark and DuckDB have no ``erf`` and no Student-t distribution, so p-values
are computed here, on per-model rows after the distributed aggregation.
"""

from __future__ import annotations

import math

import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normal_two_sided_p(z: float) -> float:
    if z is None or not math.isfinite(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


def _normal_p_series(z: pd.Series) -> pd.Series:
    return z.map(lambda v: None if v is None or v != v else math.erfc(abs(v) / math.sqrt(2.0)))


def normal_p(z: Column) -> Column:
    """Two-sided normal p-value of a column of z statistics (Arrow-batched)."""
    return F.pandas_udf(_normal_p_series, "double")(z)


def _betacf(a: float, b: float, x: float) -> float:
    # Continued fraction for the regularised incomplete beta function (modified Lentz).
    tiny, eps = 1e-300, 1e-15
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
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc_regularized(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or not math.isfinite(t):
        return float("nan")
    return betainc_regularized(df / 2.0, 0.5, df / (df + t * t))


def f_upper_p(f: float, d1: float, d2: float) -> float:
    """Upper-tail probability of the F distribution."""
    if f is None or not math.isfinite(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    return betainc_regularized(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def corrected_p_values(tests: DataFrame, p: str) -> DataFrame:
    """Add ``p_holm`` (Holm 1979) and ``p_fdr`` (Benjamini and Hochberg 1995)
    to the rows of one family of tests; rows without a p-value are left out.

    Equal p-values get equal corrections. The windows span the family, which
    is a list of fits, not of observations.
    """
    c = F.col
    up, down = Window.orderBy(p), Window.orderBy(c(p).desc())
    t = tests.filter(c(p).isNotNull() & ~F.isnan(p)).withColumns({
        "_n": F.count(F.lit(1)).over(Window.partitionBy()), "_first": F.rank().over(up),
        "_last": F.count(F.lit(1)).over(up)})
    return t.withColumns({
        "p_holm": F.least(F.lit(1.0), F.max(c(p) * (c("_n") - c("_first") + 1)).over(up)),
        "p_fdr": F.least(F.lit(1.0), F.min(c(p) * (c("_n") / c("_last"))).over(down))}).drop("_n", "_first", "_last")


def stars(p: Column) -> Column:
    """Significance stars: + below 0.1, * below 0.05, ** below 0.01, *** below 0.001."""
    return (F.when(p < 0.001, "***").when(p < 0.01, "**").when(p < 0.05, "*").when(p < 0.1, "+")
            .otherwise(""))


def one_decimal(x: Column) -> Column:
    """Round half-even to one decimal and format with exactly one decimal."""
    return F.format_number(F.bround(x, 1), 1)
