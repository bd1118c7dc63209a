"""Standard normal distribution as Spark column expressions.

Spark has no ``erf``. The CDF uses Hart's double-precision rational
approximation as published by G. West, "Better approximations to cumulative
normal functions" (Wilmott, 2005), with a continued fraction in the far tail;
absolute error is below 1e-15 everywhere.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart's rational approximation, coefficients from the highest power down.
HART_P = (0.0352624965998911, 0.700383064443688, 6.37396220353165, 33.912866078383,
          112.079291497871, 221.213596169931, 220.206867912376)
HART_Q = (0.0883883476483184, 1.75566716318264, 16.064177579207, 86.7807322029461,
          296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752)
HART_SWITCH = 7.07106781186547  # below: rational form; above: continued fraction
TAIL_END = 37.0                 # beyond: the tail is 0 in double precision
SQRT_2PI = 2.506628274631
INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def _horner(x: Column, coeffs) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def norm_cdf(x: Column) -> Column:
    """``P(Z <= x)``; NULL in, NULL out."""
    a = F.abs(x)
    e = F.exp(-a * a / 2.0)
    rational = e * _horner(a, HART_P) / _horner(a, HART_Q)
    frac = e / (a + 1.0 / (a + 2.0 / (a + 3.0 / (a + 4.0 / (a + 0.65))))) / SQRT_2PI
    tail = F.when(a < HART_SWITCH, rational).when(a < TAIL_END, frac).otherwise(F.lit(0.0))
    return F.when(x > 0, 1.0 - tail).when(x <= 0, tail)


def norm_pdf(x: Column) -> Column:
    """Standard normal density."""
    return F.exp(-x * x / 2.0) * INV_SQRT_2PI


def norm_ppf(p: float) -> float:
    """Normal quantile, evaluated once on the driver as a literal."""
    return NormalDist().inv_cdf(p)


def norm_cdf_py(x: float) -> float:
    """The same approximation in plain Python (used to cross-check the column form)."""
    a = abs(x)
    e = math.exp(-a * a / 2.0)
    if a < HART_SWITCH:
        num = 0.0
        for c in HART_P:
            num = num * a + c
        den = 0.0
        for c in HART_Q:
            den = den * a + c
        t = e * num / den
    elif a < TAIL_END:
        t = e / (a + 1.0 / (a + 2.0 / (a + 3.0 / (a + 4.0 / (a + 0.65))))) / SQRT_2PI
    else:
        t = 0.0
    return 1.0 - t if x > 0 else t


def norm_cdf_np(x):
    """The same approximation vectorised over a NumPy array (NaN in, NaN out)."""
    import numpy as np

    x = np.asarray(x, dtype="float64")
    a = np.abs(x)
    e = np.exp(-a * a / 2.0)
    t, den = np.full_like(a, HART_P[0]), np.full_like(a, HART_Q[0])
    for series, coeffs in ((t, HART_P), (den, HART_Q)):
        for c in coeffs[1:]:
            series *= a
            series += c
    with np.errstate(invalid="ignore"):
        t *= e
        t /= den
    far = a >= HART_SWITCH
    if far.any():              # few values lie there, and only they need the continued fraction
        b = a[far]
        t[far] = np.where(b < TAIL_END, e[far] / (b + 1.0 / (b + 2.0 / (b + 3.0 / (b + 4.0 / (b + 0.65))))) / SQRT_2PI, 0.0)
    return np.where(x > 0, 1.0 - t, t)
