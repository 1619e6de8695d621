"""Distribution functions as Spark column expressions.

Spark SQL has no ``erf``. Spark ships Apache Commons Math, so the special
functions are called in the JVM through ``reflect``; no Python runs per row.
``reflect`` returns text, which is cast back to double (Java prints doubles
so that they read back exactly).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"
SQRT2 = math.sqrt(2.0)


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def erfc(x: Column) -> Column:
    """Complementary error function; NULL for NULL input."""
    return F.when(x.isNotNull(), _call(_ERF, "erfc", x))


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided normal p-value, ``erfc(|z| / sqrt 2)``."""
    return erfc(F.abs(z) / F.lit(SQRT2))


def normal_cdf(x: Column) -> Column:
    """Standard normal CDF, accurate in both tails."""
    return F.lit(0.5) * erfc(-x / F.lit(SQRT2))


def normal_ppf(p: Column) -> Column:
    """Inverse standard normal CDF for ``0 < p < 1``.

    Uses the inverse complementary error function of the smaller tail, so
    that small probabilities keep their precision.
    """
    lower = F.least(p, F.lit(1.0) - p)
    z = -F.lit(SQRT2) * _call(_ERF, "erfcInv", F.lit(2.0) * lower)
    return F.when((p > 0) & (p < 1), F.when(p <= 0.5, z).otherwise(-z))


def chi2_upper_tail(x: Column, df: Column) -> Column:
    """Upper tail of the chi-square distribution with ``df`` degrees of freedom."""
    return F.when(x.isNotNull() & (df > 0) & (x >= 0),
                  _call(_GAMMA, "regularizedGammaQ", df / F.lit(2.0), x / F.lit(2.0)))


def normal_density(x: Column, mu: Column, sd: Column) -> Column:
    """Normal density; NULL when ``sd`` is NULL or 0."""
    zz = (x - mu) / sd
    return F.when(sd.isNotNull() & (sd != 0),
                  F.exp(-zz * zz / F.lit(2.0)) / (sd * F.lit(math.sqrt(2.0 * math.pi))))
