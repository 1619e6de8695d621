"""Probit model by maximum likelihood: the chance of a yes as the normal distribution of a linear index.

Rows with equal terms count as one pattern with its number of rows and of yeses, which loses nothing
and leaves little to read where terms have few values. Each Newton step is one
aggregation of gradient and curvature over the patterns.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.distributions import normal_cdf, normal_density
from .regression import complete_rows
from .util import materialize

MAX_STEPS = 60
# Below this index the distribution function is too small for a double; series take over.
FAR_BELOW = -35.0


def inverse_mills(index: Column) -> Column:
    """Density over distribution function of the standard normal distribution."""
    near = F.greatest(index, F.lit(FAR_BELOW))
    far = -index - 1 / F.least(index, F.lit(FAR_BELOW))
    return F.when(index < FAR_BELOW, far).otherwise(normal_density(near, F.lit(0.0), F.lit(1.0)) / normal_cdf(near))


def log_normal_cdf(index: Column) -> Column:
    far = -index * index / 2 - F.log(-F.least(index, F.lit(FAR_BELOW)) * math.sqrt(2 * math.pi))
    return F.when(index < FAR_BELOW, far).otherwise(F.log(normal_cdf(F.greatest(index, F.lit(FAR_BELOW)))))


def linear_index(terms: list[str], beta: list[float]) -> Column:
    return reduce(lambda total, pair: total + F.lit(pair[1]) * F.col(pair[0]), zip(terms, beta[1:]), F.lit(beta[0]))


def fit_probit(df: DataFrame, label: str, terms: list[str]) -> tuple[int, list[float]]:
    """Rows used, and the coefficients (intercept first) with the greatest likelihood of ``label`` (0 or 1).

    Rows with a null or NaN variable are left out. Without a greatest likelihood, as when all
    labels are equal or the terms tell them apart without error, a ``ValueError`` is raised. A term
    that never varies gets the coefficient 0.
    """
    rows = complete_rows(df, label, terms)
    patterns = materialize(rows.groupBy(*[F.col(t).cast("double").alias(t) for t in terms]).agg(
        F.count("*").cast("double").alias("rows"), F.sum(F.col(label).cast("double")).alias("yes")))
    n = F.sum("rows")
    stats = patterns.agg(n.alias("n"), F.sum("yes").alias("yes"), *[
        (F.sum(F.col("rows") * F.col(t)) / n).alias(f"mean_{i}") for i, t in enumerate(terms)]).first()
    if not stats["n"] or stats["yes"] in (0, stats["n"]):
        raise ValueError("a probit model needs rows of both kinds")
    means = np.array([stats[f"mean_{i}"] for i in range(len(terms))])
    spread = patterns.agg(*[F.sqrt(F.sum(F.col("rows") * (F.col(t) - float(m)) ** 2) / n) for t, m in zip(terms, means)]).first()
    scales = np.array([s or 1.0 for s in spread])
    scaled = patterns.select("rows", "yes", *[((F.col(t) - float(m)) / float(s)).alias(f"x{i}")
                                              for i, (t, m, s) in enumerate(zip(terms, means, scales), 1)])
    at, step, best = np.zeros(len(terms) + 1), np.zeros(len(terms) + 1), -np.inf
    for _ in range(MAX_STEPS):
        likelihood, slope, curve = _measure(scaled, at + step)
        if likelihood < best - 1e-12 * abs(best):
            step = step / 2
            continue
        at, best = at + step, likelihood
        fixed = np.diag(curve) <= 0
        step = np.linalg.solve(curve + np.diag(fixed * 1.0), np.where(fixed, 0.0, slope))
        if np.abs(step).max() < 1e-11:
            slopes = at[1:] / scales
            return int(stats["n"]), [float(at[0] - slopes @ means), *slopes.tolist()]
        if np.abs(at).max() > 1e3:
            break
    raise ValueError("the terms tell the two kinds of rows apart without error; no probit model exists")


def _measure(patterns: DataFrame, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean log likelihood, its slope, and its curvature with the sign turned."""
    k = len(beta)
    terms = [f"x{i}" for i in range(1, k)]
    xs = [F.lit(1.0), *map(F.col, terms)]
    up, down = inverse_mills(F.col("z")), inverse_mills(-F.col("z"))
    yes, no = F.col("yes"), F.col("rows") - F.col("yes")
    rows = (patterns.withColumn("z", linear_index(terms, beta.tolist())).withColumns({"up": up, "down": down})
            .withColumns({"pull": yes * F.col("up") - no * F.col("down"),
                          "bend": yes * F.col("up") * (F.col("up") + F.col("z"))
                          + no * F.col("down") * (F.col("down") - F.col("z")),
                          "fit": yes * log_normal_cdf(F.col("z")) + no * log_normal_cdf(-F.col("z"))}))
    n = F.sum("rows")
    sums = rows.agg((F.sum("fit") / n).alias("fit"), *[(F.sum(F.col("pull") * x) / n).alias(f"g{i}") for i, x in enumerate(xs)],
                    *[(F.sum(F.col("bend") * xs[i] * xs[j]) / n).alias(f"h{i}_{j}") for i in range(k) for j in range(i, k)]).first()
    curve = np.array([[sums[f"h{min(i, j)}_{max(i, j)}"] for j in range(k)] for i in range(k)])
    return sums["fit"], np.array([sums[f"g{i}"] for i in range(k)]), curve
