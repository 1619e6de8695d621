"""Residual diagnostics of a fitted model.

* Samples are taken in the order of a seeded hash of a unique row key, so
  the same seed and input give the same rows whatever the partitioning; the
  top of that order is a distributed top-k, never a full sort.
* Global positions of sorted residuals (for Q-Q points) come from ranges of
  residuals, one task each, so no task sorts all of them.
* The Shapiro-Wilk statistic follows Royston's approximation (1992, 1995)
  on a sample of at most 5,000 residuals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.distributions import normal_cdf, normal_ppf
from .quantiles import kth_smallest
from .ranks import running_totals


def hash_order(key: list[str], seed: int) -> Column:
    """Seeded hash of the key, cut to 53 bits so it compares exactly as a double."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), 11)


def seeded_sample(df: DataFrame, key: list[str], n: int, seed: int = 0,
                  by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """``min(n, rows)`` rows in seeded hash order of the unique ``key``.

    Pooled, this is a distributed top-k. Per group, each group's threshold
    is the ``n``-th smallest hash (an exact selection that never gathers a
    group), and rows at or below it are kept.
    """
    if not by:
        return (df.withColumn("__h", hash_order(key, seed))
                .orderBy("__h", *key).limit(n).drop("__h"))
    hashed = df.withColumn("__h", hash_order(key, seed).cast("double"))
    cut = kth_smallest(hashed, "__h", n, by=by).select(*by, F.col("value").alias("__cut"))
    cond = None
    for b in by:
        c = hashed[b].eqNullSafe(cut[b])
        cond = c if cond is None else cond & c
    return (hashed.join(cut, cond).where(F.col("__h") <= F.col("__cut"))
            .drop(*[cut[b] for b in by]).drop("__h", "__cut"))


def global_positions(df: DataFrame, column: str, tie_key: list[str]) -> DataFrame:
    """Add ``position`` (1..n), the rank of ``column`` ascending, ties by key."""
    counted = running_totals(df.withColumn("__one", F.lit(1)), [column, *tie_key], {"position": "__one"})
    return counted.select(*df.columns, (F.col("position") + 1).alias("position"))


def qq_points(scored: DataFrame, key: list[str], column: str = "residual") -> DataFrame:
    """Sorted residuals against normal quantiles at Filliben's positions."""
    n = scored.count()
    ranked = global_positions(scored.select(*key, column), column, key)
    i = F.col("position").cast("double")
    m_last = 0.5 ** (1.0 / n) if n else None
    m = (F.when(F.col("position") == n, F.lit(m_last))
         .when(F.col("position") == 1, F.lit(1.0 - m_last) if n else F.lit(None))
         .otherwise((i - F.lit(0.3175)) / F.lit(n + 0.365)))
    return ranked.select("position", F.col(column).alias("residual"),
                         normal_ppf(m).alias("theoretical"))


def qq_line(points: DataFrame) -> DataFrame:
    return points.agg(F.regr_slope("residual", "theoretical").alias("slope"),
                      F.regr_intercept("residual", "theoretical").alias("intercept"),
                      F.corr("residual", "theoretical").alias("r"))


# Royston's polynomial corrections for the two largest coefficients, in
# powers of u = 1 / sqrt(n) from u^1 to u^5.
SW_LAST = [0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
SW_SECOND_LAST = [0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
# Mean and log standard deviation of ln(1 - W), as polynomials in ln n.
SW_MU = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_LOG_SIGMA = [-0.4803, -0.082676, 0.0030302]
SW_MIN_N = 12
SW_MAX_N = 5000


def _poly_col(x: Column, coeffs: list[float], start: int = 0) -> Column:
    out = None
    for i, c in enumerate(coeffs):
        term = F.lit(c) * F.pow(x, F.lit(float(i + start)))
        out = term if out is None else out + term
    return out


def shapiro_wilk(sample: DataFrame, column: str = "residual",
                 by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """W and p-value of Royston's Shapiro-Wilk test, per group.

    ``sample`` holds at most 5,000 values per group (see
    :func:`seeded_sample`); each group is ranked by a window over its own
    sample. Groups with fewer than 12 values get NULL statistics. Returns
    ``by``, ``sample_size``, ``w`` and ``p_value``.
    """
    keys = list(by)
    pooled = not keys
    if pooled:
        sample, keys = sample.withColumn("__all", F.lit(0)), ["__all"]
    x = sample.select(*keys, F.col(column).cast("double").alias("x"))
    group = Window.partitionBy(*keys)
    ranked = (x.withColumn("i", F.row_number().over(group.orderBy("x")))
              .withColumn("n", F.count(F.lit(1)).over(group)))
    with_m = ranked.withColumn(
        "m", normal_ppf((F.col("i") - F.lit(0.375)) / (F.col("n") + F.lit(0.25))))
    stats = with_m.groupBy(*keys).agg(
        F.max("n").alias("n"), F.sum(F.col("m") * F.col("m")).alias("S"),
        F.max(F.when(F.col("i") == F.col("n"), F.col("m"))).alias("mn"),
        F.max(F.when(F.col("i") == F.col("n") - 1, F.col("m"))).alias("mn1"),
        F.avg("x").alias("xbar"))
    u = F.lit(1.0) / F.sqrt(F.col("n").cast("double"))
    a_n = F.try_divide(F.col("mn"), F.sqrt("S")) + _poly_col(u, SW_LAST, 1)
    a_n1 = F.try_divide(F.col("mn1"), F.sqrt("S")) + _poly_col(u, SW_SECOND_LAST, 1)
    stats = stats.withColumns({"a_n": a_n, "a_n1": a_n1}).withColumn(
        "phi", F.try_divide(
            F.col("S") - 2 * F.col("mn") * F.col("mn") - 2 * F.col("mn1") * F.col("mn1"),
            F.lit(1.0) - 2 * F.col("a_n") * F.col("a_n") - 2 * F.col("a_n1") * F.col("a_n1")))
    joined = with_m.drop("n").join(stats, keys)
    a = (F.when(F.col("i") == F.col("n"), F.col("a_n"))
         .when(F.col("i") == F.col("n") - 1, F.col("a_n1"))
         .when(F.col("i") == 1, -F.col("a_n")).when(F.col("i") == 2, -F.col("a_n1"))
         .otherwise(F.try_divide(F.col("m"), F.sqrt("phi"))))
    dev = F.col("x") - F.col("xbar")
    agg = joined.groupBy(*keys).agg(F.max("n").alias("n"), F.sum(a * F.col("x")).alias("num"),
                                    F.sum(dev * dev).alias("den"))
    ok = F.col("n").between(SW_MIN_N, SW_MAX_N) & (F.col("den") > 0)
    w = F.when(ok, F.col("num") * F.col("num") / F.col("den"))
    ln_n = F.log(F.col("n").cast("double"))
    z = (F.log(F.lit(1.0) - F.col("w")) - _poly_col(ln_n, SW_MU)) / F.exp(
        _poly_col(ln_n, SW_LOG_SIGMA))
    out = (agg.select(*keys, "n", F.col("n").cast("bigint").alias("sample_size"),
                      w.alias("w"))
           .withColumn("p_value", F.when(F.col("w") < 1, normal_cdf(-z))
                       .when(F.col("w") >= 1, F.lit(1.0)))
           .drop("n"))
    return out.drop("__all") if pooled else out


def prediction_bounds(scored: DataFrame) -> DataFrame:
    return scored.agg(F.min(F.least("fitted", "observed")).alias("lower"),
                      F.max(F.greatest("fitted", "observed")).alias("upper"))
