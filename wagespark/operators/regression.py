"""Least squares with heteroskedasticity-robust (HC3) errors, for many groups.

A fit is two aggregation passes over the data, both combined on the map
side, so one group can hold any share of the rows:

* pass 1 sums the cross-products ``X'X`` and ``X'y`` per group; a small
  Python step solves each group's ``k x k`` system (``G = (X'X)^+``,
  ``b = G X'y``);
* pass 2 joins each row to its group's model and sums the HC3 "meat"
  ``sum x x' e^2 / (1 - h)^2`` with ``h = x'Gx``, the residual sums of
  squares, and the sums the Breusch-Pagan auxiliary regression needs
  (``sum e^2``, ``sum e^4``, ``sum e^2 x``).

The result is a model table with one row per group. Every later report
(coefficients, intervals, peaks, curves, residual tests) is a column
expression over that table, so it serves one pooled model or thousands of
group models alike.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.distributions import chi2_upper_tail
from .util import materialize

# The solve and finishing steps run in Python workers. Shipping this module
# by value lets workers run them without the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INTERCEPT = "intercept"
# Constant group column that lets a pooled fit share the grouped code path.
ALL = "__all"
# Leverage this close to 1 makes the HC3 weight undefined.
LEVERAGE_ONE = 1e-10
# Groups whose models are broadcast to the rows; above this, a shuffle join.
MAX_BROADCAST_MODELS = 100_000


def _pairs(k: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(k) for j in range(i, k)]


def design(terms: list[str]) -> list[Column]:
    return [F.lit(1.0)] + [F.col(t).cast("double") for t in terms]


def complete_rows(df: DataFrame, label: str, terms: list[str]) -> DataFrame:
    """Rows with every model variable present and finite."""
    cond = None
    for c in [label, *terms]:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def _full(upper: np.ndarray, k: int) -> np.ndarray:
    m = np.zeros((k, k))
    for idx, (i, j) in enumerate(_pairs(k)):
        m[i, j] = m[j, i] = upper[idx]
    return m


def solve_normal_equations(xtx: np.ndarray) -> tuple[np.ndarray, int]:
    """Pseudo-inverse ``G`` of ``X'X`` and the rank of ``X``.

    The rank is read from the matrix scaled to unit diagonal, which removes
    the effect of the terms' units. A full-rank system is inverted in that
    scaling; a short-rank one gets the pseudo-inverse of the unscaled
    matrix, whose solution is the minimum-norm one. Terms that are 0
    throughout get zeros and leave the others as they are.
    """
    k = xtx.shape[0]
    used = np.diag(xtx) > 0
    if not used.all() and used.any():
        g = np.zeros((k, k))
        g[np.ix_(used, used)], rank = solve_normal_equations(xtx[np.ix_(used, used)])
        return g, rank
    d = np.sqrt(np.clip(np.diag(xtx), 0.0, None))
    d[d == 0] = 1.0
    scaled = xtx / np.outer(d, d)
    w = np.linalg.eigvalsh(scaled)
    tol = max(w.max(), 0.0) * k * np.finfo(float).eps * 100
    rank = int((w > tol).sum())
    if rank == k:
        return np.linalg.inv(scaled) / np.outer(d, d), rank
    vals, vecs = np.linalg.eigh(xtx)
    keep = np.argsort(vals)[::-1][:rank]
    g = (vecs[:, keep] / vals[keep]) @ vecs[:, keep].T
    return g, rank


def _solve_batches(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            betas, gs, ranks = [], [], []
            for xtx_u, xty in zip(pdf["xtx"], pdf["xty"]):
                g, rank = solve_normal_equations(_full(np.asarray(xtx_u, float), k))
                betas.append((g @ np.asarray(xty, float)).tolist())
                gs.append(g.reshape(-1).tolist())
                ranks.append(rank)
            out = pdf.drop(columns=["xtx", "xty"])
            out["beta"] = betas
            out["xtx_pinv"] = gs
            out["rank"] = np.asarray(ranks, dtype="int32")
            yield out
    return run


def moments(df: DataFrame, label: str, terms: list[str],
            by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Pass 1: per group ``n``, ``X'X`` (upper triangle), ``X'y`` and mean of y."""
    xs = design(terms)
    y = F.col(label).cast("double")
    k = len(xs)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy")]
    aggs += [F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}") for i, j in _pairs(k)]
    aggs += [F.sum(xs[i] * y).alias(f"xy_{i}") for i in range(k)]
    sums = complete_rows(df, label, terms).groupBy(*by).agg(*aggs)
    return sums.select(
        *by, "n", (F.col("sy") / F.col("n")).alias("ybar"),
        F.array(*[F.col(f"xx_{i}_{j}") for i, j in _pairs(k)]).alias("xtx"),
        F.array(*[F.col(f"xy_{i}") for i in range(k)]).alias("xty"))


def fit_ols(df: DataFrame, label: str, terms: list[str],
            by: list[str] | tuple[str, ...] = (), min_rows: int = 0) -> DataFrame:
    """Least-squares coefficients per group (pass 1 and the solve).

    Returns ``by``, ``terms``, ``n``, ``ybar``, ``beta``, ``xtx_pinv``
    (row-major ``G``) and ``rank``. Groups with ``n < min_rows`` are dropped.
    """
    k = len(terms) + 1
    m = moments(df, label, terms, by)
    if min_rows:
        m = m.where(F.col("n") >= min_rows)
    key_fields = [f for f in m.schema.fields if f.name in by]
    schema = T.StructType(key_fields + [
        T.StructField("n", T.LongType()),
        T.StructField("ybar", T.DoubleType()),
        T.StructField("beta", T.ArrayType(T.DoubleType())),
        T.StructField("xtx_pinv", T.ArrayType(T.DoubleType())),
        T.StructField("rank", T.IntegerType()),
    ])
    solved = m.mapInPandas(_solve_batches(k), schema)
    return materialize(solved.withColumn(
        "terms", F.array(*[F.lit(t) for t in [INTERCEPT, *terms]])))


def attach_models(df: DataFrame, models: DataFrame, by: list[str] | tuple[str, ...],
                  columns: list[str]) -> DataFrame:
    """Rows joined to their group's model columns.

    A pooled model is one row and is attached as literals. Group models are
    broadcast when their number is under :data:`MAX_BROADCAST_MODELS`
    (counted, not assumed), else joined with a shuffle.
    """
    if not by:
        row = models.select(*columns).first()
        if row is None:
            return df.limit(0).select(df.columns + [F.lit(None).alias(c) for c in columns])
        lits = {c: F.lit(row[c]) if not isinstance(row[c], list)
                else F.array(*[F.lit(v) for v in row[c]]) for c in columns}
        return df.withColumns(lits)
    right = models.select(*[F.col(b).alias("__m_" + b) for b in by], *columns)
    if models.limit(MAX_BROADCAST_MODELS + 1).count() <= MAX_BROADCAST_MODELS:
        right = F.broadcast(right)
    cond = None
    for b in by:
        c = df[b].eqNullSafe(right["__m_" + b])
        cond = c if cond is None else cond & c
    return df.join(right, cond, "inner").drop(*["__m_" + b for b in by])


def fitted_value(k: int) -> Column:
    xs = [F.lit(1.0)] + [F.col(f"__x{i}") for i in range(1, k)]
    out = None
    for i in range(k):
        term = F.col("beta")[i] * xs[i]
        out = term if out is None else out + term
    return out


def leverage(k: int) -> Column:
    xs = [F.lit(1.0)] + [F.col(f"__x{i}") for i in range(1, k)]
    out = None
    for i in range(k):
        for j in range(k):
            term = F.col("xtx_pinv")[i * k + j] * xs[i] * xs[j]
            out = term if out is None else out + term
    return out


def score(df: DataFrame, models: DataFrame, label: str, terms: list[str],
          by: list[str] | tuple[str, ...] = (), keep: list[str] | None = None) -> DataFrame:
    """Per estimation row: observed, fitted, residual and leverage.

    Only rows the fit used (complete rows of groups that have a model)
    appear. ``keep`` lists input columns to carry along.
    """
    k = len(terms) + 1
    keep = list(keep or [])
    rows = complete_rows(df, label, terms).select(
        *dict.fromkeys([*by, *keep]),
        F.col(label).cast("double").alias("observed"),
        *[F.col(t).cast("double").alias(f"__x{i + 1}") for i, t in enumerate(terms)])
    joined = attach_models(rows, models, by, ["beta", "xtx_pinv", "ybar"])
    return (joined
            .withColumn("fitted", fitted_value(k))
            .withColumn("residual", F.col("observed") - F.col("fitted"))
            .withColumn("leverage", leverage(k)))


def _finish_batches(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            covs, bp_lm = [], []
            for row in pdf.itertuples(index=False):
                g = np.asarray(row.xtx_pinv, float).reshape(k, k)
                meat = _full(np.asarray(row.meat, float), k)
                ok = row.n > row.rank and row.hmax < 1.0 - LEVERAGE_ONE
                covs.append((g @ meat @ g).reshape(-1).tolist() if ok else None)
                # Breusch-Pagan: regress u = e^2 on X, reusing G.
                ux = np.asarray(row.ux, float)
                ubar = ux[0] / row.n
                beta_u = g @ ux
                tss = row.uu - row.n * ubar * ubar
                ess = float(beta_u @ ux) - row.n * ubar * ubar
                bp_lm.append(row.n * ess / tss if tss > 0 else None)
            out = pdf.drop(columns=["meat", "ux", "uu", "hmax"])
            out["cov"] = covs
            out["bp_lm"] = pd.array(bp_lm, dtype="Float64")
            yield out
    return run


def hc3(df: DataFrame, models: DataFrame, label: str, terms: list[str],
        by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Pass 2: robust covariance, fit statistics and Breusch-Pagan per group.

    Adds to the model table ``cov`` (row-major ``V``), ``std_error``,
    ``sse``, ``sst``, ``r_squared``, ``adj_r_squared``, ``bp_lm``, ``bp_df``
    and ``bp_p_value``.
    """
    k = len(terms) + 1
    by = list(by)
    pooled = not by
    if pooled:
        df, models, by = df.withColumn(ALL, F.lit(0)), models.withColumn(ALL, F.lit(0)), [ALL]
    scored = score(df, models, label, terms, by)
    xs = [F.lit(1.0)] + [F.col(f"__x{i}") for i in range(1, k)]
    e2 = F.col("residual") * F.col("residual")
    # A row that alone decides a coefficient has leverage 1; its group gets no errors below.
    weight = F.try_divide(e2, (F.lit(1.0) - F.col("leverage")) * (F.lit(1.0) - F.col("leverage")))
    dev = F.col("observed") - F.col("ybar")
    aggs = [F.sum(weight * xs[i] * xs[j]).alias(f"m_{i}_{j}") for i, j in _pairs(k)]
    aggs += [F.sum(e2 * xs[i]).alias(f"ux_{i}") for i in range(k)]
    aggs += [F.sum(e2).alias("sse"), F.sum(dev * dev).alias("sst"),
             F.sum(e2 * e2).alias("uu"), F.max("leverage").alias("hmax")]
    sums = scored.groupBy(*by).agg(*aggs).select(
        *by, "sse", "sst", "uu", "hmax",
        F.array(*[F.col(f"m_{i}_{j}") for i, j in _pairs(k)]).alias("meat"),
        F.array(*[F.col(f"ux_{i}") for i in range(k)]).alias("ux"))
    cond = None
    for b in by:
        c = models[b].eqNullSafe(sums[b])
        cond = c if cond is None else cond & c
    joined = models.join(sums, cond, "inner").drop(*[sums[b] for b in by])
    key_fields = [f for f in models.schema.fields]
    schema = T.StructType(key_fields + [
        T.StructField("sse", T.DoubleType()),
        T.StructField("sst", T.DoubleType()),
        T.StructField("cov", T.ArrayType(T.DoubleType())),
        T.StructField("bp_lm", T.DoubleType()),
    ])
    ordered = joined.select(*[f.name for f in key_fields], "sse", "sst", "uu", "hmax",
                            "meat", "ux")
    done = ordered.mapInPandas(_finish_batches(k), schema)
    n = F.col("n").cast("double")
    r2 = F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst"))
    adj = F.when((F.col("n") - F.col("rank")) > 0,
                 F.lit(1.0) - (F.lit(1.0) - r2) * (n - 1) / (n - F.col("rank")))
    std = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                      lambda i: F.sqrt(F.col("cov")[i * k + i]))
    out = done.withColumns({
        "std_error": F.when(F.col("cov").isNotNull(), std),
        "r_squared": r2,
        "adj_r_squared": adj,
        "bp_df": (F.col("rank") - 1).cast("int"),
    }).withColumn("bp_p_value", chi2_upper_tail(F.col("bp_lm"), F.col("bp_df")))
    out = materialize(out)
    return out.drop(ALL) if pooled else out


def fit_robust(df: DataFrame, label: str, terms: list[str],
               by: list[str] | tuple[str, ...] = (), min_rows: int = 0) -> DataFrame:
    """Both passes: the complete model table."""
    models = fit_ols(df, label, terms, by, min_rows=min_rows)
    return hc3(df, models, label, terms, by)
