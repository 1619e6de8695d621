"""Regression lines through quantiles instead of the mean, with a proven error bound.

A quantile's line has the least mean loss, where a residual ``e`` costs ``q * e`` above the line
and ``(q - 1) * e`` below it. The loss has a kink at 0, so it is rounded off over a
``width`` around the line, by a logistic curve. Newton steps find the least of the rounded loss, and the
width shrinks until the line is good enough. Each step is one aggregation over
the rows, for all quantiles at once. The same steps over a small sample come first, so
that only a few are needed over all rows.

Its slopes also prove how good a line is: a row's share ``s`` of the slope lies between
``q - 1`` and ``q``, and where the shares of all rows balance out, the mean of ``s * e`` is a lower
bound of every line's loss. The fit ends when loss and bound are close.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .regression import complete_rows

MAX_STEPS = 500
MAX_TRIES = 6
SAMPLE_ROWS = 10_000
SAMPLE_TOLERANCE = 1e-4
# Rounding to begin with on all rows, about a sample's error (in standard deviations).
FIRST_WIDTH = 0.01


@dataclass
class Line:
    """State of one quantile's fit, in standardised units.

    Where Newton steps do not settle at a width, the search goes back to the last
    width that was solved and takes a smaller stride from there. Small enough strides
    always settle, since the best line moves steadily with the width.
    """

    q: float
    at: np.ndarray
    width: float = 1.0
    stride: float = 0.3
    tries: int = 0
    solved: tuple[float, np.ndarray] | None = None
    loss: float = np.inf
    done: bool = False

    def take(self, sums: dict, k: int, tolerance: float) -> None:
        """Choose the next point and width from what was measured here."""
        self.loss, gap = sums["loss"], sums["loss"] - sums["bound"]
        slope = np.array([sums[f"g{i}"] for i in range(k)])
        # In standardised units the best line costs less than 1; far away, the loss alone says nothing.
        tilt, allowed = np.abs(slope).sum(), tolerance * min(self.loss, 1.0) + 1e-7
        self.tries += 1
        if gap + tilt <= allowed:
            self.done = True
        elif tilt <= 0.02 * max(gap, allowed):
            self.solved, self.tries = (self.width, self.at), 0
            self.width *= float(np.clip(0.7 * np.sqrt(allowed / gap), self.stride, max(self.stride, 0.5)))
        elif self.tries > MAX_TRIES:
            self.tries = 0
            if self.solved is None:
                self.width *= 4
            else:
                self.stride = self.stride**0.5
                self.width, self.at = self.solved[0] * self.stride, self.solved[1]
        else:
            curve = np.array([[sums[f"h{min(i, j)}_{max(i, j)}"] for j in range(k)] for i in range(k)])
            step = np.linalg.lstsq(curve + 1e-9 * np.eye(k), slope, rcond=None)[0]
            self.at = self.at + step / max(1.0, np.abs(step).max())


def _measure(rows: DataFrame, lines: list[Line], k: int) -> list[dict]:
    """Mean loss, lower bound, slope and curvature of every line, in one pass."""
    xs = [F.lit(1.0)] + [F.col(f"x{i}") for i in range(1, k)]
    states = F.array(*[F.struct(F.lit(i).alias("line"), F.lit(line.q).alias("q"), F.lit(line.width).alias("w"),
                                *[F.lit(float(b)).alias(f"b{j}") for j, b in enumerate(line.at)])
                       for i, line in enumerate(lines)])
    fitted: Column = F.col("s.b0")
    for j in range(1, k):
        fitted = fitted + F.col(f"s.b{j}") * xs[j]
    e, q, w = F.col("e"), F.col("s.q"), F.col("s.w")
    above = 1 / (1 + F.exp(-e / w))
    loss = F.when(e >= 0, q * e).otherwise((q - 1) * e)
    measured = (rows.withColumn("s", F.explode(states)).withColumn("e", F.col("y") - fitted)
                .select(F.col("s.line").alias("line"), loss.alias("loss"), (q - 1 + above).alias("share"), "e",
                        (above * (1 - above) / w).alias("bend"), *[x.alias(f"x{i}") for i, x in enumerate(xs)]))
    sums = measured.groupBy("line").agg(
        F.avg("loss").alias("loss"), F.avg(F.col("share") * e).alias("bound"),
        *[F.avg(F.col("share") * F.col(f"x{i}")).alias(f"g{i}") for i in range(k)],
        *[F.avg(F.col("bend") * F.col(f"x{i}") * F.col(f"x{j}")).alias(f"h{i}_{j}") for i in range(k) for j in range(i, k)])
    found = {row["line"]: row.asDict() for row in sums.collect()}
    return [found[i] for i in range(len(lines))]


def _measure_sample(points: np.ndarray, lines: list[Line], k: int) -> list[dict]:
    """The same for a sample, with a row's outcome first and then its terms."""
    out = []
    xs = np.column_stack([np.ones(len(points)), points[:, 1:]])
    for line in lines:
        e, w = points[:, 0] - xs @ line.at, line.width
        above = 1 / (1 + np.exp(np.clip(-e / w, -700, 700)))
        share = line.q - 1 + above
        loss = np.where(e >= 0, line.q * e, (line.q - 1) * e)
        slope, curve = share @ xs / len(xs), (xs * (above * (1 - above))[:, None]).T @ xs / (w * len(xs))
        out.append({"loss": loss.mean(), "bound": (share * e).mean(),
                    **{f"g{i}": slope[i] for i in range(k)},
                    **{f"h{i}_{j}": curve[i, j] for i in range(k) for j in range(i, k)}})
    return out


def _settle(lines: list[Line], measure: Callable[[list[Line]], list[dict]], k: int, tolerance: float) -> None:
    for _ in range(MAX_STEPS):
        for line, sums in zip(lines, measure(lines)):
            line.take(sums, k, tolerance)
        lines = [line for line in lines if not line.done]
        if not lines:
            return
    raise RuntimeError(f"no quantile line within {tolerance} of the least loss after {MAX_STEPS} steps")


def fit_quantiles(df: DataFrame, label: str, terms: list[str], quantiles: list[float],
                  tolerance: float = 5e-6) -> DataFrame:
    """One row per quantile: ``quantile``, ``n``, ``beta`` (intercept first) and ``mean_loss``.

    ``mean_loss`` exceeds the least possible one by at most the share ``tolerance``.
    Rows with a null or NaN variable are left out; without rows the result is empty.
    A term that never varies gets the coefficient 0.
    """
    spark = df.sparkSession
    complete = complete_rows(df, label, terms).select(*[F.col(c).cast("double").alias(c) for c in [label, *terms]])
    stats = complete.agg(F.count("*").alias("n"), F.percentile_approx(label, list(quantiles)).alias("start"), *[
        f(c).alias(f"{name}_{i}") for i, c in enumerate([label, *terms])
        for name, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
    schema = "quantile double, n long, beta array<double>, mean_loss double"
    if not stats["n"]:
        return spark.createDataFrame([], schema)
    k = len(terms) + 1
    means = np.array([stats[f"mean_{i}"] for i in range(k)])
    scales = np.array([stats[f"sd_{i}"] or 1.0 for i in range(k)])
    rows = complete.select(*[((F.col(c) - float(means[i])) / float(scales[i])).alias(f"x{i}" if i else "y")
                             for i, c in enumerate([label, *terms])])
    lines = [Line(q, np.array([(start - means[0]) / scales[0]] + [0.0] * (k - 1)))
             for q, start in zip(quantiles, stats["start"])]
    sample = rows.orderBy(F.xxhash64(*rows.columns)).limit(SAMPLE_ROWS).toPandas().to_numpy()
    whole = len(sample) == stats["n"]
    _settle(lines, lambda some: _measure_sample(sample, some, k), k, tolerance / 2 if whole else SAMPLE_TOLERANCE)
    lines = [Line(line.q, line.at, line.width if whole else FIRST_WIDTH, stride=0.1) for line in lines]
    _settle(lines, lambda some: _measure(rows, some, k), k, tolerance)
    out = []
    for line in lines:
        slopes = scales[0] * line.at[1:] / scales[1:]
        intercept = means[0] + scales[0] * line.at[0] - slopes @ means[1:]
        out.append((line.q, stats["n"], [float(intercept), *slopes.tolist()], float(line.loss * scales[0])))
    return spark.createDataFrame(out, schema)
