"""Weights that make some rows stand for all: one factor per category, so that every category's sum is met.

The rows are summed into cells, one for each combination of categories. There are
at most as many cells as the category numbers multiplied, however many rows there
are, so the factors are found from the cells alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 25
SUM_ERROR = 1e-10


def cell_factors(given: np.ndarray, wanted: np.ndarray, codes: list[np.ndarray]) -> np.ndarray:
    """Factor of each cell, a product of one positive factor per category, so that category sums of
    ``given`` times factor equal those of ``wanted``.

    ``codes`` numbers each cell's category from 0, per way of grouping. Newton's method finds the least of
    a convex function whose slope is the difference of the sums. A ``ValueError`` means that no such
    factors exist.
    """
    starts = np.cumsum([0, *[c.max() + 1 for c in codes]])
    columns = [c + start for c, start in zip(codes, starts)]
    size = starts[-1]
    sums = lambda values: sum(np.bincount(c, values, size) for c in columns)
    due, scale = sums(wanted), wanted.sum()
    logs = np.zeros(size)
    cells = lambda x: sum(x[c] for c in columns)
    loss = lambda x: (given @ np.exp(np.minimum(cells(x), 500)) - due @ x) / scale
    for _ in range(MAX_STEPS):
        now = given * np.exp(cells(logs))
        curve = np.zeros(size * size)
        for a in columns:
            for b in columns:
                curve += np.bincount(a * size + b, now, size * size)
        # Scaled by the wanted sums, small categories count as much as large ones.
        root = np.sqrt(due)
        step = np.linalg.lstsq(curve.reshape(size, size) / np.outer(root, root), (due - sums(now)) / root, rcond=1e-13)[0] / root
        moved = np.abs(cells(step)).max()
        if moved < 1e-7:
            logs += step
            factors = np.exp(cells(logs))
            if np.abs(sums(given * factors) / due - 1).max() < SUM_ERROR:
                return factors
            break
        length, before = 1.0, loss(logs)
        while loss(logs + length * step) > before + 1e-13 * abs(before) and length > 1e-6:
            length /= 2
        logs += length * step
    raise ValueError("no weights meet the sums of all categories")


def covered(people: DataFrame, chosen: str, groupings: list[list[str]]) -> DataFrame:
    """``people`` with ``covered``: whether each of their categories holds a row with ``chosen``."""
    for i, columns in enumerate(groupings):
        found = people.where(chosen).select(*columns).distinct().withColumn(f"__in_{i}", F.lit(True))
        people = people.join(found, columns, "left")
    flags = [f"__in_{i}" for i in range(len(groupings))]
    return people.withColumn("covered", F.coalesce(*[F.when(F.col(f).isNull(), False) for f in flags], F.lit(True))).drop(*flags)


def calibrate(people: DataFrame, chosen: str, weight: str, groupings: list[list[str]]) -> DataFrame:
    """The ``chosen`` rows with ``calibrated``, their weight times one factor per category.

    In every category they then sum to the weight of all ``people`` there. Each category needs a chosen row.
    """
    keys = [c for columns in groupings for c in columns]
    cells = people.groupBy(*keys).agg(F.coalesce(F.sum(F.when(F.col(chosen), F.col(weight))), F.lit(0.0)).alias("given"),
                                      F.sum(weight).alias("wanted"))
    table = cells.orderBy(*keys).toPandas()
    if table.empty:
        return people.where(chosen).withColumn("calibrated", F.col(weight))
    codes = [table.groupby(columns, sort=True).ngroup().to_numpy() for columns in groupings]
    table["factor"] = cell_factors(table["given"].to_numpy(), table["wanted"].to_numpy(), codes)
    schema = people.select(*keys).withColumn("factor", F.lit(1.0)).schema
    factors = people.sparkSession.createDataFrame(table[[*keys, "factor"]], schema)
    return people.where(chosen).join(factors, keys).withColumn("calibrated", F.col(weight) * F.col("factor")).drop("factor")
