"""Quantiles and Gini coefficient of a positive quantity, per group, from one global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranks import running_totals, same_keys


def _at(rank: Column) -> Column:
    """The value at a rank from 0, among distinct values with ``before`` and ``times``."""
    here = (F.col("before") <= rank) & (rank < F.col("before") + F.col("times"))
    return F.max(F.when(here, F.col("value")))


def inequality(df: DataFrame, column: str, by: list[str], quantiles: dict[str, float]) -> DataFrame:
    """Per group (null is a group): ``n``, exact quantiles under the given names, and ``gini``.

    A quantile is interpolated linearly at position ``p * (n - 1)``. The Gini
    coefficient is the mean absolute difference of all ordered pairs over twice
    the mean; sorted, it needs each value's positions only. Equal values are counted
    first, so a frequent one is a single row from then on.
    """
    values = (df.select(*by, F.col(column).cast("double").alias("value")).where("value is not null")
              .groupBy(*by, "value").agg(F.count("*").alias("times")))
    ranked = running_totals(values, ["value"], {"before": "times"}, by)
    sizes, same = same_keys(ranked, values.groupBy(*by).agg(
        F.sum("times").alias("n"), F.sum(F.col("value") * F.col("times")).alias("total")), by)
    n = F.col("n")
    # Twice the sum of a value's positions, counted from the middle of the group.
    spread = F.col("times") * (2 * F.col("before") + F.col("times") - n)
    aggregates = [F.first("n").alias("n"), F.greatest(
        F.sum(F.col("value") * spread / n) / F.first("total"), F.lit(0.0)).alias("gini")]
    for name, p in quantiles.items():
        low = F.floor(F.lit(p) * (n - 1))
        aggregates += [_at(low).alias(f"__low_{name}"), _at(F.least(low + 1, n - 1)).alias(f"__high_{name}")]
    found = ranked.join(sizes, same).groupBy(*by).agg(*aggregates)
    position = lambda p: F.lit(p) * (F.col("n") - 1)
    return found.select(*by, "n", *[
        (F.col(f"__low_{name}") + (position(p) - F.floor(position(p)))
         * (F.col(f"__high_{name}") - F.col(f"__low_{name}"))).alias(name) for name, p in quantiles.items()], "gini")
