"""Positions and running totals in a global order, without one task that sees all rows.

The rows are dealt to tasks by ranges of the order and written once. Totals per
task, one row each, give every task its starting point; a window inside each
task does the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .util import materialize


def same_keys(left: DataFrame, right: DataFrame, keys: list[str], prefix: str = "__k_"):
    """``right`` with renamed keys, and the condition that joins it to ``left``; null equals null."""
    renamed = right.withColumnsRenamed({k: prefix + k for k in keys})
    return renamed, reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[prefix + k]) for k in keys])


def running_totals(df: DataFrame, order: list[str], totals: dict[str, str],
                   by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """``df`` with totals over the rows that come before each row in its group.

    ``totals`` maps each new column to the column it sums. ``order`` should tell
    rows apart, since rows equal in it share a task and follow each other in any order.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = materialize(df.repartitionByRange(tasks, *by, *order).withColumn("__task", F.spark_partition_id()))
    keys = [*by, "__task"]
    earlier_tasks = Window.partitionBy(*by).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*keys).agg(*[F.sum(c).alias(name) for name, c in totals.items()]).select(
        *keys, *[F.coalesce(F.sum(name).over(earlier_tasks), F.lit(0)).alias("__from_" + name) for name in totals])
    earlier_rows = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = dealt.withColumns({name: F.coalesce(F.sum(c).over(earlier_rows), F.lit(0)) for name, c in totals.items()})
    starts, same = same_keys(inside, starts, keys)
    return inside.join(starts, same).select(
        *df.columns, *[(F.col(name) + F.col("__from_" + name)).alias(name) for name in totals])
