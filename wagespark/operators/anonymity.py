"""Release rows with as much detail as leaves nobody's characteristics rare."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranks import same_keys
from .util import materialize


def release_levels(df: DataFrame, levels: list[list[str]], least: int) -> DataFrame:
    """Rows of ``df`` with ``detail_level``: the first of ``levels`` (from 1) at which at least ``least``
    rows agree on all its columns, or null.

    Rows released at one level do not count at the next. Null equals null. Groups are counted before
    they meet their rows, so a frequent combination is one row of counts.
    """
    parts, left = [], df
    for number, columns in enumerate(levels, 1):
        common, same = same_keys(left, left.groupBy(*columns).count().where(F.col("count") >= least), columns)
        marked = materialize(left.join(common, same, "left").select(
            *df.columns, F.when(F.col("count").isNotNull(), number).alias("detail_level")))
        parts.append(marked.where("detail_level is not null"))
        left = marked.where("detail_level is null").drop("detail_level")
    parts.append(left.withColumn("detail_level", F.lit(None).cast("int")))
    return reduce(DataFrame.unionByName, parts)
