"""Exact and approximate quantiles, per group, without one-task buffers.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one buffer, which does not survive a group holding a third of a large
table. :func:`exact_quantiles` finds the same linearly interpolated values
by selection instead:

1. ``percentile_approx`` brackets each wanted rank between two data values;
2. one counting pass checks the bracket exactly (rows below it, rows in it)
   and widens it to the group's whole range if the sketch missed;
3. while a bracket still holds many rows, it is cut into equal-width
   buckets and narrowed to the bucket that holds the rank;
4. the few rows left in each bracket are ranked with a window whose
   partitions are bounded by step 3.

Only aggregated rows (one per group and wanted rank) reach the driver, to
decide whether another narrowing round is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .util import materialize

GROUP = "__group"
# Largest number of (group, rank) targets kept on the driver and broadcast.
MAX_TARGETS = 200_000


def _with_group(df: DataFrame, by: list[str]) -> tuple[DataFrame, list[str]]:
    """``df`` with all group columns in one, in which a null equals a null."""
    return df.withColumn(GROUP, F.struct(*by) if by else F.lit(0)), [GROUP]


def _without_group(result: DataFrame, by: list[str] | tuple[str, ...]) -> DataFrame:
    others = [c for c in result.columns if c != GROUP]
    return result.select(*[F.col(GROUP)[c].alias(c) for c in by], *others)


def _materialize(df: DataFrame) -> tuple[DataFrame, list]:
    """Small aggregated table, computed once and kept for the next rounds.

    It holds one row per group and wanted rank; the size is checked before
    it is collected, since it is broadcast afterwards. Returns the table and
    its rows.
    """
    rows = df.limit(MAX_TARGETS + 1).collect()
    if len(rows) > MAX_TARGETS:
        raise ValueError("too many groups for exact quantiles; use approx_quantiles")
    return df.sparkSession.createDataFrame(rows, df.schema), rows


def _bracket_counts(values: DataFrame, targets: DataFrame, keys: list[str]) -> DataFrame:
    """Rows strictly below and inside each target's bracket."""
    joined = values.join(F.broadcast(targets.select(*keys, "tid", "lo", "hi")), keys)
    return joined.groupBy(*keys, "tid").agg(
        F.count_if(F.col("v") < F.col("lo")).alias("below"),
        F.count_if(F.col("v").between(F.col("lo"), F.col("hi"))).alias("inside"),
    )


def _in_bracket(values: DataFrame, targets: DataFrame, keys: list[str]) -> DataFrame:
    return (values.join(F.broadcast(targets.select(*keys, "tid", "lo", "hi")), keys)
            .where(F.col("v").between(F.col("lo"), F.col("hi"))))


def _narrow(values: DataFrame, wide: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Shrink each wide bracket to the equal-width bucket holding its rank."""
    width = (F.col("hi") - F.col("lo")) / F.lit(buckets)
    bucket = F.least(F.floor((F.col("v") - F.col("lo")) / width), F.lit(buckets - 1))
    per_bucket = _in_bracket(values, wide, keys).groupBy(*keys, "tid", bucket.alias("b")).agg(
        F.count(F.lit(1)).alias("cnt"), F.min("v").alias("bmin"), F.max("v").alias("bmax"))
    w = Window.partitionBy(*keys, "tid").orderBy("b").rowsBetween(
        Window.unboundedPreceding, -1)
    cum = per_bucket.withColumn("before", F.coalesce(F.sum("cnt").over(w), F.lit(0)))
    return (cum.join(F.broadcast(wide.select(*keys, "tid", "rank", "n", "below")),
                     [*keys, "tid"])
            .where((F.col("rank") - F.col("below") >= F.col("before"))
                   & (F.col("rank") - F.col("below") < F.col("before") + F.col("cnt")))
            .select(*keys, "tid", "rank", "n", F.col("bmin").alias("lo"),
                    F.col("bmax").alias("hi"),
                    (F.col("below") + F.col("before")).alias("below"),
                    F.col("cnt").alias("inside")))


def select_ranks(values: DataFrame, targets: DataFrame, rows: list, keys: list[str],
                 max_rows: int = 500_000, buckets: int = 1024,
                 max_rounds: int = 12) -> DataFrame:
    """Value at a zero-based ``rank`` within each group, exactly.

    ``values`` has ``keys`` and ``v`` (no nulls); ``targets`` (with its
    collected ``rows``) has ``keys``, ``tid``, ``rank`` and a checked
    bracket ``lo``, ``hi``, ``below`` (rows of the group with ``v < lo``)
    and ``inside`` (rows with ``lo <= v <= hi``) that contains the rank.
    Returns ``keys``, ``tid`` and ``value``.
    """
    def is_wide(r) -> bool:
        return r["inside"] > max_rows and r["lo"] < r["hi"]

    for _ in range(max_rounds):
        if not any(is_wide(r) for r in rows):
            break
        spark = values.sparkSession
        wide = spark.createDataFrame([r for r in rows if is_wide(r)], targets.schema)
        narrow = spark.createDataFrame([r for r in rows if not is_wide(r)], targets.schema)
        targets, rows = _materialize(narrow.unionByName(_narrow(values, wide, keys, buckets)))

    single = targets.where(F.col("lo") == F.col("hi")).select(
        *keys, "tid", F.col("lo").alias("value"))
    rest = targets.where(F.col("lo") < F.col("hi"))
    # Targets of a group often share a bracket (always when the whole group
    # is ranked directly): rank each distinct bracket once.
    brackets = rest.select(*keys, "lo", "hi").distinct().withColumn(
        "bid", F.xxhash64(*keys, "lo", "hi"))
    in_bracket = (values.join(F.broadcast(brackets), keys)
                  .where(F.col("v").between(F.col("lo"), F.col("hi"))))
    distinct = in_bracket.groupBy(*keys, "bid", "v").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy(*keys, "bid").orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = distinct.withColumn("upto", F.sum("cnt").over(w))
    wanted = rest.join(brackets, [*keys, "lo", "hi"]).select(*keys, "bid", "tid", "rank",
                                                             "below")
    picked = (ranked.join(F.broadcast(wanted), [*keys, "bid"])
              .where(F.col("upto") > F.col("rank") - F.col("below"))
              .groupBy(*keys, "tid").agg(F.min("v").alias("value")))
    return single.unionByName(picked)


def _collect_small(df: DataFrame) -> list:
    rows = df.limit(MAX_TARGETS + 1).collect()
    if len(rows) > MAX_TARGETS:
        raise ValueError("too many groups for exact quantiles; use approx_quantiles")
    return rows


def _window_quantiles(values: DataFrame, keys: list[str], probs: list[float],
                      names: list[str]) -> DataFrame:
    """Quantiles of many small groups: one window per group, nothing collected."""
    group = Window.partitionBy(*keys)
    ranked = (values.withColumn("n", F.count(F.lit(1)).over(group))
              .withColumn("r", F.row_number().over(group.orderBy("v")) - 1))
    aggs = [F.max("n").alias("n")]
    for i, p in enumerate(probs):
        low = F.floor(F.lit(p) * (F.col("n") - 1))
        high = F.least(low + 1, F.col("n") - 1)
        aggs += [F.max(F.when(F.col("r") == low, F.col("v"))).alias(f"__a{i}"),
                 F.max(F.when(F.col("r") == high, F.col("v"))).alias(f"__b{i}")]
    cols = []
    for i, (p, name) in enumerate(zip(probs, names)):
        pos = F.lit(p) * (F.col("n") - 1)
        a, b = F.col(f"__a{i}"), F.col(f"__b{i}")
        cols.append((a + (pos - F.floor(pos)) * (b - a)).alias(name))
    return ranked.groupBy(*keys).agg(*aggs).select(*keys, F.col("n").cast("long"), *cols)


def exact_quantiles(df: DataFrame, column: str, probs: list[float],
                    by: list[str] | tuple[str, ...] = (), names: list[str] | None = None,
                    accuracy: int = 10_000, max_rows: int = 500_000,
                    max_groups: int = 10_000) -> DataFrame:
    """Quantiles linearly interpolated at zero-based position ``p * (n - 1)``.

    Returns one row per group with ``n`` (non-null values) and one column per
    probability (named by ``names``, default ``q0``, ``q1``...). Groups with
    no values are absent.

    Up to ``max_groups`` groups, one row per group and wanted rank reaches
    the driver: groups of at most ``max_rows`` values are ranked directly,
    larger ones are bracketed first (see the module notes). With more
    groups, the groups of at most ``max_rows`` values are ranked by a window
    per group in the cluster, and only the large groups (at most
    ``rows / max_rows`` of them) take the bracketed path.
    """
    names = names or [f"q{i}" for i in range(len(probs))]
    base, keys = _with_group(df, list(by))
    values = base.select(*keys, F.col(column).cast("double").alias("v")).where(
        F.col("v").isNotNull())
    slack = 3.0 / accuracy
    approx_probs = sorted({max(0.0, p - slack) for p in probs}
                          | {min(1.0, p + slack) for p in probs})
    stats_df = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("vmin"), F.max("v").alias("vmax"),
        F.percentile_approx("v", approx_probs, accuracy).alias("approx"))
    stats = stats_df.limit(max_groups + 1).collect()
    if not stats and not by:
        columns = "".join(f", `{name}` double" for name in names)
        return df.sparkSession.createDataFrame([(0, *[None] * len(names))], f"n long{columns}")
    if len(stats) > max_groups:
        big = _collect_small(stats_df.where(F.col("n") > max_rows))
        small_values = values
        parts = []
        if big:
            big_keys = df.sparkSession.createDataFrame(
                [tuple(r[k] for k in keys) for r in big], T.StructType(
                    [values.schema[k] for k in keys]))
            small_values = values.join(F.broadcast(big_keys), keys, "left_anti")
            parts.append(_selected_quantiles(
                values.join(F.broadcast(big_keys), keys), keys, big, probs, names,
                approx_probs, slack, max_rows))
        parts.insert(0, _window_quantiles(small_values, keys, probs, names))
        result = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        result = materialize(result)
    else:
        result = _selected_quantiles(values, keys, stats, probs, names, approx_probs, slack,
                                     max_rows)
    return _without_group(result, by)


def _selected_quantiles(values: DataFrame, keys: list[str], stats: list, probs: list[float],
                        names: list[str], approx_probs: list[float], slack: float,
                        max_rows: int) -> DataFrame:
    """Exact quantiles of collected groups by bracketed selection."""
    spark = values.sparkSession
    key_fields = [values.schema[k] for k in keys]

    # One target per probability and per neighbouring rank.
    plan = []
    for row in stats:
        n = row["n"]
        for i, p in enumerate(probs):
            lo = row["approx"][approx_probs.index(max(0.0, p - slack))]
            hi = row["approx"][approx_probs.index(min(1.0, p + slack))]
            for side in (0, 1):
                rank = min(int(math.floor(p * (n - 1))) + side, n - 1)
                plan.append((*[row[k] for k in keys], i * 2 + side, rank, n, lo, hi,
                             row["vmin"], row["vmax"]))
    schema = T.StructType(key_fields + [
        T.StructField("tid", T.IntegerType()), T.StructField("rank", T.LongType()),
        T.StructField("n", T.LongType()), T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()), T.StructField("vmin", T.DoubleType()),
        T.StructField("vmax", T.DoubleType())])
    out_schema = T.StructType(key_fields + [T.StructField("n", T.LongType())]
                              + [T.StructField(nm, T.DoubleType()) for nm in names])
    if not plan:
        return spark.createDataFrame([], out_schema)
    bracket_schema = T.StructType(key_fields + [
        T.StructField("tid", T.IntegerType()), T.StructField("rank", T.LongType()),
        T.StructField("n", T.LongType()), T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()), T.StructField("below", T.LongType()),
        T.StructField("inside", T.LongType())])
    nk = len(keys)
    if all(r["n"] <= max_rows for r in stats):
        # Small groups are ranked whole: the bracket is the group's range.
        rows = [(*t[:nk], t[nk], t[nk + 1], t[nk + 2], t[nk + 5], t[nk + 6], 0, t[nk + 2])
                for t in plan]
        targets = spark.createDataFrame(rows, bracket_schema)
        rows = [dict(zip(bracket_schema.names, r)) for r in rows]
    else:
        targets = spark.createDataFrame(plan, schema)
        whole = F.col("n") <= max_rows
        counts = _bracket_counts(values, targets.where(~whole), keys)
        checked = targets.join(counts, [*keys, "tid"], "left")
        ok = (~whole & (F.col("below") <= F.col("rank"))
              & (F.col("rank") < F.col("below") + F.col("inside")))
        targets, rows = _materialize(checked.select(
            *keys, "tid", "rank", "n",
            F.when(ok, F.col("lo")).otherwise(F.col("vmin")).alias("lo"),
            F.when(ok, F.col("hi")).otherwise(F.col("vmax")).alias("hi"),
            F.when(ok, F.col("below")).otherwise(F.lit(0)).cast("long").alias("below"),
            F.when(ok, F.col("inside")).otherwise(F.col("n")).cast("long").alias("inside")))

    picked = _collect_small(select_ranks(values, targets, rows, keys, max_rows=max_rows))
    chosen = {(tuple(r[k] for k in keys), r["tid"]): r["value"] for r in picked}
    out = []
    for row in stats:
        group = tuple(row[k] for k in keys)
        n = row["n"]
        qs = []
        for i, p in enumerate(probs):
            a, b = chosen[(group, 2 * i)], chosen[(group, 2 * i + 1)]
            pos = p * (n - 1)
            qs.append(a + (pos - math.floor(pos)) * (b - a))
        out.append((*group, n, *qs))
    return spark.createDataFrame(out, out_schema)


def kth_smallest(df: DataFrame, column: str, k: int,
                 by: list[str] | tuple[str, ...] = (), max_rows: int = 500_000,
                 max_groups: int = 10_000) -> DataFrame:
    """Per group, the ``min(k, n)``-th smallest value of ``column`` (and ``n``).

    Up to ``max_groups`` groups are selected from their whole range, large
    ones narrowed by equal-width buckets first. With more groups, groups of
    at most ``max_rows`` values are ranked by a window per group, and only
    the large ones are selected.
    """
    base, keys = _with_group(df, list(by))
    spark = df.sparkSession
    values = base.select(*keys, F.col(column).cast("double").alias("v")).where(
        F.col("v").isNotNull())
    key_fields = [values.schema[c] for c in keys]
    stats_df = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("vmin"), F.max("v").alias("vmax"))
    stats = stats_df.limit(max_groups + 1).collect()
    if not stats and not by:
        return spark.createDataFrame([(0, None)], "n long, value double")
    small_result = None
    if len(stats) > max_groups:
        stats = _collect_small(stats_df.where(F.col("n") > max_rows))
        big_keys = spark.createDataFrame([tuple(r[c] for c in keys) for r in stats],
                                         T.StructType(key_fields))
        small = values.join(F.broadcast(big_keys), keys, "left_anti")
        group = Window.partitionBy(*keys)
        ranked = (small.withColumn("n", F.count(F.lit(1)).over(group))
                  .withColumn("r", F.row_number().over(group.orderBy("v"))))
        small_result = ranked.where(F.col("r") == F.least(F.lit(k), F.col("n"))).select(
            *keys, F.col("n").cast("long").alias("n"), F.col("v").alias("value"))
    schema = T.StructType(key_fields + [
        T.StructField("tid", T.IntegerType()), T.StructField("rank", T.LongType()),
        T.StructField("n", T.LongType()), T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()), T.StructField("below", T.LongType()),
        T.StructField("inside", T.LongType())])
    plan = [(*[r[c] for c in keys], 0, min(k, r["n"]) - 1, r["n"], r["vmin"], r["vmax"], 0,
             r["n"]) for r in stats]
    out_schema = T.StructType(key_fields + [T.StructField("n", T.LongType()),
                                            T.StructField("value", T.DoubleType())])
    if plan:
        targets = spark.createDataFrame(plan, schema)
        rows = [dict(zip(schema.names, r)) for r in plan]
        picked = {tuple(r[c] for c in keys): r["value"] for r in _collect_small(
            select_ranks(values, targets, rows, keys, max_rows=max_rows))}
        out = [(*[r[c] for c in keys], r["n"], picked[tuple(r[c] for c in keys)])
               for r in stats]
    else:
        out = []
    result = spark.createDataFrame(out, out_schema)
    if small_result is not None:
        result = materialize(small_result.unionByName(result))
    return _without_group(result, by)


def approx_quantiles(df: DataFrame, column: str, probs: list[float],
                     by: list[str] | tuple[str, ...] = (), names: list[str] | None = None,
                     rank_error: float = 0.001) -> DataFrame:
    """Data values whose rank is within ``rank_error * n`` of each target.

    ``percentile_approx`` with accuracy ``A`` guarantees a rank error of at
    most ``n / A``; the accuracy is chosen from the requested error.
    """
    names = names or [f"q{i}" for i in range(len(probs))]
    accuracy = int(math.ceil(1.0 / rank_error)) * 2
    q = F.percentile_approx(F.col(column).cast("double"), list(probs), accuracy)
    agg = df.groupBy(*by).agg(F.count(F.col(column)).alias("n"), q.alias("__q"))
    return agg.select(*by, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])

