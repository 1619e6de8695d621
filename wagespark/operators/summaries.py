"""Distribution summaries of the analysis table.

Global statistics (range, mean, deviation) are one aggregate each; a
histogram then needs only the range as literals and one grouped count.
Per-group quantiles come from :func:`~wagespark.operators.quantiles.exact_quantiles`,
which never gathers a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.distributions import normal_density
from .quantiles import exact_quantiles

# Tukey's box-plot fences lie this many inter-quartile ranges beyond the box.
WHISKER_IQR = 1.5


def histogram(df: DataFrame, column: str, bins: int = 60,
              with_density: bool = False) -> DataFrame:
    """Equal-width histogram: ``bin``, ``lower``, ``upper``, ``rows``.

    Every bin from 1 to ``bins`` appears; the maximum falls in the last bin.
    A column with a single value gives one bin holding all rows. With
    ``with_density``, adds ``density = rows / (n * width)`` (area one).
    """
    spark = df.sparkSession
    stats = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"),
                   F.count(column).alias("n")).first()
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    schema = "bin int, lower double, upper double, rows bigint"
    if with_density:
        schema += ", density double"
    if not n:
        return spark.createDataFrame([], schema)
    if hi == lo:
        row = (1, float(lo), float(lo), int(n)) + ((None,) if with_density else ())
        return spark.createDataFrame([row], schema)
    width = (hi - lo) / bins
    x = F.col(column).cast("double")
    b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = df.where(x.isNotNull()).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = (frame.join(counts, "bin", "left")
           .select("bin",
                   (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                   (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                   F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))
    if with_density:
        out = out.withColumn("density", F.col("rows") / F.lit(float(n) * width))
    return out


def normal_overlay(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Normal density with the column's mean and sample deviation over its range."""
    spark = df.sparkSession
    s = df.agg(F.avg(column).alias("mu"), F.stddev_samp(column).alias("sd"),
               F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    frame = spark.range(points).select(F.col("id").cast("int").alias("point"))
    if s["lo"] is None:
        return frame.select("point", F.lit(None).cast("double").alias("x"),
                            F.lit(None).cast("double").alias("density"))
    x = F.lit(s["lo"]) + (F.lit(s["hi"]) - F.lit(s["lo"])) * F.col("point") / F.lit(points - 1)
    sd = F.lit(s["sd"]).cast("double")
    return frame.select("point", x.alias("x")).withColumn(
        "density", normal_density(F.col("x"), F.lit(s["mu"]), sd))


def group_means(df: DataFrame, by: list[str], column: str,
                name: str = "mean_log_wage") -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.avg(column).alias(name))


def box_fences(df: DataFrame, column: str, by: list[str]) -> DataFrame:
    """Per group: rows, exact quartiles, IQR and Tukey fences."""
    q = exact_quantiles(df, column, [0.25, 0.5, 0.75], by=by, names=["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select(*by, F.col("n").alias("rows"), "q1", "median", "q3",
                    (F.col("q1") - F.lit(WHISKER_IQR) * iqr).alias("lo_fence"),
                    (F.col("q3") + F.lit(WHISKER_IQR) * iqr).alias("hi_fence"))


def box_summary(df: DataFrame, column: str, by: list[str]) -> DataFrame:
    """Quartiles, whiskers (last values within the fences) and outlier counts.

    Outliers are the rows beyond the fences, which are exactly the rows
    beyond the whiskers.
    """
    fences = box_fences(df, column, by)
    v = F.col(column)
    joined = df.select(*by, column).join(fences, by)
    agg = joined.groupBy(*by).agg(
        F.min(F.when(v >= F.col("lo_fence"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("hi_fence"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("lo_fence")) | (v > F.col("hi_fence"))).alias("outliers"))
    return fences.join(agg, by).select(
        *by, "rows", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def box_outliers(df: DataFrame, column: str, by: list[str], keep: list[str]) -> DataFrame:
    """Rows beyond their group's fences, with ``side`` low or high."""
    fences = box_fences(df, column, by).select(*by, "lo_fence", "hi_fence")
    v = F.col(column)
    return (df.join(fences, by)
            .where((v < F.col("lo_fence")) | (v > F.col("hi_fence")))
            .select(*keep, F.when(v < F.col("lo_fence"), F.lit("low"))
                    .otherwise(F.lit("high")).alias("side")))


def gap(men: Column, women: Column) -> list[Column]:
    g = men - women
    return [g.alias("gap"), (g > 0).alias("positive")]


def gender_gap(df: DataFrame, column: str, by: list[str], flag: str = "female",
               with_counts: bool = False) -> DataFrame:
    """Per group: men's and women's mean, their difference and its sign."""
    v = F.col(column)
    aggs = [F.avg(F.when(F.col(flag) == 0, v)).alias("men_mean"),
            F.avg(F.when(F.col(flag) == 1, v)).alias("women_mean")]
    if with_counts:
        aggs = [F.count_if(F.col(flag) == 0).alias("men"),
                F.count_if(F.col(flag) == 1).alias("women")] + aggs
    out = df.groupBy(*by).agg(*aggs)
    return out.select("*", *gap(F.col("men_mean"), F.col("women_mean")))


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample SD, min, exact quartiles and max per column."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.lit(i + 1).alias("variable_order"),
                 F.col(c).cast("double").alias("value"))
        for i, c in enumerate(columns)])).alias("s")).select("s.*")
    stats = long.groupBy("variable", "variable_order").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=["variable"],
                        names=["p25", "p50", "p75"]).drop("n")
    return stats.join(q, "variable", "left").select(
        "variable", F.col("variable_order").cast("int").alias("variable_order"), "count",
        "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "p25",
        "p50", "p75", "max")
