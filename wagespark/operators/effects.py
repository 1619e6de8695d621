"""Reports computed from a model table (one row per group).

Every function here is a projection of the model table, so it serves the
pooled model and any number of group models in one pass, with no access to
the data rows. Coefficients are looked up by term name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.distributions import normal_two_sided_p

# Two-sided 95% normal critical value.
Z_95 = 1.959963984540054
# Significance stars: p-value thresholds, strictest first.
STARS = [(0.001, "***"), (0.01, "**"), (0.05, "*")]


def coef(name: str, array: str = "beta") -> Column:
    """Element of a per-term array (``beta``, ``std_error``) by term name."""
    pos = F.array_position(F.col("terms"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col(array), pos))


def stars(p: Column) -> Column:
    out = None
    for cut, mark in STARS:
        out = F.when(p < cut, F.lit(mark)) if out is None else out.when(p < cut, F.lit(mark))
    return out.otherwise(F.lit(""))


def coefficient_table(models: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per group and term: coefficient, robust error, z, p-value, stars."""
    z = F.try_divide(F.col("coefficient"), F.col("std_error"))
    return (models.select(*by, "n", F.posexplode("terms").alias("pos", "term"),
                          "beta", "std_error")
            .select(*by, "n", "term", (F.col("pos") + 1).cast("int").alias("term_order"),
                    F.col("beta")[F.col("pos")].alias("coefficient"),
                    F.when(F.col("std_error").isNotNull(),
                           F.col("std_error")[F.col("pos")]).alias("std_error"))
            .withColumn("z", z)
            .withColumn("p_value", normal_two_sided_p(F.col("z")))
            .withColumn("stars", F.when(F.col("p_value").isNotNull(), stars(F.col("p_value")))
                        .otherwise(F.lit(""))))


def covariance_table(models: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per group and ordered pair of terms with ``V[row, col]``."""
    k = F.size("terms")
    rows = models.select(*by, "terms", "cov",
                         F.posexplode("terms").alias("i", "row_term"))
    return (rows.select(*by, "cov", "i", "row_term", k.alias("k"),
                        F.posexplode("terms").alias("j", "col_term"))
            .select(*by, "row_term", "col_term",
                    F.when(F.col("cov").isNotNull(),
                           F.col("cov")[F.col("i") * F.col("k") + F.col("j")])
                    .alias("covariance")))


def confidence_intervals(coefs: DataFrame, level_z: float = Z_95) -> DataFrame:
    """Interval and sign of each slope (intercept excluded)."""
    half = F.lit(level_z) * F.col("std_error")
    return coefs.where(F.col("term_order") > 1).select(
        "term", "coefficient",
        (F.col("coefficient") - half).alias("lower"),
        (F.col("coefficient") + half).alias("upper"),
        (F.col("coefficient") > 0).alias("positive"))


def fit_statistics(models: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    return models.select(*by, "n", "rank", "sse", "sst", "r_squared", "adj_r_squared")


def peak_years(b2: Column, b3: Column) -> Column:
    """Experience where the quadratic profile peaks; NULL unless concave."""
    return F.when(b3 < 0, -b2 / (F.lit(2.0) * b3))


def exact_pct(b: Column) -> Column:
    """Exact percentage effect of a log-point coefficient."""
    return F.lit(100.0) * F.expm1(b)


def returns_summary(models: DataFrame, by: list[str] | tuple[str, ...] = (),
                    schooling: str = "education", experience: str = "experience",
                    experience_sq: str = "experience_sq") -> DataFrame:
    """Per group: n, b1 and its error, exact return, b2, b3, peak, adjusted R^2."""
    b1, b2, b3 = coef(schooling), coef(experience), coef(experience_sq)
    return models.select(
        *by, "n", b1.alias("b1"), coef(schooling, "std_error").alias("b1_std_error"),
        exact_pct(b1).alias("exact_pct"), b2.alias("b2"), b3.alias("b3"),
        peak_years(b2, b3).alias("peak_years"), "adj_r_squared")


def grid(points: int = 200, upper: float = 50.0) -> Column:
    """Array of (point, x) with x evenly spaced from 0 to ``upper``."""
    return F.transform(F.sequence(F.lit(0), F.lit(points - 1)),
                       lambda p: F.struct(p.alias("point"),
                                          (F.lit(upper) * p / F.lit(points - 1)).alias("x")))


def marginal_pct(b2: Column, b3: Column, x: Column) -> Column:
    """Percent return to one more year of experience at ``x`` years."""
    return F.lit(100.0) * (b2 + F.lit(2.0) * b3 * x)


def predicted_log_wage(b0: Column, b1: Column, b2: Column, b3: Column,
                       anchor: Column, x: Column) -> Column:
    return b0 + b1 * anchor + b2 * x + b3 * x * x
