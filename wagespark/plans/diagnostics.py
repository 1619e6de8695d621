"""Residual diagnostics of the pooled earnings equation.

Scores are computed from the written model table; samples follow a seeded
hash of the person key, so they do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import diagnostics, regression
from ..operators.records import KEY
from . import stages
from .models import BASE_TERMS, LABEL, base_model, group_models

SCATTER_SAMPLE = 2000
NORMALITY_SAMPLE = 5000
SEED = 0


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every estimation row with observed, fitted, residual and leverage."""
    return regression.score(stages.analysis_table(spark, data_dir), base_model(spark, data_dir),
                            LABEL, BASE_TERMS, keep=KEY)


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed, fitted and residual log wage, and leverage, per analysis row."""
    return scored_rows(spark, data_dir).select(*KEY, "observed", "fitted", "residual",
                                               "leverage")


def diagnostic_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of at most 2,000 scored rows for residual plots."""
    scored = scored_rows(spark, data_dir).select(*KEY, "observed", "fitted", "residual")
    return diagnostics.seeded_sample(scored, KEY, SCATTER_SAMPLE, SEED)


def prediction_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint range of fitted and observed log wage over all scored rows."""
    return diagnostics.prediction_bounds(scored_rows(spark, data_dir))


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal Q-Q points of all residuals."""
    return diagnostics.qq_points(scored_rows(spark, data_dir).select(*KEY, "residual"), KEY)


def qq_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line through the Q-Q points, and their correlation."""
    return diagnostics.qq_line(qq_points(spark, data_dir))


def breusch_pagan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studentised Breusch-Pagan test of the base equation."""
    return base_model(spark, data_dir).select(
        F.col("bp_lm").alias("lm"), F.col("bp_df").alias("df"),
        F.col("bp_p_value").alias("p_value"))


def shapiro_wilk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk test on a seeded sample of at most 5,000 residuals."""
    sample = diagnostics.seeded_sample(scored_rows(spark, data_dir).select(*KEY, "residual"),
                                       KEY, NORMALITY_SAMPLE, SEED)
    return diagnostics.shapiro_wilk(sample)


def diagnostic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both residual tests with a verdict at the 5% level."""
    bp = breusch_pagan(spark, data_dir).select(
        F.lit("breusch_pagan").alias("test"), F.col("lm").alias("statistic"), "p_value")
    sw = shapiro_wilk(spark, data_dir).select(
        F.lit("shapiro_wilk").alias("test"), F.col("w").alias("statistic"), "p_value")
    return bp.unionByName(sw).withColumn("passes", F.col("p_value") > 0.05)


def shapiro_wilk_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk test of each department's own earnings-equation residuals.

    Departments with more than 100 analysis rows are fitted (as for the
    per-department Breusch-Pagan test); each contributes a seeded sample of
    at most 5,000 residuals.
    """
    by = ["dpto"]
    scored = regression.score(stages.analysis_table(spark, data_dir),
                              group_models(spark, data_dir, "dpto", by), LABEL, BASE_TERMS,
                              by=by, keep=KEY)
    sample = diagnostics.seeded_sample(scored.select(*KEY, "dpto", "residual"), KEY,
                                       NORMALITY_SAMPLE, SEED, by=by)
    return diagnostics.shapiro_wilk(sample, by=by).select("dpto", "sample_size", "w",
                                                          "p_value")
