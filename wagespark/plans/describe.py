"""Descriptive reports over the analysis table and the current records.

Each job takes ``(spark, data_dir)`` and reads the written analysis table
(see :mod:`wagespark.plans.stages`), so the joins and the trim are not
repeated per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import summaries
from ..operators.quantiles import approx_quantiles, exact_quantiles
from ..operators.records import KEY
from . import stages

DESCRIBED = ["log_wage", "hourly_wage", "education", "experience", "age", "female"]
# Requested relative standard deviation of the distinct-count sketch. Spark
# sizes HyperLogLog++ from it to 2^14 registers, whose standard error is
# 1.04 / 128 = 0.8%, so 95% of estimates lie within 1.6% of the truth.
HLL_RSD = 0.01


def _analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.analysis_table(spark, data_dir)


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean hourly wage, mean schooling and percentage of women."""
    return _analysis(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("hourly_wage").alias("mean_hourly_wage"),
        F.avg("education").alias("mean_education"),
        (F.lit(100.0) * F.avg("female")).alias("pct_female"))


def wage_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency histogram of hourly wage in 60 equal-width bins."""
    return summaries.histogram(_analysis(spark, data_dir), "hourly_wage", 60)


def log_wage_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histogram of log wage in 60 equal-width bins (area one)."""
    return summaries.histogram(_analysis(spark, data_dir), "log_wage", 60, with_density=True)


def normal_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal density with the sample mean and SD of log wage on 200 points."""
    return summaries.normal_overlay(_analysis(spark, data_dir), "log_wage", 200)


def education_wage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log wage for each year of education."""
    return summaries.group_means(_analysis(spark, data_dir), ["education"], "log_wage")


def band_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of log wage per education band."""
    by = ["band_order", "education_band"]
    return summaries.box_summary(_analysis(spark, data_dir), "log_wage", by).select(
        "band_order", "education_band", "rows", "q1", "median", "q3", "lower_whisker",
        "upper_whisker", "outliers")


def band_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis rows beyond their education band's whiskers."""
    return summaries.box_outliers(_analysis(spark, data_dir), "log_wage", ["band_order"],
                                  keep=[*KEY, "band_order", "log_wage"])


def experience_profile_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log wage by sex and year of experience, up to 40 years."""
    rows = _analysis(spark, data_dir).where(F.col("experience") <= 40)
    return summaries.group_means(rows, ["female", "experience"], "log_wage")


def gender_gap_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Men's minus women's mean log wage per education band.

    Empty unless both sexes occur in the analysis rows.
    """
    analysis = _analysis(spark, data_dir)
    sexes = analysis.agg(F.count_distinct("female").alias("k")).first()["k"]
    out = summaries.gender_gap(analysis, "log_wage", ["band_order", "education_band"])
    if sexes < 2:
        out = out.limit(0)
    return out.select("band_order", "education_band", "men_mean", "women_mean", "gap",
                      "positive")


def gender_gap_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Men's minus women's mean log wage per department and education band."""
    return summaries.gender_gap(_analysis(spark, data_dir), "log_wage",
                                ["dpto", "band_order"], with_counts=True).select(
        "dpto", "band_order", "men", "women", "men_mean", "women_mean", "gap", "positive")


def describe_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, SD, min, exact quartiles and max of the model variables."""
    return summaries.describe(_analysis(spark, data_dir), DESCRIBED)


def education_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis rows per education band."""
    return (_analysis(spark, data_dir).groupBy("band_order", "education_band")
            .agg(F.count(F.lit(1)).alias("rows")))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged, valid and kept records, and how many were dropped."""
    merged, valid, kept = F.col("merged"), F.col("valid"), F.col("kept")
    return stages.row_counts(spark, data_dir).select(
        merged.alias("merged_rows"), valid.alias("valid_rows"), kept.alias("kept_rows"),
        (merged - kept).alias("dropped_rows"), (valid - kept).alias("trimmed_rows"))


def informality_by_department_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of informal workers and mean log wage per department and month."""
    return _analysis(spark, data_dir).groupBy("dpto", "survey_month").agg(
        F.count(F.lit(1)).alias("rows"), F.count("informal").alias("known"),
        F.count_if(F.col("informal") == 1).alias("informal_rows"),
        F.avg("log_wage").alias("mean_log_wage"),
    ).select("dpto", "survey_month", "rows", "known", "informal_rows",
             F.when(F.col("known") > 0, F.lit(100.0) * F.col("informal_rows") / F.col("known"))
             .alias("pct_informal"), "mean_log_wage")


def band_quartiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of log wage per survey month and education band."""
    q = exact_quantiles(_analysis(spark, data_dir), "log_wage", [0.25, 0.5, 0.75],
                        by=["survey_month", "band_order"], names=["q1", "median", "q3"])
    return q.select("survey_month", "band_order", F.col("n").alias("rows"), "q1", "median",
                    "q3")


def approx_band_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of log wage per band within a rank error of 1% of the rows."""
    q = approx_quantiles(_analysis(spark, data_dir), "log_wage", [0.25, 0.5, 0.75],
                         by=["band_order"], names=["q1", "median", "q3"], rank_error=0.01)
    return q.select("band_order", F.col("n").alias("rows"), "q1", "median", "q3")


def approx_wage_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """1st and 99th hourly-wage percentiles within a rank error of 0.1%."""
    return approx_quantiles(stages.valid_rows(spark, data_dir), "hourly_wage", [0.01, 0.99],
                            names=["p1", "p99"], rank_error=0.001)


def approx_households_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current person records, and approximate distinct dwellings and persons, per month."""
    current = stages.current_records(spark, data_dir, "person")
    person = F.struct(*[F.col(k) for k in KEY if k != "survey_month"])
    return current.groupBy("survey_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("directorio", HLL_RSD).alias("dwellings"),
        F.approx_count_distinct(person, HLL_RSD).alias("persons"))
