"""Merging the modules and preparing the analysis table.

Jobs take ``(spark, data_dir)``. The staged tables (merged records, valid
rows, cut-offs, analysis table) are written once per input under the
shared folder and read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import parse_decimal
from ..operators import merge, prepare
from ..operators.records import KEY
from ..sources import tables
from . import stages

LOG = logging.getLogger(__name__)

DERIVED_COLUMNS = [*KEY, "dpto", "income", "monthly_hours", "hourly_wage", "log_wage",
                   "education", "age", "experience", "experience_sq", "female", "informal"]
ANALYSIS_COLUMNS = DERIVED_COLUMNS + ["education_band", "band_order"]


def merge_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw employment rows left-joined to raw characteristics rows.

    Keys are the survey's shared household and person keys; a missing key
    matches a missing key and repeated keys multiply rows, as analysts'
    merges of the published files do.
    """
    return merge.merge_modules(tables.read_employment(spark, data_dir),
                               tables.read_person(spark, data_dir))


def merge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys used, row counts and fan-out of the raw module merge."""
    return merge.merge_summary(tables.read_employment(spark, data_dir),
                               tables.read_person(spark, data_dir))


def join_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survey month: employment rows with no, one or several matches."""
    return merge.join_key_coverage(tables.read_employment(spark, data_dir),
                                   tables.read_person(spark, data_dir))


def merge_current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current employment records with their current person record (written)."""
    return stages.merged_records(spark, data_dir)


def bind_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source table and column of each model role, and whether it exists."""
    rows = prepare.bind_roles(tables.read_employment(spark, data_dir),
                              tables.read_person(spark, data_dir))
    return spark.createDataFrame(
        rows, "role string, source_table string, column_name string, present boolean")


def parse_income_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct typed income text and the number it parses to."""
    cells = tables.read_employment(spark, data_dir).select("p6500").where(
        F.col("p6500").isNotNull()).distinct()
    return cells.select("p6500", parse_decimal("p6500").alias("income"))


def derive_wage_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly wage, log wage, experience and the female flag per merged record."""
    return stages.derived_rows(spark, data_dir).select(*DERIVED_COLUMNS)


def filter_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged records with a positive finite wage, plausible schooling and age."""
    return stages.valid_rows(spark, data_dir).select(*DERIVED_COLUMNS)


def wage_trim_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 1st and 99th percentiles of hourly wage over the valid rows."""
    return stages.wage_cutoffs(spark, data_dir).select("n", "p1", "p99")


def trim_wage_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records inside the 1st-99th percentile range of hourly wage."""
    return stages.trimmed_rows(spark, data_dir).select(*DERIVED_COLUMNS)


def prepare_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis table: merged, derived, validated, trimmed and banded.

    The numbers of rows kept and dropped are logged and written beside the table.
    """
    rows = stages.row_counts(spark, data_dir).first()
    LOG.info("analysis table: %d of %d merged records kept, %d dropped as invalid, %d as wage outliers",
             rows["kept"], rows["merged"], rows["merged"] - rows["valid"], rows["valid"] - rows["kept"])
    if not rows["kept"]:
        raise ValueError("no analysis rows remain after cleaning")
    return stages.analysis_table(spark, data_dir).select(*ANALYSIS_COLUMNS)
