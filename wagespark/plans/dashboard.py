"""Publish every table behind the dashboard as one consistent set."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ..session import table_path
from . import describe, diagnostics, models, preparation, stages

TABS = {
    "data": [preparation.merge_summary, describe.cleaning_summary],
    "exploration": [
        describe.headline_metrics, describe.wage_histogram, describe.log_wage_density, describe.normal_overlay,
        describe.education_wage_profile, describe.band_box_summary, describe.band_box_outliers,
        describe.experience_profile_by_sex, describe.gender_gap_by_band, describe.describe_variables],
    "model": [models.wage_equation_fit, models.confidence_intervals, models.fit_statistics, models.schooling_return],
    "peak": [models.peak_experience, models.marginal_returns, models.marginal_return_curve, models.predicted_wage_curve],
    "groups": [models.segment_curves, models.segment_comparison],
    "diagnostics": [diagnostics.diagnostic_sample, diagnostics.prediction_bounds, diagnostics.qq_points,
                    diagnostics.qq_line, diagnostics.diagnostic_table],
}
# Reports computed at the same time; most are too small to keep a cluster busy.
AT_ONCE = 4


def publish_dashboard_tables(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write all dashboard tables and list them with their row counts.

    Each run writes a set of its own under ``folder`` (by default ``dashboard`` in the shared folder). Only when
    all its tables are written does the set get its entry in ``folder/published``, and readers take
    the latest entry: they see the former set or the new one, never a mixture. Former sets are kept.
    """
    folder = folder or table_path(spark, "dashboard")
    stages.require_rows(stages.analysis_table(spark, data_dir), "analysis rows")
    name = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def write(job: tuple) -> tuple[str, str, int]:
        tab, report = job
        path = f"{folder}/{name}/{report.__name__}"
        report(spark, data_dir).write.parquet(path)
        return tab, report.__name__, spark.read.parquet(path).count()

    with ThreadPoolExecutor(AT_ONCE) as pool:
        written = list(pool.map(write, [(tab, report) for tab, reports in TABS.items() for report in reports]))
    entry = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/published/{name}")
    entry.getFileSystem(spark._jsc.hadoopConfiguration()).create(entry, False).close()
    return spark.createDataFrame(written, "tab string, table_name string, rows long")


def published_table(spark: SparkSession, table_name: str, folder: str | None = None) -> DataFrame:
    """A table of the latest complete set."""
    folder = folder or table_path(spark, "dashboard")
    entries = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/published")
    found = entries.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(entries)
    return spark.read.parquet(f"{folder}/{max(entry.getPath().getName() for entry in found)}/{table_name}")
