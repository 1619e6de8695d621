"""Anonymous microdata for the public."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.anonymity import release_levels
from ..sources import tables
from . import stages

LOG = logging.getLogger(__name__)
LEAST_ROWS = 10
LEVELS = [["dpto", "female", "age", "education"],
          ["dpto", "female", "age_from", "education_band"],
          ["region", "female", "age_from", "education_band"]]
INPUTS = [tables.PERSON, tables.EMPLOYMENT, "departments"]


def release(rows: DataFrame) -> DataFrame:
    """Released columns of every row; ``detail_level`` is null for rows to withhold."""
    level = F.col("detail_level")
    return release_levels(rows.withColumn("age_from", (F.floor(F.col("age") / 10) * 10).cast("int")), LEVELS, LEAST_ROWS).select(
        "detail_level", "region", F.when(level < 3, F.col("dpto")).alias("dpto"), "female", "age_from",
        F.when(level == 1, F.col("age")).alias("age"), F.when(level == 1, F.col("education")).alias("education"),
        "education_band", "hourly_wage")


def public_use_microdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis rows in which at least ten rows share every combination of characteristics.

    Age, schooling and department are given where enough rows agree on them, else age groups, education bands
    and regions. The table has no ids and is sorted by its own columns, so its order tells nothing. How many
    rows each level released, and how many were withheld, is logged.
    """
    def judge() -> DataFrame:
        regions = tables.read_table(spark, data_dir, "departments").select("dpto", "region")
        return release(stages.analysis_table(spark, data_dir).select(
            "dpto", "female", "age", "education", "education_band", "hourly_wage").join(regions, "dpto", "left"))

    def publish() -> DataFrame:
        judged = stages.stage(spark, data_dir, "microdata_levels", INPUTS, judge)
        for row in judged.groupBy("detail_level").count().orderBy("detail_level").collect():
            LOG.info("microdata: %d rows %s", row["count"], f"released at level {row['detail_level']}"
                     if row["detail_level"] else "withheld")
        released = judged.where("detail_level is not null")
        return released.orderBy(*released.columns)
    return stages.stage(spark, data_dir, "microdata", INPUTS, publish)
