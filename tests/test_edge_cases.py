"""Inputs that once stopped a job or gave an old result: small made-up tables."""

from __future__ import annotations

import datetime
import shutil

from pyspark.sql import functions as F

from wagespark.operators import effects, regression
from wagespark.operators.diagnostics import shapiro_wilk
from wagespark.operators.merge import merge_current
from wagespark.operators.quantiles import exact_quantiles
from wagespark.plans.stages import stage
from wagespark.streaming.arrivals import row_digest


def test_stage_follows_its_input_behind_a_uri(spark, tmp_path):
    data_dir = f"file://{tmp_path}"

    def rows() -> int:
        return stage(spark, data_dir, "copy", ["t"],
                     lambda: spark.read.parquet(f"{data_dir}/t.parquet")).count()

    spark.range(10).write.parquet(f"{data_dir}/t.parquet")
    assert rows() == 10 and rows() == 10
    shutil.move(f"{tmp_path}/t.parquet", f"{tmp_path}/old")
    spark.range(7).write.parquet(f"{data_dir}/t.parquet")
    assert rows() == 7


def test_groups_too_small_for_errors_leave_others_alone(spark):
    rows = [("small", float(i), float(i)) for i in range(2)]
    rows += [("lever", 0.0, float(i)) for i in range(5)] + [("lever", 1.0, 9.0)]
    rows += [("large", float(i % 7), float(i % 7) + (i % 3)) for i in range(60)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    models = regression.fit_robust(df, "y", ["x"], by=["g"])
    found = {(r["g"], r["term_order"]): r for r in effects.coefficient_table(models, ["g"]).collect()}
    assert found["small", 2]["std_error"] is None and found["lever", 2]["std_error"] is None
    assert found["large", 2]["std_error"] > 0


def test_shapiro_wilk_of_tiny_samples_is_null(spark):
    for size in (1, 2, 3, 11):
        row = shapiro_wilk(spark.range(size).select(F.col("id").cast("double").alias("residual"))).first()
        assert (row["sample_size"], row["w"], row["p_value"]) == (size, None, None)


def test_quantiles_of_nothing_are_one_null_row(spark):
    df = spark.createDataFrame([], "v double")
    assert [tuple(r) for r in exact_quantiles(df, "v", [0.5], names=["mid"]).collect()] == [(0, None)]


def test_absent_informal_column_is_unknown(spark):
    employment = spark.createDataFrame([(1, "11", "5", 40.0)], "k int, dpto string, p6500 string, p6800 double")
    person = spark.createDataFrame([(1, 30, 1, 11)], "k int, p6040 int, p3271 int, p3042 int")
    assert merge_current(employment, person, ["k"]).first()["informal"] is None


def test_row_digest_tells_microseconds_apart(spark):
    at = datetime.datetime(2024, 1, 1, 0, 0, 0, 1)
    rows = spark.createDataFrame([(at,), (at.replace(microsecond=2),), (at,)], "t timestamp")
    assert rows.select(row_digest(rows)).distinct().count() == 2
