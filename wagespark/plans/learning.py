"""Wages predicted from all that the survey records about a worker."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import regression
from ..operators.probit import linear_index
from ..session import table_path
from . import stages
from .models import BASE_TERMS, INPUTS, LABEL

KEY = stages.KEY
# Characteristics that enter with one effect per value; a missing value is one of its own.
KINDS = ["dpto", "clase", "month", "p3271", "p6050", "informal", "p6430", "rama2d", "schooling", "hours_band"]
AMOUNTS = ["education", "experience", "experience_sq", "log_hours"]
HELD_OUT = "directorio % 5 = 0"
PENALTY = 1e-4


def worker_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis rows with the inputs of the learned model; nothing in them derives from income."""
    jobs = stages.current_records(spark, data_dir, "employment").select(
        *KEY, "clase", "informal", "p6430", "rama2d", F.col("p6800").cast("double").alias("hours"))
    persons = stages.current_records(spark, data_dir, "person").select(*KEY, "p3271", "p6050")
    rows = stages.analysis_table(spark, data_dir).select(*KEY, "dpto", LABEL, *BASE_TERMS)
    found = rows.join(jobs, KEY).join(persons, KEY, "left").withColumns({
        "month": F.col("survey_month"), "schooling": F.col("education"), "hours_band": F.floor(F.col("hours") / 8),
        "log_hours": F.log(F.greatest("hours", F.lit(1.0)))})
    return found.select(*KEY, LABEL, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in AMOUNTS],
                        *[F.coalesce(F.col(c).cast("string"), F.lit("missing")).alias(c) for c in KINDS])


def wage_learner() -> Pipeline:
    """Slightly shrunk regression on amounts and one effect per value; values never seen get none.

    Huber's loss keeps mistyped incomes, thousands of times too small, from pulling the line down.
    """
    codes = [f"{c}_code" for c in KINDS]
    return Pipeline(stages=[
        StringIndexer(inputCols=KINDS, outputCols=codes, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=codes, outputCols=[f"{c}_flags" for c in KINDS], handleInvalid="keep"),
        VectorAssembler(inputCols=[*AMOUNTS, *[f"{c}_flags" for c in KINDS]], outputCol="features"),
        LinearRegression(labelCol=LABEL, predictionCol="predicted_log_wage", loss="huber", regParam=PENALTY, maxIter=200)])


def learned_wage_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log wage of workers in unseen dwellings: actual, by the earnings equation, and by the learned model.

    Both models learn from the other dwellings only. The learned model is saved in a folder of its own under
    ``wage_models`` in the shared folder, to score later records with ``PipelineModel.load``.
    """
    def predict() -> DataFrame:
        rows = stages.stage(spark, data_dir, "worker_features", INPUTS, lambda: worker_features(spark, data_dir))
        learning = stages.require_rows(rows.where(f"not ({HELD_OUT})"), "rows to learn from")
        model = wage_learner().fit(learning)
        model.write().save(table_path(spark, "wage_models", uuid.uuid4().hex))
        equation = regression.fit_ols(learning, LABEL, BASE_TERMS).first()
        return model.transform(rows.where(HELD_OUT)).select(
            *KEY, LABEL, linear_index(BASE_TERMS, list(equation["beta"])).alias("equation_log_wage"), "predicted_log_wage")
    return stages.stage(spark, data_dir, "learned_wages", INPUTS, predict)
