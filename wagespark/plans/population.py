"""From the people in the survey to everyone of working age: weights, selection and missing pay."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import finite
from ..operators import effects, households, prepare, regression
from ..operators.calibration import calibrate, covered
from ..operators.probit import fit_probit, inverse_mills, linear_index
from ..operators.records import KEY
from . import stages
from .models import BASE_TERMS, INPUTS, LABEL, base_model

LOG = logging.getLogger(__name__)
WORKING_AGE = (15, 65)
SCHOOLING = (0, 25)
SELECTION_TERMS = ["education", "age", "age_sq", "female", "head"]
# Ways to group employed people whose sums the wage earners' weights have to meet.
WEIGHT_GROUPS = [["dpto"], ["survey_month"], ["female", "education_band"]]


def monthly_labour_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working-age and employed people, informality and mean wage, expanded to the population.

    One row per month and department, and one per month with a null department for the country.
    """
    people = stages.current_records(spark, data_dir, "person").where(F.col("p6040").between(*WORKING_AGE)).select(
        *KEY, "dpto", F.coalesce("fex_c", F.lit(0.0)).alias("weight"))
    jobs = stages.current_records(spark, data_dir, "employment").select(*KEY, "informal", F.lit(True).alias("employed"))
    wages = stages.analysis_table(spark, data_dir).select(*KEY, "hourly_wage")
    weight = F.col("weight")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, weight)), F.lit(0.0))
    paid = F.col("hourly_wage").isNotNull()
    sums = (people.join(jobs, KEY, "left").join(wages, KEY, "left")
            .groupingSets([["survey_month", "dpto"], ["survey_month"]], "survey_month", "dpto").agg(
                F.sum(weight).alias("working_age"), total(F.col("employed")).alias("employed"),
                total(F.col("informal") == 1).alias("informal"), total(F.col("informal").isNotNull()).alias("known"),
                F.sum(weight * F.col("hourly_wage")).alias("pay"), total(paid).alias("paid")))
    share = lambda part, whole: F.when(F.col(whole) != 0, 100 * F.col(part) / F.col(whole))
    return sums.select("survey_month", "dpto", "working_age", "employed",
                       share("employed", "working_age").alias("employment_rate"),
                       share("informal", "known").alias("informal_rate"),
                       F.when(F.col("paid") != 0, F.col("pay") / F.col("paid")).alias("mean_hourly_wage"))


def selection_corrected_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heckman's two-step earnings equation: who has a usable wage, and what a wage depends on given that.

    The first stage is a probit model over everyone of working age; the second adds its
    inverse Mills ratio to the earnings equation.
    """
    def people() -> DataFrame:
        persons = stages.current_records(spark, data_dir, "person").where(
            F.col("p6040").between(*WORKING_AGE) & F.col("p3042").between(*SCHOOLING))
        flag = lambda column, code: F.when(F.col(column) == code, 1.0).otherwise(0.0)
        wages = stages.analysis_table(spark, data_dir).select(*KEY, LABEL, *BASE_TERMS[1:])
        age = F.col("p6040").cast("double")
        return persons.select(*KEY, F.col("p3042").cast("double").alias("education"), age.alias("age"),
                              (age * age).alias("age_sq"), flag("p3271", 2).alias("female"),
                              flag("p6050", 1).alias("head")).join(wages, KEY, "left").withColumn(
            "selected", F.col(LABEL).isNotNull().cast("int"))

    def fit() -> DataFrame:
        rows = stages.stage(spark, data_dir, "selection_rows", INPUTS, people)
        n, beta = fit_probit(rows, "selected", SELECTION_TERMS)
        mills = inverse_mills(linear_index(SELECTION_TERMS, beta))
        wages = regression.fit_ols(rows.where("selected = 1").withColumn("mills", mills), LABEL, BASE_TERMS + ["mills"])
        chosen = spark.createDataFrame([("selection", term, b, n) for term, b in zip(
            [regression.INTERCEPT, *SELECTION_TERMS], beta)], "stage string, term string, coefficient double, n long")
        return chosen.unionByName(wages.select("n", F.explode(F.arrays_zip("terms", "beta")).alias("t")).select(
            F.lit("wage").alias("stage"), F.col("t.terms").alias("term"), F.col("t.beta").alias("coefficient"), "n"))
    return stages.stage(spark, data_dir, "selection_model", INPUTS, fit)


def predict_missing_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted wage and income of employed people whose own pay or hours are missing or unusable."""
    b0, *slopes = (effects.coef(term) for term in [regression.INTERCEPT, *BASE_TERMS])
    model = base_model(spark, data_dir).select(b0, *slopes).first()
    derived = stages.derived_rows(spark, data_dir)
    unpaid = derived.where(F.col("education").between(*SCHOOLING) & F.col("age").between(*WORKING_AGE)
                           & ~F.coalesce(F.col("hourly_wage") > 0, F.lit(False)))
    log_wage = linear_index(BASE_TERMS, list(model) if model else [None] * 4)
    return (unpaid.withColumn("predicted_log_wage", log_wage.cast("double"))
            .withColumn("predicted_wage", F.exp("predicted_log_wage"))
            .select(*KEY, "predicted_log_wage", "predicted_wage",
                    F.when(F.col("monthly_hours") > 0, F.col("predicted_wage") * F.col("monthly_hours"))
                    .alias("predicted_income")))


def household_low_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income from work per household member, and the people below half its median, by month and department."""
    return households.low_income(*[stages.current_records(spark, data_dir, m) for m in ("person", "employment")])


def employed_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employed people of working age with a weight: whether they are analysis rows (``earner``), and
    whether each of their weight groups has one (``covered``) (written)."""
    def build() -> DataFrame:
        weights = stages.current_records(spark, data_dir, "employment").select(*KEY, finite(F.col("fex_c")).alias("fex_c"))
        earners = stages.analysis_table(spark, data_dir).select(*KEY, F.lit(True).alias("earner"))
        people = (stages.derived_rows(spark, data_dir)
                  .where(F.col("education").between(*SCHOOLING) & F.col("age").between(*WORKING_AGE))
                  .select(*KEY, "dpto", "female", "education").join(weights.where("fex_c > 0"), KEY)
                  .join(earners, KEY, "left").withColumn("earner", F.coalesce("earner", F.lit(False))))
        return covered(prepare.education_bands(people), "earner", WEIGHT_GROUPS)
    return stages.stage(spark, data_dir, "employed_people", INPUTS, build)


def wage_earner_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights with which the analysis rows stand for all employed people, those without usable pay included.

    People in a group without any earner cannot be stood for; their number is logged, and ``employed_people``
    lists them. Fails if no weights meet the sums of all groups.
    """
    people = employed_people(spark, data_dir)
    left_out = people.where("not covered").agg(F.count("*"), F.coalesce(F.sum("fex_c"), F.lit(0.0))).first()
    LOG.info("wage earner weights: %d people (weight %.1f) left out for want of earners in their group", *left_out)
    return calibrate(people.where("covered"), "earner", "fex_c", WEIGHT_GROUPS).select(
        *KEY, "fex_c", F.col("calibrated").alias("weight"))
