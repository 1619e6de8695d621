"""The earnings equation under other choices: income column, controls, and uncorrected records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import effects, regression
from ..operators.prepare import Roles, analysis_rows
from . import stages
from .models import BASE_TERMS, CONTROLS, INPUTS, LABEL, MIN_GROUP_ROWS, group_models, usable_controls

INCOME_SOURCES = ("p6500", "inglabo")
CONTROL_CHOICES = {"none": (), "female": ("female",), "informal": ("informal",),
                   "female+informal": ("female", "informal")}


def compare_income_sources(spark: SparkSession, data_dir: str,
                           sources: Sequence[str] = INCOME_SOURCES) -> DataFrame:
    """Size, mean wage and earnings equation of the whole preparation with each income column.

    Fails if a column is absent. A column that leaves no rows has counts of 0 and no figures.
    """
    def one(source: str) -> DataFrame:
        choices = stages.Choices(roles=Roles(income=source))
        analysis = stages.analysis_table(spark, data_dir, choices)
        counts = stages.row_counts(spark, data_dir, choices).select(
            F.lit(source).alias("income_source"), F.col("valid").alias("valid_rows"), F.col("kept").alias("n"),
            F.lit(analysis.agg(F.avg("hourly_wage")).first()[0]).cast("double").alias("mean_hourly_wage"))
        models = stages.stage(spark, data_dir, choices.name("model_by_income"), INPUTS, lambda: regression.fit_robust(
            analysis.withColumn("income_source", F.lit(source)), LABEL, BASE_TERMS, ["income_source"]))
        found = effects.returns_summary(models, ["income_source"]).drop("n")
        return counts.join(found, "income_source", "left")
    return reduce(DataFrame.unionByName, map(one, sources)).select(
        "income_source", "valid_rows", "n", "mean_hourly_wage", "b1", "b1_std_error", "exact_pct", "peak_years")


def compare_control_choices(spark: SparkSession, data_dir: str,
                            choices: Mapping[str, Sequence[str]] = CONTROL_CHOICES) -> DataFrame:
    """The earnings equation with each named list of controls, all fitted in the same two passes.

    A control without any value is left out. Each model uses the rows that have all of its
    variables: a row counts once for each, with 0 for the controls that the model lacks.
    """
    usable = {r["control"] for r in usable_controls(spark, data_dir).where("usable").collect()}
    chosen = {name: [c for c in CONTROLS if c in controls and c in usable] for name, controls in choices.items()}
    unknown = {c for controls in choices.values() for c in controls} - set(CONTROLS)
    if unknown:
        raise ValueError(f"no such control: {', '.join(sorted(unknown))}")
    used = [c for c in CONTROLS if any(c in controls for controls in chosen.values())]
    copies = F.explode(F.array(*[F.struct(
        F.lit(name).alias("specification"),
        *[(F.col(c).cast("double") if c in controls else F.lit(0.0)).alias(f"with_{c}") for c in used])
        for name, controls in chosen.items()]))
    rows = stages.analysis_table(spark, data_dir).select(LABEL, *BASE_TERMS, copies.alias("c")).select(
        LABEL, *BASE_TERMS, "c.specification", *[F.col(f"c.with_{c}").alias(c) for c in used])
    models = regression.fit_robust(rows, LABEL, BASE_TERMS + used, ["specification"])
    terms = F.coalesce(*[F.when(F.col("specification") == name, F.array(*map(F.lit, [*BASE_TERMS, *controls])))
                         for name, controls in chosen.items()])
    fit = models.select("specification", "adj_r_squared")
    table = effects.coefficient_table(models, ["specification"]).join(fit, "specification")
    place = F.coalesce(F.array_position(terms, F.col("term")), F.lit(0)).cast("int")
    return table.where((F.col("term") == regression.INTERCEPT) | (place > 0)).select(
        "specification", "term", (place + 1).alias("term_order"), "coefficient", "std_error", "p_value", "n",
        "adj_r_squared")


def revision_impact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's rows, mean log wage and return to schooling, as first delivered and as corrected."""
    by = ["survey_month"]

    def one(version: str) -> DataFrame:
        analysis = stages.analysis_table(spark, data_dir, stages.Choices(version=version))
        models = group_models(spark, data_dir, "month" if version == "current" else f"month_{version}", by, lambda: analysis)
        sizes = analysis.groupBy(*by).agg(F.count("*").alias(f"{version}_n"),
                                          F.avg(LABEL).alias(f"{version}_mean_log_wage"))
        return sizes.join(models.select(*by, effects.coef("education").alias(f"{version}_b1")), by, "left")
    count = lambda version: F.coalesce(f"{version}_n", F.lit(0)).alias(f"{version}_n")
    return one("first").join(one("current"), by, "full").select(
        *by, count("first"), count("current"), "first_mean_log_wage", "current_mean_log_wage", "first_b1", "current_b1")


def wage_equation_of(source: DataFrame, key: list[str], roles: Roles) -> DataFrame:
    """The earnings equation of any table that has the roles' columns, from its raw rows on."""
    models = regression.fit_robust(analysis_rows(source, key, roles), LABEL, BASE_TERMS)
    return effects.coefficient_table(models).select("term", "term_order", "coefficient", "std_error", "p_value", "n")
