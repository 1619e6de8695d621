"""What households live on per person, and who falls below the low-income line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import finite, number
from .ranks import running_totals
from .records import KEY
from .util import materialize

HOUSEHOLD = [k for k in KEY if k != "orden"]
MONTH = "survey_month"
# Sums of weights that differ by less than this share count as equal.
ROUNDING = 1e-12


def weighted_medians(df: DataFrame, value: str, weight: str, by: str) -> DataFrame:
    """Per group the least value up to which rows hold at least half the weight; ``median`` is null without weight."""
    values = df.groupBy(by, value).agg(F.sum(weight).alias("held"))
    ranked = running_totals(values, [value], {"before": "held"}, [by])
    total = ranked.groupBy(by).agg(F.sum("held").alias("total"))
    reached = (F.col("total") > 0) & (2 * (F.col("before") + F.col("held")) >= F.col("total") * (1 - ROUNDING))
    return ranked.join(total, by).groupBy(by).agg(F.min(F.when(reached, F.col(value))).alias("median"))


def people_in_households(person: DataFrame, employment: DataFrame) -> DataFrame:
    """Weight of a household's people in each department, with the household's income per head.

    ``per_head`` is null if anybody's income is unreadable or negative. People without an
    employment record earn nothing. Department and weight come from the person record where there is one.
    """
    weight = F.coalesce(F.greatest(finite(F.col("fex_c")), F.lit(0.0)), F.lit(0.0))
    persons = person.select(*KEY, F.struct("dpto", weight.alias("weight")).alias("person"))
    jobs = employment.select(*KEY, F.struct("dpto", weight.alias("weight")).alias("job"),
                             number(employment, "p6500").alias("income"))
    income = F.when(F.col("job").isNull(), 0.0).otherwise(F.col("income"))
    people = persons.join(jobs, KEY, "full").select(
        *HOUSEHOLD, F.coalesce("person", "job").alias("at"), income.alias("income"))
    parts = materialize(people.groupBy(*HOUSEHOLD, F.col("at.dpto").alias("dpto")).agg(
        F.sum("at.weight").alias("weight"), F.count("*").alias("members"), F.sum("income").alias("income"),
        F.count_if(F.col("income").isNull() | (F.col("income") < 0)).alias("unclear")))
    per_head = F.when(F.sum("unclear") == 0, F.sum("income") / F.sum("members"))
    return parts.select(*HOUSEHOLD, "dpto", "weight").join(
        parts.groupBy(*HOUSEHOLD).agg(per_head.alias("per_head")), HOUSEHOLD)


def low_income(person: DataFrame, employment: DataFrame) -> DataFrame:
    """Per month and department, and per month with a null department for the country: people,
    mean income per head, and the percentage of people below half the country's median."""
    people = materialize(people_in_households(person, employment))
    lines = weighted_medians(people.where("per_head is not null"), "per_head", "weight", MONTH).select(
        MONTH, (F.col("median") / 2).alias("low_income_line"))
    known, weight = F.col("per_head").isNotNull(), F.col("weight")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, weight)), F.lit(0.0))
    sums = people.join(lines, MONTH, "left").groupingSets([[MONTH, "dpto"], [MONTH]], MONTH, "dpto").agg(
        F.sum("weight").alias("people"), total(~known).alias("unknown_people"), total(known).alias("known"),
        F.sum(weight * F.col("per_head")).alias("income"), F.max("low_income_line").alias("low_income_line"),
        total(F.col("per_head") < F.col("low_income_line")).alias("low"))
    share = lambda part: F.when(F.col("known") > 0, F.col(part) / F.col("known"))
    return sums.select(MONTH, "dpto", "people", "unknown_people", share("income").alias("mean_per_head"),
                       "low_income_line", (100 * share("low")).alias("low_income_pct"))
