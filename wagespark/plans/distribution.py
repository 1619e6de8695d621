"""How wages differ between people: low and high earners, departments, men and women."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.distributions import chi2_upper_tail
from ..operators import effects, regression
from ..operators.inequality import inequality
from ..operators.quantile_regression import fit_quantiles
from ..operators.ranks import same_keys
from . import stages
from .models import BASE_TERMS, INPUTS, LABEL, MIN_GROUP_ROWS

PERCENTS = (10, 25, 50, 75, 90)
DIMENSIONS = {"sex": "female", "formality": "informal", "zone": "clase", "department": "dpto", "industry": "rama2d",
              "month": "survey_month"}


def returns_across_wage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earnings equation for low, middle and high earners: one line per percentile of log wage.

    ``mean_loss`` is within 0.0005% of the least possible.
    """
    lines = stages.stage(spark, data_dir, "quantile_lines", INPUTS, lambda: fit_quantiles(
        stages.analysis_table(spark, data_dir), LABEL, BASE_TERMS, [p / 100 for p in PERCENTS]))
    return lines.select(F.round(F.col("quantile") * 100).cast("int").alias("percent"), "n",
                        *[F.col("beta")[i].alias(f"b{i}") for i in range(4)], "mean_loss")


def with_country(df: DataFrame, group: str) -> DataFrame:
    """Every row twice: in its group, and with a null group that stands for the whole country."""
    return df.withColumn(group, F.explode(F.array(F.col(group), F.lit(None).cast("string"))))


def wage_inequality_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact wage percentiles, their ratio, and the Gini coefficient, per department and for the country."""
    rows = with_country(stages.analysis_table(spark, data_dir).select("dpto", "hourly_wage"), "dpto")
    found = inequality(rows, "hourly_wage", ["dpto"], {"p10": 0.1, "p50": 0.5, "p90": 0.9})
    return found.select("dpto", "n", "p10", "p50", "p90", (F.col("p90") / F.col("p10")).alias("p90_p10"), "gini")


def gender_gap_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-wage gap between men and women, and how much of it schooling and experience explain.

    Differences in schooling and experience are valued at what they bring men. Groups with more than 100
    men and 100 women appear: each department, and the country with a null department.
    """
    rows = with_country(stages.analysis_table(spark, data_dir).select("dpto", "female", LABEL, *BASE_TERMS), "dpto")
    men = F.col("female") == 0
    means = rows.groupBy("dpto").agg(F.count_if(men).alias("men"), F.count_if(~men).alias("women"), *[
        (F.avg(F.when(men, F.col(c))) - F.avg(F.when(~men, F.col(c)))).alias(f"gap_{c}") for c in [LABEL, *BASE_TERMS]])
    models = regression.fit_ols(rows.where(men), LABEL, BASE_TERMS, ["dpto"], min_rows=MIN_GROUP_ROWS + 1)
    models, same = same_keys(means, models.select("dpto", "terms", "beta"), ["dpto"])
    part = lambda term: F.col(f"gap_{term}") * effects.coef(term)
    return (means.where((F.col("men") > MIN_GROUP_ROWS) & (F.col("women") > MIN_GROUP_ROWS)).join(models, same)
            .select("dpto", "men", "women", F.col(f"gap_{LABEL}").alias("gap"),
                    part("education").alias("explained_education"),
                    (part("experience") + part("experience_sq")).alias("explained_experience"))
            .withColumn("unexplained", F.col("gap") - F.col("explained_education") - F.col("explained_experience")))


def where_returns_differ(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the return to schooling differs between groups by more than chance, for six ways to group.

    Every group with more than 100 rows has its own earnings equation; all are fitted in the same two passes.
    ``q`` sums the squared distances of the returns from their weighted mean, in standard errors; by chance
    alone it follows a chi-square distribution.
    """
    def fit() -> DataFrame:
        jobs = stages.current_records(spark, data_dir, "employment").select(*stages.KEY, "clase", "rama2d")
        rows = stages.analysis_table(spark, data_dir).join(jobs, stages.KEY)
        groups = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(column).cast("string").alias("group"))
                                     for name, column in DIMENSIONS.items()]))
        rows = rows.select(LABEL, *BASE_TERMS, groups.alias("g")).select(LABEL, *BASE_TERMS, "g.*").where("group is not null")
        return regression.fit_robust(rows, LABEL, BASE_TERMS, ["dimension", "group"], min_rows=MIN_GROUP_ROWS + 1)
    b, s = effects.coef("education"), effects.coef("education", "std_error")
    found = stages.stage(spark, data_dir, "model_dimensions", INPUTS, fit).select(
        "dimension", b.alias("b"), s.alias("s")).where("s > 0")
    weight = 1 / (F.col("s") * F.col("s"))
    mean = F.sum(F.col("b") * weight) / F.sum(weight)
    common = found.groupBy("dimension").agg(F.count("*").cast("int").alias("groups"), mean.alias("common_b"),
                                            F.min("b").alias("lowest_b"), F.max("b").alias("highest_b"))
    apart = (F.col("b") - F.col("common_b")) / F.col("s")
    q = found.join(common, "dimension").groupBy("dimension").agg(F.sum(apart * apart).alias("q"))
    return common.where("groups > 1").join(q, "dimension").withColumn(
        "p_value", chi2_upper_tail(F.col("q"), F.col("groups") - 1))
