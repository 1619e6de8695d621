"""Earnings-equation jobs: the pooled model, its reports, and group fits.

The base model regresses log hourly wage on years of schooling, potential
experience and its square, with HC3 robust errors. Group fits (segments,
departments, months, regions) run as one grouped job: the same two
aggregation passes with the group columns as keys, so thirty or three
thousand groups cost the same two scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import effects, regression
from ..operators.quantiles import exact_quantiles
from ..operators.util import broadcast_if_small
from ..sources import tables
from . import stages

LABEL = "log_wage"
BASE_TERMS = ["education", "experience", "experience_sq"]
CONTROLS = ["female", "informal"]
# A group is fitted only with more than this many rows.
MIN_GROUP_ROWS = 100
INPUTS = [tables.PERSON, tables.EMPLOYMENT]


def base_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model table of the pooled base equation (written)."""
    return stages.stage(
        spark, data_dir, "model_base", INPUTS,
        lambda: regression.fit_robust(stages.analysis_table(spark, data_dir), LABEL,
                                      BASE_TERMS))


def usable_controls_table(analysis: DataFrame) -> DataFrame:
    """Per candidate control: non-null analysis rows and whether it is usable."""
    counts = analysis.agg(*[F.count(F.col(c)).alias(c) for c in CONTROLS])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("control"), F.col(c).alias("non_null")) for c in CONTROLS
    ])).alias("s")).select("s.control", "s.non_null",
                           (F.col("s.non_null") > 0).alias("usable"))


def usable_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which optional controls (female, informal) can enter the wage model."""
    return usable_controls_table(stages.analysis_table(spark, data_dir))


def _usable(spark: SparkSession, data_dir: str) -> list[str]:
    rows = usable_controls(spark, data_dir).where("usable").select("control").collect()
    found = {r["control"] for r in rows}
    return [c for c in CONTROLS if c in found]


def wage_equation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base earnings equation: coefficient, HC3 error, z, p-value, stars per term."""
    return effects.coefficient_table(base_model(spark, data_dir)).select(
        "term", "term_order", "coefficient", "std_error", "z", "p_value", "stars")


def wage_equation_with_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earnings equation with the usable controls among female and informal."""
    terms = BASE_TERMS + _usable(spark, data_dir)
    models = stages.stage(
        spark, data_dir, "model_controls", INPUTS,
        lambda: regression.fit_robust(stages.analysis_table(spark, data_dir), LABEL, terms))
    return effects.coefficient_table(models).select(
        "term", "term_order", "coefficient", "std_error", "z", "p_value", "stars", "n")


def hc3_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full HC3 covariance matrix of the base coefficients."""
    return effects.covariance_table(base_model(spark, data_dir))


def confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% intervals of the base slopes."""
    return effects.confidence_intervals(effects.coefficient_table(base_model(spark, data_dir)))


def fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, rank, SSE, SST, R^2 and adjusted R^2 of the base equation."""
    return effects.fit_statistics(base_model(spark, data_dir))


def schooling_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return to a year of schooling, approximate (100 b1) and exact."""
    b1 = effects.coef("education")
    return base_model(spark, data_dir).select(
        "n", b1.alias("b1"), (F.lit(100.0) * b1).alias("approx_pct"),
        effects.exact_pct(b1).alias("exact_pct"))


def peak_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experience at which predicted earnings peak."""
    b2, b3 = effects.coef("experience"), effects.coef("experience_sq")
    return base_model(spark, data_dir).select(
        b2.alias("b2"), b3.alias("b3"), effects.peak_years(b2, b3).alias("peak_years"))


def marginal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marginal return to experience at 5 and 20 years."""
    b2, b3 = effects.coef("experience"), effects.coef("experience_sq")
    at = F.explode(F.array(F.lit(5.0), F.lit(20.0))).alias("experience")
    return (base_model(spark, data_dir).select(b2.alias("b2"), b3.alias("b3"), at)
            .select("experience", effects.marginal_pct(F.col("b2"), F.col("b3"),
                                                       F.col("experience"))
                    .alias("marginal_pct")))


def marginal_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marginal return to experience on 200 points from 0 to 50 years."""
    b2, b3 = effects.coef("experience"), effects.coef("experience_sq")
    return (base_model(spark, data_dir)
            .select(b2.alias("b2"), b3.alias("b3"), F.explode(effects.grid()).alias("g"))
            .select(F.col("g.point").alias("point"), F.col("g.x").alias("experience"),
                    effects.marginal_pct(F.col("b2"), F.col("b3"), F.col("g.x"))
                    .alias("marginal_pct")))


def median_education_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of education over the analysis rows (written)."""
    return stages.stage(
        spark, data_dir, "median_education", INPUTS,
        lambda: exact_quantiles(stages.analysis_table(spark, data_dir), "education", [0.5],
                                names=["median_education"])
        .select(F.col("n").alias("rows"), "median_education"))


def median_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median years of education, the anchor of predicted wage curves."""
    return median_education_table(spark, data_dir)


def _with_anchor(models: DataFrame, anchor: DataFrame) -> DataFrame:
    """Attach the pooled median education (one value) to each model row."""
    row = anchor.select("median_education").first()
    value = row["median_education"] if row is not None else None
    return models.withColumn("anchor", F.lit(value).cast("double"))


def predicted_wage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted log wage and wage over 0-50 years at median schooling, plus the peak."""
    models = _with_anchor(base_model(spark, data_dir), median_education_table(spark, data_dir))
    b0, b1 = effects.coef("intercept"), effects.coef("education")
    b2, b3 = effects.coef("experience"), effects.coef("experience_sq")
    base = models.select(b0.alias("b0"), b1.alias("b1"), b2.alias("b2"), b3.alias("b3"),
                         "anchor")
    points = base.select("*", F.explode(effects.grid()).alias("g")).select(
        "b0", "b1", "b2", "b3", "anchor", F.lit("grid").alias("kind"),
        F.col("g.point").alias("point"), F.col("g.x").alias("experience"))
    peak = base.select(
        "b0", "b1", "b2", "b3", "anchor", F.lit("peak").alias("kind"),
        F.lit(None).cast("int").alias("point"),
        effects.peak_years(F.col("b2"), F.col("b3")).alias("experience")).where(
        F.col("experience").isNotNull())
    both = points.unionByName(peak)
    lw = effects.predicted_log_wage(F.col("b0"), F.col("b1"), F.col("b2"), F.col("b3"),
                                    F.col("anchor"), F.col("experience"))
    return both.select("kind", "point", "experience", lw.alias("predicted_log_wage"),
                       F.exp(lw).alias("predicted_wage"))


def flagship_schooling_and_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw modules: what a year of schooling is worth, and when wages peak."""
    stages.require_rows(stages.analysis_table(spark, data_dir), "analysis rows")
    return effects.returns_summary(base_model(spark, data_dir)).select(
        "n", "b1", "exact_pct", "b1_std_error", "peak_years", "adj_r_squared")


# --- groups -----------------------------------------------------------------

def segment_rows(analysis: DataFrame, with_formality: bool) -> DataFrame:
    """Analysis rows with one copy per segment they belong to.

    Men and women always; formal and informal workers when informality is
    usable. A row with unknown informality is in neither formality segment.
    """
    labels = [F.when(F.col("female") == 0, F.lit("men")),
              F.when(F.col("female") == 1, F.lit("women"))]
    if with_formality:
        labels += [F.when(F.col("informal") == 0, F.lit("formal")),
                   F.when(F.col("informal") == 1, F.lit("informal"))]
    return (analysis.withColumn("segment", F.explode(F.array(*labels)))
            .where(F.col("segment").isNotNull()))


def segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base model per segment with more than 100 rows (written)."""
    def build():
        analysis = stages.analysis_table(spark, data_dir)
        rows = segment_rows(analysis, "informal" in _usable(spark, data_dir))
        return regression.fit_robust(rows, LABEL, BASE_TERMS, ["segment"],
                                     min_rows=MIN_GROUP_ROWS + 1)
    return stages.stage(spark, data_dir, "model_segments", INPUTS, build)


def segment_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and term: coefficient, robust error and the segment size."""
    return effects.coefficient_table(segment_models(spark, data_dir), ["segment"]).select(
        "segment", "term", "coefficient", "std_error", "n")


def segment_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted log-wage curves of men and women at the pooled median schooling."""
    models = _with_anchor(segment_models(spark, data_dir).where(
        F.col("segment").isin("men", "women")), median_education_table(spark, data_dir))
    b0, b1 = effects.coef("intercept"), effects.coef("education")
    b2, b3 = effects.coef("experience"), effects.coef("experience_sq")
    x = F.col("g.x")
    return models.select("segment", b0.alias("b0"), b1.alias("b1"), b2.alias("b2"),
                         b3.alias("b3"), "anchor", F.explode(effects.grid()).alias("g")
                         ).select(
        "segment", F.col("g.point").alias("point"), x.alias("experience"),
        effects.predicted_log_wage(F.col("b0"), F.col("b1"), F.col("b2"), F.col("b3"),
                                   F.col("anchor"), x).alias("predicted_log_wage"))


def segment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: size, return to schooling, experience terms, peak and fit."""
    s = effects.returns_summary(segment_models(spark, data_dir), ["segment"])
    return s.select("segment", "n", (F.lit(100.0) * F.col("b1")).alias("return_pct"),
                    "b2", "b3", "peak_years", "adj_r_squared")


def group_models(spark: SparkSession, data_dir: str, name: str, by: list[str],
                 rows=None) -> DataFrame:
    """Base model per group of ``by`` with more than 100 rows (written)."""
    def build():
        data = rows() if rows is not None else stages.analysis_table(spark, data_dir)
        return regression.fit_robust(data, LABEL, BASE_TERMS, by,
                                     min_rows=MIN_GROUP_ROWS + 1)
    return stages.stage(spark, data_dir, f"model_{name}", INPUTS + [tables.DEPARTMENTS], build)


def _departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return broadcast_if_small(
        tables.read_departments(spark, data_dir).select("dpto", "dept_name", "region"))


def returns_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return to schooling and peak experience per department."""
    s = effects.returns_summary(group_models(spark, data_dir, "dpto", ["dpto"]), ["dpto"])
    return s.join(_departments(spark, data_dir), "dpto", "left").select(
        "dpto", "dept_name", "region", "n", "b1", "b1_std_error", "exact_pct", "peak_years")


def returns_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return to schooling and peak experience per two-digit industry, as coded in
    the current employment record; rows without an industry form a group."""
    def rows():
        industry = stages.current_records(spark, data_dir, "employment").select(*stages.KEY, "rama2d")
        return stages.analysis_table(spark, data_dir).join(industry, stages.KEY)
    s = effects.returns_summary(group_models(spark, data_dir, "industry", ["rama2d"], rows), ["rama2d"])
    return s.select("rama2d", "n", "b1", "b1_std_error", "exact_pct", "peak_years")


def returns_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return to schooling and peak experience per survey month."""
    s = effects.returns_summary(group_models(spark, data_dir, "month", ["survey_month"]),
                                ["survey_month"])
    return s.select("survey_month", "n", "b1", "b1_std_error", "exact_pct", "peak_years")


def returns_by_department_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earnings-equation fits for every department and month in one job."""
    by = ["dpto", "survey_month"]
    s = effects.returns_summary(group_models(spark, data_dir, "dpto_month", by), by)
    return s.select(*by, "n", "b1", "b1_std_error", "b2", "b3", "peak_years")


def segment_fits_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment fits repeated for every survey month."""
    by = ["survey_month", "segment"]

    def rows():
        analysis = stages.analysis_table(spark, data_dir)
        return segment_rows(analysis, "informal" in _usable(spark, data_dir))
    s = effects.returns_summary(group_models(spark, data_dir, "segment_month", by, rows), by)
    return s.select(*by, "n", "b1", "peak_years")


def peak_experience_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak-earnings experience per region of the departments table."""
    def rows():
        regions = _departments(spark, data_dir).select("dpto", "region")
        return stages.analysis_table(spark, data_dir).join(regions, "dpto", "left")
    s = effects.returns_summary(group_models(spark, data_dir, "region", ["region"], rows),
                                ["region"])
    return s.select("region", "n", "b2", "b3", "peak_years")


def breusch_pagan_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breusch-Pagan test of the earnings equation within each department."""
    return group_models(spark, data_dir, "dpto", ["dpto"]).select(
        "dpto", "n", F.col("bp_lm").alias("lm"), F.col("bp_df").alias("df"),
        F.col("bp_p_value").alias("p_value"))
