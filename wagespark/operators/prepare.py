"""From merged survey records to the analysis table of the wage equation.

The steps follow the usual treatment of labour-force microdata:

1. bind source columns to model roles (income, hours, education, age, sex,
   informality);
2. derive hourly wage (monthly income over weekly hours times 4.33), its
   log, potential experience ``max(0, age - education - 6)`` and its square,
   and a female indicator;
3. keep rows with a positive finite wage, education 0-25 and age 15-65;
4. drop wages outside the exact 1st-99th percentile range of the valid rows;
5. band education into six right-closed levels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import finite, number
from .quantiles import exact_quantiles
from .util import materialize

# Average number of weeks in a month, used to turn weekly hours monthly.
WEEKS_PER_MONTH = 4.33
# Potential experience starts at this age plus the years of schooling.
SCHOOL_START_AGE = 6


@dataclass(frozen=True)
class Roles:
    """Source column of each model role.

    Without an ``hours`` column, ``income`` is an hourly wage already. ``woman`` is the
    code that stands for women in the ``sex`` column.
    """

    income: str = "p6500"
    hours: str | None = "p6800"
    informal: str = "informal"
    education: str = "p3042"
    age: str = "p6040"
    sex: str = "p3271"
    woman: int = 2


DEFAULT_ROLES = Roles()
EMPLOYMENT_ROLES = ("income", "hours", "informal")
OPTIONAL_ROLES = ("informal",)


def bind_roles(employment: DataFrame, person: DataFrame,
               roles: Roles = DEFAULT_ROLES) -> list[tuple[str, str, str, bool]]:
    """Resolve each role to ``(role, table, column, present)``.

    A required role whose column is absent is an error; an absent
    informality column binds to missing values.
    """
    out = []
    for role in ("income", "hours", "informal", "education", "age", "sex"):
        column = getattr(roles, role)
        if role == "hours" and column is None:
            continue
        table, df = (("employment_records", employment) if role in EMPLOYMENT_ROLES
                     else ("person_records", person))
        present = column in df.columns
        if not present and role not in OPTIONAL_ROLES:
            raise ValueError(f"role {role!r}: column {column!r} is missing from {table}")
        out.append((role, table, column, present))
    return out


def derive_wage_variables(merged: DataFrame, key: list[str],
                          roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Add income, hours, wage, log wage, experience and the female flag.

    No row is dropped.
    """
    income = number(merged, roles.income)
    if roles.hours is not None:
        monthly_hours = F.col(roles.hours).cast("double") * F.lit(WEEKS_PER_MONTH)
        wage = F.try_divide(F.col("income"), F.col("monthly_hours"))
    else:
        monthly_hours = F.lit(None).cast("double")
        wage = F.col("income")
    informal = (F.col(roles.informal).cast("double") if roles.informal in merged.columns
                else F.lit(None).cast("double"))
    education = F.col(roles.education).cast("double")
    age = F.col(roles.age).cast("double")
    experience = F.when(
        F.col("age").isNotNull() & F.col("education").isNotNull(),
        F.greatest(F.lit(0.0), F.col("age") - F.col("education") - F.lit(SCHOOL_START_AGE)))
    keep = [c for c in ("dpto",) if c in merged.columns]
    return (merged
            .withColumns({"income": income, "monthly_hours": monthly_hours})
            .withColumn("hourly_wage", finite(wage))
            .withColumns({
                "log_wage": F.when(F.col("hourly_wage") > 0, F.log(F.col("hourly_wage"))),
                "education": education,
                "age": age,
            })
            .withColumn("experience", experience)
            .select(*key, *keep, "income", "monthly_hours", "hourly_wage", "log_wage",
                    "education", "age", "experience",
                    (F.col("experience") * F.col("experience")).alias("experience_sq"),
                    F.when(F.col(roles.sex) == roles.woman, 1).otherwise(0).cast("int").alias("female"),
                    informal.alias("informal")))


def valid_rows(derived: DataFrame) -> Column:
    """Positive finite wage, education 0-25, age 15-65, known experience."""
    return (
        (F.col("hourly_wage") > 0)
        & F.col("education").between(0, 25)
        & F.col("age").between(15, 65)
        & (F.col("experience") >= 0)
        & F.col("log_wage").isNotNull()
        & ~F.isnan(F.col("log_wage"))
    )


def filter_valid(derived: DataFrame) -> DataFrame:
    return derived.where(F.coalesce(valid_rows(derived), F.lit(False)))


def wage_cutoffs(valid: DataFrame, lo: float = 0.01, hi: float = 0.99,
                 by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Exact ``lo`` and ``hi`` percentiles of hourly wage (``n``, ``p1``, ``p99``)."""
    return exact_quantiles(valid, "hourly_wage", [lo, hi], by=by, names=["p1", "p99"])


def trim_wages(valid: DataFrame, cutoffs: DataFrame,
               by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Rows with ``p1 <= hourly_wage <= p99``; cut-off rows are kept.

    The cut-off table has one row per group; it is joined by the group
    keys, or attached as literals when there are no groups.
    """
    if not by:
        row = cutoffs.first()
        if row is None or row["p1"] is None:
            return valid.limit(0)
        return valid.where(F.col("hourly_wage").between(F.lit(row["p1"]), F.lit(row["p99"])))
    cut = cutoffs.select(*by, "p1", "p99")
    return (valid.join(cut, list(by))
            .where(F.col("hourly_wage").between(F.col("p1"), F.col("p99")))
            .drop("p1", "p99"))


# Right-closed education bands: upper edge in years, label and order.
EDUCATION_BANDS = [
    (5, "primary", 1),
    (10, "lower_secondary", 2),
    (11, "high_school", 3),
    (15, "technical", 4),
    (16, "university", 5),
    (25, "postgraduate", 6),
]
LOWEST_EDGE = -1


def education_bands(df: DataFrame, column: str = "education") -> DataFrame:
    """Add ``education_band`` and ``band_order`` for (-1, 5], (5, 10], ... (16, 25]."""
    label = None
    order = None
    x = F.col(column)
    for edge, name, rank in EDUCATION_BANDS:
        cond = (x > LOWEST_EDGE) & (x <= edge)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        order = F.when(cond, F.lit(rank)) if order is None else order.when(cond, F.lit(rank))
    return df.withColumns({"education_band": label, "band_order": order.cast("int")})


def analysis_rows(source: DataFrame, key: list[str], roles: Roles) -> DataFrame:
    """All steps from a source with the roles' columns to the analysis table."""
    valid = filter_valid(materialize(derive_wage_variables(source, key, roles)))
    return education_bands(trim_wages(valid, wage_cutoffs(valid)))
