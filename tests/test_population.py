"""Probit model, selection-corrected returns and predicted wages against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wagespark.operators import probit
from wagespark.plans import models, population, preparation
from wagespark.plans.reference_sql import ANALYSIS_CTES

from .compare import arrays

_erf = np.vectorize(math.erf)


def _cdf(z):
    return (1 + _erf(z / math.sqrt(2))) / 2


def _probit(xs, yes):
    """Fisher scoring on scaled terms."""
    scale = np.abs(xs).max(axis=0)
    us, beta = xs / scale, np.zeros(xs.shape[1])
    for _ in range(100):
        z = us @ beta
        p, density = _cdf(z), np.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        weight = density / (p * (1 - p))
        step = np.linalg.solve((us * (weight * density)[:, None]).T @ us, us.T @ (weight * (yes - p)))
        beta += step
        if np.abs(step).max() < 1e-13:
            break
    return beta / scale


def test_probit_equals_fisher_scoring(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(size=800), rng.integers(0, 3, 800)])
    yes = (0.3 + x @ [0.8, -0.5] + rng.normal(size=800) > 0).astype(int)
    rows = [(int(y), float(a), float(b), 4.0) for y, (a, b) in zip(yes, x)] + [(None, 1.0, 1.0, 4.0), (1, None, 1.0, 4.0)]
    df = spark.createDataFrame(rows, "yes int, a double, b double, same double")
    n, beta = probit.fit_probit(df, "yes", ["a", "b"])
    expected = _probit(np.column_stack([np.ones(800), x]), yes)
    assert n == 800 and beta == pytest.approx(expected.tolist(), abs=1e-9)
    assert probit.fit_probit(df, "yes", ["a", "b", "same"])[1][3] == 0
    for bad in (df.where("yes = 1"), df.limit(0), df.withColumn("yes", F.col("a") > 0).selectExpr("int(yes) yes", "a", "b")):
        with pytest.raises(ValueError):
            probit.fit_probit(bad, "yes", ["a", "b"])


def test_far_tails_stay_finite(spark):
    df = spark.createDataFrame([(-60.0,), (-35.5,), (-34.5,), (0.0,), (60.0,)], "z double")
    found = df.select(probit.inverse_mills(F.col("z")), probit.log_normal_cdf(F.col("z"))).collect()
    assert [r[0] for r in found] == pytest.approx([60.01666, 35.52815, 34.52894, 0.7978846, 0.0], rel=1e-5)
    assert [r[1] for r in found] == pytest.approx([-1805.0136, -634.6146, -599.5870, -0.6931472, 0.0], rel=1e-5)


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_selection_corrected_returns(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    a = arrays(data_dir, f"""WITH {ANALYSIS_CTES}
        SELECT p.p3042 AS education, p.p6040 AS age, coalesce(p.p3271 = 2, false)::INT AS female,
               coalesce(p.p6050 = 1, false)::INT AS head, a.log_wage, a.experience
        FROM p_cur p LEFT JOIN analysis a USING (directorio, person_seq, hogar, orden, survey_month)
        WHERE p.p6040 BETWEEN 15 AND 65 AND p.p3042 BETWEEN 0 AND 25""")
    xs = np.column_stack([np.ones(len(a["age"])), a["education"], a["age"], a["age"] ** 2, a["female"], a["head"]])
    paid = ~np.isnan(a["log_wage"])
    beta = _probit(xs, paid)
    z = (xs @ beta)[paid]
    mills = np.exp(-z * z / 2) / math.sqrt(2 * math.pi) / _cdf(z)
    experience = a["experience"][paid]
    ws = np.column_stack([np.ones(paid.sum()), a["education"][paid], experience, experience**2, mills])
    scale = np.abs(ws).max(axis=0)
    wage = np.linalg.lstsq(ws / scale, a["log_wage"][paid], rcond=None)[0] / scale
    names = ["intercept", "education", "age", "age_sq", "female", "head"]
    expected = {("selection", name): (len(xs), b) for name, b in zip(names, beta)}
    expected |= {("wage", name): (paid.sum(), b) for name, b in zip(
        ["intercept", "education", "experience", "experience_sq", "mills"], wage)}
    found = {(r["stage"], r["term"]): (r["n"], r["coefficient"])
             for r in population.selection_corrected_returns(spark, data_dir).collect()}
    assert set(found) == set(expected)
    for key, (n, b) in found.items():
        assert n == expected[key][0] and b == pytest.approx(expected[key][1], rel=1e-6, abs=1e-9)


def test_missing_wages_follow_the_equation(spark, odd):
    key = "directorio, person_seq, hogar, orden, survey_month"
    a = arrays(odd, f"""WITH {ANALYSIS_CTES} SELECT {key}, education, experience, monthly_hours FROM derived
        WHERE education BETWEEN 0 AND 25 AND age BETWEEN 15 AND 65 AND NOT coalesce(hourly_wage > 0, false)
        ORDER BY ALL""")
    b = {r["term"]: r["coefficient"] for r in models.wage_equation_fit(spark, odd).collect()}
    log_wage = (b["intercept"] + b["education"] * a["education"] + b["experience"] * a["experience"]
                + b["experience_sq"] * a["experience"] ** 2)
    found = population.predict_missing_wages(spark, odd)
    rows = found.orderBy(*key.split(", ")).collect()
    assert [r["predicted_log_wage"] for r in rows] == pytest.approx(log_wage.tolist(), rel=1e-9)
    for row, own, hours in zip(rows, log_wage, a["monthly_hours"]):
        expected = math.exp(own) * hours if hours > 0 else None
        assert row["predicted_income"] == (pytest.approx(expected) if expected else None)
    assert found.join(preparation.prepare_analysis_table(spark, odd), key.split(", ")).count() == 0
