"""Least squares, HC3 and Breusch-Pagan against independent NumPy numerics."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wagespark.operators import effects, regression
from wagespark.plans import models

from .compare import duck


def _fit(spark, x, y, by=None):
    rows = [(float(a), float(b), (by[i] if by else 0)) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "x double, y double, g int")
    return regression.fit_robust(df, "y", ["x"], ["g"] if by else ())


def test_textbook_example(spark):
    # x = 0..4, y = 1, 3, 2, 5, 4: known least-squares and HC3 values.
    m = _fit(spark, range(5), [1, 3, 2, 5, 4]).first()
    assert m["beta"] == pytest.approx([1.4, 0.8], rel=1e-12)
    assert m["std_error"] == pytest.approx([0.84939955, 0.41526977], rel=1e-7)
    assert m["r_squared"] == pytest.approx(0.64, rel=1e-12)
    assert m["adj_r_squared"] == pytest.approx(0.52, rel=1e-12)
    assert m["bp_lm"] == pytest.approx(0.68807339, rel=1e-7)
    assert m["rank"] == 2 and m["n"] == 5


def test_leverages_and_scores(spark):
    df = spark.createDataFrame([(float(i), float(v)) for i, v in enumerate([1, 3, 2, 5, 4])],
                               "x double, y double")
    model = regression.fit_ols(df, "y", ["x"])
    scored = regression.score(df, model, "y", ["x"], keep=["x"]).orderBy("x").collect()
    assert [r["leverage"] for r in scored] == pytest.approx([0.6, 0.3, 0.2, 0.3, 0.6])
    resid = np.array([r["residual"] for r in scored])
    assert np.allclose(resid @ np.arange(5), 0, atol=1e-9)  # orthogonal to X
    assert abs(resid.sum()) < 1e-9


def test_grouped_fit_equals_separate_fits(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=300)
    g = rng.integers(0, 3, size=300).tolist()
    y = 1 + 2 * x + rng.normal(size=300) * (1 + np.abs(x))
    grouped = {r["g"]: r for r in _fit(spark, x, y, by=g).collect()}
    for k in range(3):
        sel = np.array(g) == k
        alone = _fit(spark, x[sel], y[sel]).first()
        assert grouped[k]["beta"] == pytest.approx(alone["beta"], rel=1e-10)
        assert grouped[k]["std_error"] == pytest.approx(alone["std_error"], rel=1e-10)


def test_collinear_terms_get_minimum_norm_solution(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=50)
    y = 3 + x + rng.normal(size=50)
    df = spark.createDataFrame([(float(a), float(2 * a), float(b)) for a, b in zip(x, y)],
                               "x double, x2 double, y double")
    m = regression.fit_robust(df, "y", ["x", "x2"]).first()
    design = np.column_stack([np.ones(50), x, 2 * x])
    expected = np.linalg.pinv(design) @ y
    assert m["rank"] == 2
    assert m["beta"] == pytest.approx(expected.tolist(), rel=1e-8)


def test_scaling_wages_moves_only_the_intercept(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=100)
    y = 0.5 + x + rng.normal(size=100)
    a = _fit(spark, x, y).first()
    b = _fit(spark, x, y + np.log(1000.0)).first()
    assert b["beta"][0] == pytest.approx(a["beta"][0] + np.log(1000.0), rel=1e-10)
    assert b["beta"][1] == pytest.approx(a["beta"][1], rel=1e-9)
    assert b["std_error"] == pytest.approx(a["std_error"], rel=1e-8)


def test_base_model_matches_numpy_qr(spark, sf_small):
    from wagespark.plans.reference_sql import ANALYSIS_CTES
    con = duck(sf_small)
    a = con.execute(f"WITH {ANALYSIS_CTES} SELECT log_wage, education, experience, "
                    "experience_sq FROM analysis").fetchnumpy()
    y = a["log_wage"]
    X = np.column_stack([np.ones_like(y), a["education"], a["experience"], a["experience_sq"]])
    q, r = np.linalg.qr(X)
    beta = np.linalg.solve(r, q.T @ y)
    e = y - X @ beta
    G = np.linalg.inv(X.T @ X)
    h = np.einsum("ij,jk,ik->i", X, G, X)
    V = G @ ((X * (e ** 2 / (1 - h) ** 2)[:, None]).T @ X) @ G
    u = e ** 2
    bu = np.linalg.lstsq(X, u, rcond=None)[0]
    lm = len(y) * (1 - ((u - X @ bu) ** 2).sum() / ((u - u.mean()) ** 2).sum())
    m = models.base_model(spark, sf_small).first()
    assert m["beta"] == pytest.approx(beta.tolist(), rel=1e-9)
    assert m["std_error"] == pytest.approx(np.sqrt(np.diag(V)).tolist(), rel=1e-9)
    assert m["bp_lm"] == pytest.approx(lm, rel=1e-8)
    coefs = models.wage_equation_fit(spark, sf_small).orderBy("term_order").collect()
    assert [c["term"] for c in coefs] == ["intercept", "education", "experience",
                                          "experience_sq"]


def test_peak_and_marginal_returns(spark):
    df = spark.createDataFrame([(0.042, -0.0006), (0.042, 0.0001)], "b2 double, b3 double")
    out = df.select(effects.peak_years(F.col("b2"), F.col("b3")).alias("peak"),
                    effects.marginal_pct(F.col("b2"), F.col("b3"), F.lit(5.0)).alias("m5"),
                    effects.marginal_pct(F.col("b2"), F.col("b3"), F.lit(20.0)).alias("m20")
                    ).collect()
    assert out[0]["peak"] == pytest.approx(35.0)
    assert out[0]["m5"] == pytest.approx(3.6)
    assert out[0]["m20"] == pytest.approx(1.8)
    assert out[1]["peak"] is None


def test_segment_size_threshold(spark):
    rng = np.random.default_rng(11)
    rows = []
    for seg, n in (("small", 100), ("large", 101)):
        for _ in range(n):
            x = float(rng.normal())
            rows.append((seg, x, 1 + x + float(rng.normal())))
    df = spark.createDataFrame(rows, "segment string, x double, y double")
    fitted = regression.fit_robust(df, "y", ["x"], ["segment"], min_rows=101)
    assert [r["segment"] for r in fitted.collect()] == ["large"]


def test_stars_and_p_values(spark):
    df = spark.createDataFrame([(0.0005,), (0.005,), (0.03,), (0.2,)], "p double")
    marks = [r[0] for r in df.select(effects.stars(F.col("p"))).collect()]
    assert marks == ["***", "**", "*", ""]
