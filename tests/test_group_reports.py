"""Reports over many groups against separate NumPy fits of each group."""

from __future__ import annotations

import numpy as np
import pytest

from wagespark.plans import distribution, loading, models
from wagespark.plans.reference_sql import ANALYSIS_CTES

from .compare import arrays, compare_query

TERMS = ["education", "experience", "experience_sq"]


@pytest.fixture(scope="module")
def rows(sf_medium):
    return arrays(sf_medium, f"""WITH {ANALYSIS_CTES}
        SELECT a.*, d.region, e.clase, e.rama2d FROM analysis a LEFT JOIN departments d ON a.dpto = d.dpto
        JOIN e_cur e USING (directorio, person_seq, hogar, orden, survey_month)""")


def _fit(a, own):
    """Coefficients, robust errors, adjusted fit and the Breusch-Pagan statistic."""
    xs = np.column_stack([np.ones(own.sum()), *[a[t][own] for t in TERMS]])
    y = a["log_wage"][own]
    g = np.linalg.inv(xs.T @ xs)
    beta = g @ xs.T @ y
    e = y - xs @ beta
    h = np.einsum("ij,jk,ik->i", xs, g, xs)
    errors = np.sqrt(np.diag(g @ ((xs * (e / (1 - h))[:, None] ** 2).T @ xs) @ g))
    fit = lambda residual, outcome: 1 - (residual @ residual) / ((outcome - outcome.mean()) ** 2).sum()
    adjusted = 1 - (1 - fit(e, y)) * (len(y) - 1) / (len(y) - 4)
    u = e * e
    return beta, errors, adjusted, len(y) * fit(u - xs @ (g @ xs.T @ u), u)


def _peak(beta):
    return -beta[2] / (2 * beta[3]) if beta[3] < 0 else None


def _segments(a):
    return {"men": a["female"] == 0, "women": a["female"] == 1, "formal": a["informal"] == 0, "informal": a["informal"] == 1}


def _groups(a, *columns):
    values = list(zip(*[a[c].tolist() for c in columns]))
    keys = np.array([repr(v) for v in values])
    return {value: keys == repr(value) for value in set(values)}


@pytest.mark.parametrize("job, columns", [("returns_by_month", ["survey_month"]), ("returns_by_department", ["dpto"]),
                                          ("returns_by_department_month", ["dpto", "survey_month"]),
                                          ("returns_by_industry", ["rama2d"]), ("peak_experience_by_region", ["region"]),
                                          ("breusch_pagan_by_department", ["dpto"])])
def test_groups(spark, sf_medium, rows, job, columns):
    found = {tuple(r[c] for c in columns): r.asDict() for r in getattr(models, job)(spark, sf_medium).collect()}
    due = {name: own for name, own in _groups(rows, *columns).items() if own.sum() > 100}
    assert set(found) == set(due)
    for name, own in due.items():
        beta, errors, _, lm = _fit(rows, own)
        expected = {"n": own.sum(), "b1": beta[1], "b1_std_error": errors[1], "b2": beta[2], "b3": beta[3],
                    "exact_pct": 100 * np.expm1(beta[1]), "peak_years": _peak(beta), "lm": lm}
        for column in expected.keys() & found[name].keys():
            value = expected[column]
            assert found[name][column] == (value if value is None else pytest.approx(value, rel=1e-6)), (name, column)


def test_segments(spark, sf_medium, rows):
    found = {r["segment"]: r for r in models.segment_comparison(spark, sf_medium).collect()}
    curves = {}
    for r in models.segment_curves(spark, sf_medium).collect():
        curves.setdefault(r["segment"], []).append((r["experience"], r["predicted_log_wage"]))
    assert set(found) == set(_segments(rows)) and set(curves) == {"men", "women"}
    for name, own in _segments(rows).items():
        beta, _, adjusted, _ = _fit(rows, own)
        assert [found[name][c] for c in ("n", "return_pct", "b2", "b3", "peak_years", "adj_r_squared")] == pytest.approx(
            [own.sum(), 100 * beta[1], beta[2], beta[3], _peak(beta), adjusted], rel=1e-6)
        if name in curves:
            x, y = np.array(sorted(curves[name])).T
            assert x == pytest.approx(np.linspace(0, 50, 200))
            assert y == pytest.approx(beta[0] + beta[1] * np.median(rows["education"]) + beta[2] * x + beta[3] * x * x)


def test_segments_by_month(spark, sf_medium, rows):
    found = {(r["survey_month"], r["segment"]): r for r in models.segment_fits_by_month(spark, sf_medium).collect()}
    due = {(month, name): own & other for (month,), own in _groups(rows, "survey_month").items()
           for name, other in _segments(rows).items() if (own & other).sum() > 100}
    assert set(found) == set(due)
    for name, own in due.items():
        assert (found[name]["n"], found[name]["b1"]) == (own.sum(), pytest.approx(_fit(rows, own)[0][1], rel=1e-6))


def test_where_returns_differ(spark, sf_medium, rows):
    found = {r["dimension"]: r for r in distribution.where_returns_differ(spark, sf_medium).collect()}
    assert set(found) == set(distribution.DIMENSIONS)
    for name, column in distribution.DIMENSIONS.items():
        fits = [_fit(rows, own) for (value,), own in _groups(rows, column).items()
                if own.sum() > 100 and value is not None and value == value]
        b, s = np.array([beta[1] for beta, *_ in fits]), np.array([errors[1] for _, errors, *_ in fits])
        mean = (b / s**2).sum() / (1 / s**2).sum()
        row = found[name]
        assert [row[c] for c in ("groups", "common_b", "lowest_b", "highest_b", "q")] == pytest.approx(
            [len(b), mean, b.min(), b.max(), (((b - mean) / s) ** 2).sum()], rel=1e-6)
        if len(b) == 3:  # with two degrees of freedom the tail is exponential
            assert row["p_value"] == pytest.approx(np.exp(-row["q"] / 2))


CHANGED = """
WITH d AS (SELECT DISTINCT * FROM {table}),
k AS (SELECT *, coalesce(secuencia_p, secuencia_encuesta) AS person_seq FROM d
      WHERE directorio IS NOT NULL AND coalesce(secuencia_p, secuencia_encuesta) IS NOT NULL),
v AS (SELECT *, count(*) OVER (PARTITION BY directorio, person_seq, hogar, orden, survey_month, loaded_at) AS c FROM k),
o AS (SELECT *, lag({column}) OVER w AS old, lag(1) OVER w AS earlier FROM v WHERE c = 1
      WINDOW w AS (PARTITION BY directorio, person_seq, hogar, orden, survey_month ORDER BY loaded_at))
SELECT directorio, person_seq, hogar, orden, survey_month, loaded_at, delivery_id, old, {column} AS new
FROM o WHERE earlier = 1 AND old IS DISTINCT FROM {column}"""


@pytest.mark.parametrize("module, column, kind", [("person", "p3042", "number"), ("employment", "p6500", "text"),
                                                  ("employment", "inglabo", "number")])
def test_record_corrections(spark, odd, module, column, kind):
    def job(spark, data_dir):
        return loading.record_corrections(spark, data_dir).where(f"module = '{module}' and column_name = '{column}'").selectExpr(
            "directorio", "person_seq", "hogar", "orden", "survey_month", "loaded_at", "delivery_id",
            f"old_{kind} old", f"new_{kind} new")
    assert compare_query(spark, job, CHANGED.format(table=f"{module}_records", column=column), odd) > 0
