"""Earnings-equation jobs against NumPy fits of the same analysis rows."""

from __future__ import annotations

import numpy as np
import pytest

from wagespark.plans import models, stages
from wagespark.plans.reference_sql import ANALYSIS_CTES

from .compare import duck


def _hc3(X, y):
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    e = y - X @ beta
    G = np.linalg.inv(X.T @ X)
    h = np.einsum("ij,jk,ik->i", X, G, X)
    V = G @ ((X * (e ** 2 / (1 - h) ** 2)[:, None]).T @ X) @ G
    return beta, np.sqrt(np.diag(V))


def _analysis(data_dir):
    return duck(data_dir).execute(
        f"WITH {ANALYSIS_CTES} SELECT log_wage, education, experience, experience_sq, "
        "female, informal, dpto, survey_month FROM analysis").fetchnumpy()


def test_controls_use_complete_rows(spark, sf_small):
    a = _analysis(sf_small)
    informal = np.ma.filled(a["informal"].astype(float), np.nan)
    keep = ~np.isnan(informal)
    X = np.column_stack([np.ones(keep.sum()), a["education"][keep], a["experience"][keep],
                         a["experience_sq"][keep], a["female"][keep], informal[keep]])
    beta, se = _hc3(X, a["log_wage"][keep])
    got = models.wage_equation_with_controls(spark, sf_small).orderBy("term_order").collect()
    assert [r["term"] for r in got] == ["intercept", "education", "experience",
                                        "experience_sq", "female", "informal"]
    assert got[0]["n"] == keep.sum()
    assert [r["coefficient"] for r in got] == pytest.approx(beta.tolist(), rel=1e-8)
    assert [r["std_error"] for r in got] == pytest.approx(se.tolist(), rel=1e-8)


def test_segments_match_separate_fits(spark, sf_small):
    a = _analysis(sf_small)
    informal = np.ma.filled(a["informal"].astype(float), np.nan)
    masks = {"men": a["female"] == 0, "women": a["female"] == 1,
             "formal": informal == 0, "informal": informal == 1}
    got = {}
    for r in models.segment_fits(spark, sf_small).collect():
        got.setdefault(r["segment"], {})[r["term"]] = r
    for seg, mask in masks.items():
        if mask.sum() <= 100:
            assert seg not in got
            continue
        X = np.column_stack([np.ones(mask.sum()), a["education"][mask],
                             a["experience"][mask], a["experience_sq"][mask]])
        beta, se = _hc3(X, a["log_wage"][mask])
        terms = ["intercept", "education", "experience", "experience_sq"]
        assert [got[seg][t]["coefficient"] for t in terms] == pytest.approx(beta.tolist(),
                                                                              rel=1e-8)
        assert [got[seg][t]["std_error"] for t in terms] == pytest.approx(se.tolist(),
                                                                            rel=1e-8)
        assert got[seg]["education"]["n"] == mask.sum()


def test_department_groups_need_more_than_100_rows(spark, sf_medium):
    a = _analysis(sf_medium)
    sizes = {d: int((a["dpto"] == d).sum()) for d in set(a["dpto"].tolist())}
    fitted = {r["dpto"]: r for r in models.returns_by_department(spark, sf_medium).collect()}
    assert set(fitted) == {d for d, n in sizes.items() if n > 100}
    for d, r in fitted.items():
        assert r["n"] == sizes[d]


def test_industry_returns_equal_separate_fits(spark, sf_medium):
    industry = stages.current_records(spark, sf_medium, "employment").select(*stages.KEY, "rama2d")
    rows = stages.analysis_table(spark, sf_medium).join(industry, stages.KEY).select(
        "rama2d", "education", "experience", "experience_sq", "log_wage").toPandas()
    expected = {}
    for name, group in rows.groupby("rama2d", dropna=False):
        if len(group) > 100:
            X = np.column_stack([np.ones(len(group)), group[["education", "experience", "experience_sq"]]])
            beta, se = _hc3(X.astype(float), group["log_wage"].to_numpy(float))
            expected[name if isinstance(name, str) else None] = (len(group), beta, se)
    got = {r["rama2d"]: r for r in models.returns_by_industry(spark, sf_medium).collect()}
    assert expected and set(got) == set(expected)
    for name, (n, beta, se) in expected.items():
        row = got[name]
        assert row["n"] == n
        assert (row["b1"], row["b1_std_error"]) == pytest.approx((beta[1], se[1]), rel=1e-7)
        assert row["exact_pct"] == pytest.approx(100 * np.expm1(beta[1]), rel=1e-7)
        peak = -beta[2] / (2 * beta[3]) if beta[3] < 0 else None
        assert row["peak_years"] == (None if peak is None else pytest.approx(peak, rel=1e-6))
