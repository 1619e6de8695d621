"""The earnings equation under other choices, against separate NumPy fits."""

from __future__ import annotations

import logging

import numpy as np
import pytest

from wagespark.operators.prepare import Roles
from wagespark.plans import comparisons, models, preparation, stages
from wagespark.plans.reference_sql import ANALYSIS_CTES

from .compare import arrays

TERMS = ["education", "experience", "experience_sq"]


def _fit(a, terms, rows):
    xs = np.column_stack([np.ones(rows.sum()), *[a[t][rows] for t in terms]])
    beta = np.linalg.lstsq(xs, a["log_wage"][rows], rcond=None)[0]
    e, g = a["log_wage"][rows] - xs @ beta, np.linalg.inv(xs.T @ xs)
    h = np.einsum("ij,jk,ik->i", xs, g, xs)
    errors = np.sqrt(np.diag(g @ ((xs * (e / (1 - h))[:, None] ** 2).T @ xs) @ g))
    total = ((a["log_wage"][rows] - a["log_wage"][rows].mean()) ** 2).sum()
    return beta, errors, 1 - (e @ e / total) * (len(e) - 1) / (len(e) - len(beta))


def test_each_choice_of_controls_has_its_own_rows(spark, odd):
    a = arrays(odd, f"WITH {ANALYSIS_CTES} SELECT log_wage, {', '.join(TERMS)}, female, informal FROM analysis")
    found = {}
    for row in comparisons.compare_control_choices(spark, odd).orderBy("specification", "term_order").collect():
        found.setdefault(row["specification"], []).append(row)
    for name, controls in comparisons.CONTROL_CHOICES.items():
        terms = [*TERMS, *controls]
        keep = ~np.isnan(np.sum([a[t] for t in terms], axis=0))
        beta, errors, fit = _fit(a, terms, keep)
        rows = found.pop(name)
        assert [r["term"] for r in rows] == ["intercept", *terms]
        assert [r["term_order"] for r in rows] == list(range(1, len(terms) + 2))
        assert [r["coefficient"] for r in rows] == pytest.approx(beta.tolist(), rel=1e-7)
        assert [r["std_error"] for r in rows] == pytest.approx(errors.tolist(), rel=1e-7)
        assert {r["n"] for r in rows} == {keep.sum()} and rows[0]["adj_r_squared"] == pytest.approx(fit)
    assert not found


def test_income_sources(spark, odd):
    typed = models.flagship_schooling_and_peak(spark, odd).first()
    found = {r["income_source"]: r for r in comparisons.compare_income_sources(spark, odd).collect()}
    for name in ("n", "b1", "b1_std_error", "exact_pct", "peak_years"):
        assert found["p6500"][name] == pytest.approx(typed[name])
    total = ANALYSIS_CTES.replace("e.p6500,", "e.inglabo::VARCHAR AS p6500,")
    a = arrays(odd, f"WITH {total} SELECT log_wage, {', '.join(TERMS)}, hourly_wage, (SELECT n FROM cut) AS valid FROM analysis")
    beta, errors, _ = _fit(a, TERMS, np.full(len(a["log_wage"]), True))
    row = found["inglabo"]
    assert (row["valid_rows"], row["n"]) == (a["valid"][0], len(a["valid"]))
    assert [row["b1"], row["b1_std_error"], row["mean_hourly_wage"]] == pytest.approx([beta[1], errors[1], a["hourly_wage"].mean()])
    with pytest.raises(ValueError, match="no_such"):
        comparisons.compare_income_sources(spark, odd, ["no_such"])


def test_first_delivered_records(spark, sf_small):
    first = ANALYSIS_CTES.replace("max(loaded_at) OVER", "min(loaded_at) OVER")
    found = {r["survey_month"]: r for r in comparisons.revision_impact_by_month(spark, sf_small).collect()}
    for version, ctes in (("first", first), ("current", ANALYSIS_CTES)):
        a = arrays(sf_small, f"WITH {ctes} SELECT survey_month, log_wage, {', '.join(TERMS)} FROM analysis")
        for month, row in found.items():
            own = a["survey_month"] == month
            assert row[f"{version}_n"] == own.sum()
            assert row[f"{version}_mean_log_wage"] == pytest.approx(a["log_wage"][own].mean())
            slope = _fit(a, TERMS, own)[0][1] if own.sum() > 100 else None
            assert row[f"{version}_b1"] == (slope if slope is None else pytest.approx(slope))
    assert any(r["first_mean_log_wage"] != r["current_mean_log_wage"] for r in found.values())


def test_hourly_income_needs_no_hours(spark):
    """Pay that grows by 10% a year of schooling, made up for this test."""
    rng = np.random.default_rng(1)
    rows = [(i, float(np.exp(0.1 * s + 0.02 * x + rng.normal() / 50)), float(s), float(s + x + 6), int(i % 2))
            for i, (s, x) in enumerate(zip(rng.integers(5, 20, 900), rng.integers(5, 40, 900)))]
    source = spark.createDataFrame(rows, "id int, pay double, school double, years double, woman int")
    roles = Roles("pay", None, "informal", "school", "years", "woman", 1)
    found = {r["term"]: r for r in comparisons.wage_equation_of(source, ["id"], roles).collect()}
    assert found["education"]["coefficient"] == pytest.approx(0.1, abs=0.003) and found["education"]["n"] > 800


def test_preparation_reports_kept_and_dropped_rows(spark, sf_small, caplog):
    with caplog.at_level(logging.INFO, "wagespark"):
        kept = preparation.prepare_analysis_table(spark, sf_small).count()
    counts = stages.row_counts(spark, sf_small).first()
    assert counts["kept"] == kept and counts["merged"] > counts["valid"] > kept
    assert f"{kept} of {counts['merged']} merged records kept" in caplog.text
