"""Quantile lines, inequality and the gender gap against direct calculations."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from wagespark.operators import inequality, quantile_regression
from wagespark.operators.ranks import running_totals
from wagespark.plans import distribution
from wagespark.plans.reference_sql import ANALYSIS_CTES

from .compare import arrays


def _loss(q, y, xs, beta):
    e = y - xs @ beta
    return np.where(e >= 0, q * e, (q - 1) * e).mean()


@pytest.mark.parametrize("sample", [5, 10_000])
def test_lines_have_the_least_loss(spark, monkeypatch, sample):
    """Some best line passes through two points, so trying all pairs finds the least loss."""
    monkeypatch.setattr(quantile_regression, "SAMPLE_ROWS", sample)
    rng = np.random.default_rng(5)
    x = np.append(rng.integers(0, 6, 30), [2, 2, 2]).astype(float)
    y = np.append(3 + 0.5 * x[:30] + rng.standard_t(2, 30), [9.0, 9.0, 9.0])
    df = spark.createDataFrame([*zip(y.tolist(), x.tolist()), (None, 1.0), (1.0, float("nan"))], "y double, x double")
    xs = np.column_stack([np.ones(len(x)), x])
    for row in quantile_regression.fit_quantiles(df, "y", ["x"], [0.1, 0.5, 0.9]).collect():
        pairs = [(i, j) for i, j in combinations(range(len(x)), 2) if x[i] != x[j]]
        least = min(_loss(row["quantile"], y, xs, np.linalg.solve(xs[list(p)], y[list(p)])) for p in pairs)
        assert row["n"] == 33
        assert row["mean_loss"] == pytest.approx(_loss(row["quantile"], y, xs, np.array(row["beta"])), rel=1e-9)
        assert least * (1 - 1e-9) <= row["mean_loss"] <= least * (1 + 1e-5)


def test_steps_settle_on_awkward_tables():
    """Few rows, ties, outliers and many terms."""
    for seed in range(200):
        rng = np.random.default_rng(seed)
        shape = int(rng.integers(2, 200)), int(rng.integers(1, 5))
        points = rng.normal(size=shape) if seed % 3 else np.round(rng.standard_t(1.5, size=shape))
        points = (points - points.mean(axis=0)) / np.maximum(points.std(axis=0), 1e-9)
        lines = [quantile_regression.Line(q, np.zeros(shape[1])) for q in (0.05, 0.5, 0.9)]
        quantile_regression._settle(
            lines, lambda some: quantile_regression._measure_sample(points, some, shape[1]), shape[1], 1e-6)
        xs = np.column_stack([np.ones(len(points)), points[:, 1:]])
        for line in lines:
            near = [line.at + rng.normal(size=shape[1]) * size for size in (1e-4, 1e-2, 1) for _ in range(20)]
            least = min(_loss(line.q, points[:, 0], xs, beta) for beta in near)
            assert line.done and line.loss <= least * (1 + 1e-5) + 1e-12


def test_lines_without_rows_or_spread(spark):
    df = spark.createDataFrame([(2.0, 1.0)] * 3, "y double, x double")
    assert quantile_regression.fit_quantiles(df.limit(0), "y", ["x"], [0.5]).count() == 0
    row = quantile_regression.fit_quantiles(df, "y", ["x"], [0.5]).first()
    assert row["beta"] == pytest.approx([2.0, 0.0]) and row["mean_loss"] == pytest.approx(0.0, abs=1e-9)


def test_returns_across_wage_distribution(spark, sf_medium):
    a = arrays(sf_medium, f"WITH {ANALYSIS_CTES} SELECT log_wage, education, experience, experience_sq FROM analysis")
    xs = np.column_stack([np.ones(len(a["log_wage"])), a["education"], a["experience"], a["experience_sq"]])
    rows = distribution.returns_across_wage_distribution(spark, sf_medium).collect()
    assert sorted(r["percent"] for r in rows) == [10, 25, 50, 75, 90]
    for row in rows:
        q, beta = row["percent"] / 100, np.array([row[f"b{i}"] for i in range(4)])
        e = a["log_wage"] - xs @ beta
        assert row["n"] == len(e) and (e < 0).mean() == pytest.approx(q, abs=0.002)
        assert row["mean_loss"] == pytest.approx(_loss(q, a["log_wage"], xs, beta), rel=1e-9)
        # Shares of the slope that balance out prove a bound below every line's loss.
        near = np.argsort(np.abs(e))[:60]
        share = np.where(e > 0, q, q - 1)
        share[near] = 0
        balance = np.linalg.lstsq(xs[near].T, -xs.T @ share, rcond=None)[0]
        if balance.min() >= q - 1 and balance.max() <= q:
            share[near] = balance
            assert row["mean_loss"] <= (share @ a["log_wage"] / len(e)) * (1 + 1e-3)


def test_running_totals_and_inequality(spark):
    rng = np.random.default_rng(7)
    groups = rng.choice(["a", "b", None], 900, p=[0.7, 0.2, 0.1]).tolist() + ["one", "same", "same", "none"]
    wages = np.round(rng.lognormal(size=900), 1).tolist() + [5.0, 2.0, 2.0, None]
    df = spark.createDataFrame([*zip(range(len(wages)), groups, wages)], "id int, g string, w double")
    for row in running_totals(df.where("w is not null"), ["w", "id"], {"before": "w"}, ["g"]).collect():
        own = [w for i, (g, w) in enumerate(zip(groups, wages)) if g == row["g"] and w and (w, i) < (row["w"], row["id"])]
        assert row["before"] == pytest.approx(sum(own))
    found = {r["g"]: r for r in inequality.inequality(df, "w", ["g"], {"low": 0.1, "mid": 0.5}).collect()}
    assert set(found) == {"a", "b", None, "one", "same"}
    for group, row in found.items():
        x = np.array([w for g, w in zip(groups, wages) if g == group])
        assert row["n"] == len(x)
        assert [row["low"], row["mid"]] == pytest.approx(np.quantile(x, [0.1, 0.5]).tolist(), rel=1e-12)
        assert row["gini"] == pytest.approx(np.abs(x[:, None] - x).mean() / (2 * x.mean()), abs=1e-12)
    assert found["same"]["gini"] == 0 and found["one"]["gini"] == 0


def test_gender_gap_decomposition(spark, sf_medium):
    a = arrays(sf_medium, f"WITH {ANALYSIS_CTES} SELECT dpto, female, log_wage, education, experience, experience_sq FROM analysis")
    xs = np.column_stack([np.ones(len(a["female"])), a["education"], a["experience"], a["experience_sq"]])
    expected = {}
    for group in [None, *set(a["dpto"].tolist())]:
        own = np.full(len(xs), True) if group is None else a["dpto"] == group
        men, women = own & (a["female"] == 0), own & (a["female"] == 1)
        if min(men.sum(), women.sum()) <= 100:
            continue
        beta = np.linalg.lstsq(xs[men], a["log_wage"][men], rcond=None)[0]
        parts = (xs[men].mean(axis=0) - xs[women].mean(axis=0)) * beta
        expected[group] = [men.sum(), women.sum(), a["log_wage"][men].mean() - a["log_wage"][women].mean(),
                           parts[1], parts[2] + parts[3], (xs[women] @ beta - a["log_wage"][women]).mean()]
    found = {r["dpto"]: list(r)[1:] for r in distribution.gender_gap_decomposition(spark, sf_medium).collect()}
    assert set(found) == set(expected) and len(found) > 3
    for group, row in found.items():
        assert row == pytest.approx(expected[group], rel=1e-7, abs=1e-9)
