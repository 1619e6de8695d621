"""Exact quantiles by selection, against NumPy's linear interpolation."""

from __future__ import annotations

import numpy as np
import pytest

from wagespark.operators.quantiles import approx_quantiles, exact_quantiles


def test_small_fixture(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,)], "v double")
    r = exact_quantiles(df, "v", [0.01, 0.25, 0.5, 0.99]).first()
    assert [r["q0"], r["q1"], r["q2"], r["q3"]] == pytest.approx([1.03, 1.75, 3.0, 7.88])


@pytest.mark.parametrize("max_rows", [1_000_000, 60, 5])
def test_bracketed_selection_is_exact(spark, max_rows):
    rng = np.random.default_rng(1)
    # Continuous values, a heavy tie and a few small integers per group.
    vals = np.concatenate([rng.lognormal(size=3000), np.full(700, 2.5),
                           rng.integers(0, 5, 800).astype(float)])
    groups = rng.integers(0, 3, len(vals))
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(groups, vals)],
                               "g int, v double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(df, "v", probs, by=["g"], max_rows=max_rows, accuracy=50).collect()
    for row in got:
        x = vals[groups == row["g"]]
        assert row["n"] == len(x)
        expected = [np.quantile(x, p) for p in probs]
        assert [row[f"q{i}"] for i in range(len(probs))] == pytest.approx(expected, rel=1e-12)


def test_single_value_and_empty_groups(spark):
    df = spark.createDataFrame([(1, 3.0), (1, 3.0), (2, None)], "g int, v double")
    rows = exact_quantiles(df, "v", [0.5], by=["g"]).collect()
    assert len(rows) == 1 and rows[0]["q0"] == 3.0 and rows[0]["n"] == 2


def test_approx_quantiles_rank_error(spark):
    rng = np.random.default_rng(2)
    vals = rng.normal(size=20000)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    r = approx_quantiles(df, "v", [0.01, 0.99], rank_error=0.001).first()
    x = np.sort(vals)
    for p, name in ((0.01, "q0"), (0.99, "q1")):
        rank = np.searchsorted(x, r[name], side="right")
        assert abs(rank - (p * (len(x) - 1) + 1)) <= 0.001 * len(x) + 1


def test_many_groups_ranked_in_the_cluster(spark):
    rng = np.random.default_rng(8)
    groups = rng.integers(0, 40, 4000)
    groups[:1500] = 99  # one hot group, bracketed when max_rows is small
    vals = np.round(rng.normal(size=4000), 3)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)],
                               "g int, v double")
    probs = [0.01, 0.25, 0.5, 0.99]
    got = exact_quantiles(df, "v", probs, by=["g"], max_rows=500, max_groups=5).collect()
    assert len(got) == len(set(groups.tolist()))
    for row in got:
        x = vals[groups == row["g"]]
        expected = [np.quantile(x, p) for p in probs]
        assert row["n"] == len(x)
        assert [row[f"q{i}"] for i in range(len(probs))] == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("max_groups", [10_000, 3])
def test_kth_smallest(spark, max_groups):
    from wagespark.operators.quantiles import kth_smallest
    rng = np.random.default_rng(12)
    groups = rng.integers(0, 10, 2000)
    groups[:900] = 77  # a hot group
    vals = rng.normal(size=2000)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)],
                               "g int, v double")
    got = {r["g"]: r for r in kth_smallest(df, "v", 50, by=["g"], max_rows=300,
                                           max_groups=max_groups).collect()}
    for g in set(groups.tolist()):
        x = np.sort(vals[groups == g])
        assert got[g]["n"] == len(x)
        assert got[g]["value"] == x[min(50, len(x)) - 1]


def test_null_groups_and_empty_tables(spark):
    from wagespark.operators.quantiles import kth_smallest
    df = spark.createDataFrame([(None, "x", 1.0), (None, "x", 3.0), (1, None, 5.0), (None, None, 7.0)],
                               "g int, h string, v double")
    expected = {(None, "x"): (2, 2.0), (1, None): (1, 5.0), (None, None): (1, 7.0)}
    for limits in ({}, {"max_rows": 1}, {"max_rows": 1, "max_groups": 1}):
        found = exact_quantiles(df, "v", [0.5], by=["g", "h"], **limits)
        assert found.columns == ["g", "h", "n", "q0"]
        assert {(r["g"], r["h"]): (r["n"], r["q0"]) for r in found.collect()} == expected
    assert {r["g"]: r["value"] for r in kth_smallest(df, "v", 2, by=["g"]).collect()} == {None: 3.0, 1: 5.0}
    assert [tuple(r) for r in kth_smallest(df.limit(0), "v", 2).collect()] == [(0, None)]
