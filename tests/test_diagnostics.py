"""Residual diagnostics: Shapiro-Wilk, Q-Q positions, ranks and samples."""

from __future__ import annotations

import statistics

import numpy as np
import pytest

from wagespark.operators import diagnostics
from wagespark.plans import diagnostics as jobs

# Fuel economy of 32 cars (Henderson and Velleman 1981), a textbook example.
FUEL = [21.0, 21.0, 22.8, 21.4, 18.7, 18.1, 14.3, 24.4, 22.8, 19.2, 17.8, 16.4, 17.3, 15.2,
        10.4, 10.4, 14.7, 32.4, 30.4, 33.9, 21.5, 15.5, 15.2, 13.3, 19.2, 27.3, 26.0, 30.4,
        15.8, 19.7, 15.0, 21.4]


def test_shapiro_wilk_textbook_example(spark):
    df = spark.createDataFrame([(v,) for v in FUEL], "residual double")
    r = diagnostics.shapiro_wilk(df).first()
    assert r["sample_size"] == 32
    assert r["w"] == pytest.approx(0.94756, abs=5e-6)
    assert r["p_value"] == pytest.approx(0.1229, abs=5e-5)


def test_shapiro_wilk_needs_twelve_values(spark):
    df = spark.createDataFrame([(float(v),) for v in range(11)], "residual double")
    r = diagnostics.shapiro_wilk(df).first()
    assert r["w"] is None and r["p_value"] is None


@pytest.mark.parametrize("tasks", [1, 7])
def test_global_positions(spark, tasks):
    rng = np.random.default_rng(4)
    vals = np.round(rng.normal(size=500), 2)  # rounding makes ties
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "k int, v double")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    out = diagnostics.global_positions(df, "v", ["k"]).collect()
    spark.conf.set("spark.sql.shuffle.partitions", before)
    pos = sorted((r["position"], r["v"]) for r in out)
    assert [p for p, _ in pos] == list(range(1, 501))
    assert [v for _, v in pos] == sorted(vals.tolist())


def test_qq_points_follow_filliben(spark):
    vals = [0.3, -1.2, 0.8, 2.0, -0.1]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "k int, residual double")
    pts = diagnostics.qq_points(df, ["k"]).orderBy("position").collect()
    n = len(vals)
    m = [(i - 0.3175) / (n + 0.365) for i in range(1, n + 1)]
    m[-1] = 0.5 ** (1 / n)
    m[0] = 1 - m[-1]
    expected = [statistics.NormalDist().inv_cdf(p) for p in m]
    assert [p["theoretical"] for p in pts] == pytest.approx(expected, rel=1e-9)
    assert [p["residual"] for p in pts] == sorted(vals)


def test_seeded_sample_ignores_partitioning(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1000)], "k int, v double")
    a = {r["k"] for r in diagnostics.seeded_sample(df, ["k"], 50, 0).collect()}
    b = {r["k"] for r in diagnostics.seeded_sample(df.repartition(7), ["k"], 50, 0).collect()}
    c = {r["k"] for r in diagnostics.seeded_sample(df, ["k"], 50, 1).collect()}
    assert a == b and len(a) == 50 and a != c


def test_diagnostic_jobs(spark, sf_small):
    table = {r["test"]: r for r in jobs.diagnostic_table(spark, sf_small).collect()}
    assert set(table) == {"breusch_pagan", "shapiro_wilk"}
    bp = table["breusch_pagan"]
    assert bp["passes"] == (bp["p_value"] > 0.05)
    n = jobs.score_rows(spark, sf_small).count()
    assert jobs.diagnostic_sample(spark, sf_small).count() == min(2000, n)
    assert jobs.qq_points(spark, sf_small).count() == n
    bounds = jobs.prediction_bounds(spark, sf_small).first()
    assert bounds["lower"] < bounds["upper"]


def test_grouped_sample_and_test_equal_separate_runs(spark):
    rng = np.random.default_rng(9)
    rows = [(g, i, float(rng.standard_t(4))) for g, size in ((1, 40), (2, 300), (3, 5))
            for i in range(size)]
    df = spark.createDataFrame(rows, "g int, k int, residual double")
    sample = diagnostics.seeded_sample(df, ["g", "k"], 100, 0, by=["g"])
    sizes = {r["g"]: r["count"] for r in sample.groupBy("g").count().collect()}
    assert sizes == {1: 40, 2: 100, 3: 5}
    pooled_two = diagnostics.seeded_sample(df.where("g = 2"), ["g", "k"], 300, 0)
    order = sorted(pooled_two.collect(),
                   key=lambda r: r["k"])  # all 300 rows: the grouped sample is a subset
    assert {r["k"] for r in sample.where("g = 2").collect()} <= {r["k"] for r in order}
    grouped = {r["g"]: r for r in diagnostics.shapiro_wilk(sample, by=["g"]).collect()}
    for g in (1, 2):
        alone = diagnostics.shapiro_wilk(sample.where(f"g = {g}")).first()
        assert grouped[g]["w"] == pytest.approx(alone["w"], rel=1e-12)
        assert grouped[g]["p_value"] == pytest.approx(alone["p_value"], rel=1e-9)
    assert grouped[3]["w"] is None and grouped[3]["sample_size"] == 5


def test_grouped_sample_takes_smallest_hashes(spark):
    df = spark.createDataFrame([(g, i) for g in (1, 2) for i in range(2000)], "g int, k int")
    got = diagnostics.seeded_sample(df, ["g", "k"], 50, 3, by=["g"])
    for g in (1, 2):
        part = df.where(f"g = {g}")
        top = diagnostics.seeded_sample(part, ["g", "k"], 50, 3)
        assert {r["k"] for r in got.where(f"g = {g}").collect()} == {r["k"] for r in top.collect()}
