"""Properties that hold for any input, checked on generated small tables."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wagespark.operators import regression, summaries
from wagespark.operators.quantiles import exact_quantiles

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.lists(st.floats(min_value=-50, max_value=50, allow_nan=False,
                            allow_infinity=False), min_size=8, max_size=60)


@SETTINGS
@given(xs=values, seed=st.integers(0, 1000))
def test_leverages_sum_to_rank(spark, xs, seed):
    rng = np.random.default_rng(seed)
    y = rng.normal(size=len(xs))
    df = spark.createDataFrame([(i, float(x), float(v)) for i, (x, v) in enumerate(zip(xs, y))],
                               "i int, x double, y double")
    model = regression.fit_ols(df, "y", ["x"])
    rank = model.first()["rank"]
    total = sum(r["leverage"] for r in regression.score(df, model, "y", ["x"]).collect())
    assert total == pytest.approx(rank, abs=1e-6)


@SETTINGS
@given(xs=values, parts=st.integers(1, 5))
def test_repartitioning_changes_nothing(spark, xs, parts):
    df = spark.createDataFrame([(i, float(x), float(x) * 0.5 + (i % 3)) for i, x in enumerate(xs)],
                               "i int, x double, y double")
    a = regression.fit_robust(df, "y", ["x"]).first()
    b = regression.fit_robust(df.repartition(parts), "y", ["x"]).first()
    assert a["beta"] == pytest.approx(b["beta"], rel=1e-9, abs=1e-9)
    qa = exact_quantiles(df, "x", [0.1, 0.5, 0.9]).first()
    qb = exact_quantiles(df.repartition(parts), "x", [0.1, 0.5, 0.9]).first()
    assert [qa["q0"], qa["q1"], qa["q2"]] == [qb["q0"], qb["q1"], qb["q2"]]
    assert qa["q0"] <= qa["q1"] <= qa["q2"]


@SETTINGS
@given(xs=values)
def test_density_has_area_one(spark, xs):
    df = spark.createDataFrame([(float(x),) for x in xs], "v double")
    rows = summaries.histogram(df, "v", 60, with_density=True).collect()
    assert sum(r["rows"] for r in rows) == len(xs)
    if len(rows) == 60:
        area = sum(r["density"] * (r["upper"] - r["lower"]) for r in rows)
        assert area == pytest.approx(1.0, rel=1e-9)
