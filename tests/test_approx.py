"""Approximate jobs stay inside their stated error bounds."""

from __future__ import annotations

import numpy as np

from wagespark.plans import describe
from wagespark.plans.reference_sql import ANALYSIS_CTES, CURRENT_RECORDS_CTES

from .compare import duck


def _rank_distance(sorted_values, value, target):
    lo = np.searchsorted(sorted_values, value, "left") + 1
    hi = np.searchsorted(sorted_values, value, "right")
    return 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))


def test_households_within_two_percent(spark, sf_medium):
    con = duck(sf_medium)
    exact = {r[0]: r for r in con.execute(
        f"WITH {CURRENT_RECORDS_CTES} SELECT survey_month, count(*), count(DISTINCT directorio),"
        " count(DISTINCT (directorio, person_seq, hogar, orden)) FROM p_cur GROUP BY 1"
    ).fetchall()}
    got = describe.approx_households_by_month(spark, sf_medium).collect()
    assert {r["survey_month"] for r in got} == set(exact)
    for r in got:
        e = exact[r["survey_month"]]
        assert r["rows"] == e[1]
        assert abs(r["dwellings"] - e[2]) <= 0.02 * e[2]
        assert abs(r["persons"] - e[3]) <= 0.02 * e[3]


def test_cutoffs_and_quartiles_within_rank_error(spark, sf_medium):
    con = duck(sf_medium)
    w = np.sort(con.execute(f"WITH {ANALYSIS_CTES} SELECT hourly_wage FROM valid")
                .fetchnumpy()["hourly_wage"])
    r = describe.approx_wage_cutoffs(spark, sf_medium).first()
    assert r["n"] == len(w)
    for p, name in ((0.01, "p1"), (0.99, "p99")):
        assert _rank_distance(w, r[name], p * (len(w) - 1) + 1) <= 0.001 * len(w) + 1
    a = con.execute(f"WITH {ANALYSIS_CTES} SELECT band_order, log_wage FROM analysis").fetchnumpy()
    for r in describe.approx_band_quartiles(spark, sf_medium).collect():
        x = np.sort(a["log_wage"][a["band_order"] == r["band_order"]])
        assert r["rows"] == len(x)
        assert r["q1"] <= r["median"] <= r["q3"]
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _rank_distance(x, r[name], p * (len(x) - 1) + 1) <= 0.01 * len(x) + 1
