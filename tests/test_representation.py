"""Households, weights for wage earners, public microdata, learned wages and the published dashboard."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from wagespark.operators.anonymity import release_levels
from wagespark.operators.calibration import calibrate, cell_factors
from wagespark.operators.households import low_income
from wagespark.plans import dashboard, describe, learning, microdata, models, population, stages

HOME = ["directorio", "person_seq", "hogar", "survey_month"]


def _income(text):
    try:
        return float(text) if text is not None and "_" not in text else None
    except ValueError:
        return None


def test_low_income_equals_a_walk_through_all_households(spark):
    """Made-up people: odd weights, unreadable and negative incomes, jobs without a person record."""
    rng = np.random.default_rng(5)
    people, jobs = [], []
    for home in range(300):
        month = f"2024-0{home % 3 + 1}"
        for orden in range(rng.integers(1, 5)):
            key = (home, 1, 1, orden, month)
            weight = [None, float("nan"), float("inf"), -3.0][home % 4] if home % 37 == 0 else float(rng.integers(1, 9))
            if rng.random() < 0.9:
                people.append((*key, f"0{home % 2}", weight))
            if rng.random() < 0.6 or not people or people[-1][:5] != key:
                pay = "n/a" if rng.random() < 0.03 else str(rng.integers(-1, 40) * 100)
                jobs.append((*key, f"0{home % 2}", weight, pay))
    keys = "directorio long, person_seq int, hogar int, orden int, survey_month string, dpto string, fex_c double"
    found = {(r["survey_month"], r["dpto"]): r for r in low_income(
        spark.createDataFrame(people, keys), spark.createDataFrame(jobs, keys + ", p6500 string")).collect()}

    homes = defaultdict(dict)
    for *key, dpto, weight in people:
        homes[key[0], key[4]][key[3]] = [dpto, weight, 0.0]
    for *key, dpto, weight, pay in jobs:
        homes[key[0], key[4]].setdefault(key[3], [dpto, weight, 0.0])[2] = _income(pay)
    rows = []
    for (_, month), members in homes.items():
        pay = [m[2] for m in members.values()]
        head = None if any(p is None or p < 0 for p in pay) else sum(pay) / len(pay)
        rows += [(month, d, w if w and 0 < w < float("inf") else 0.0, head) for d, w, _ in members.values()]
    assert len(found) == 9
    for (month, dpto), row in found.items():
        known = sorted((h, w) for m, _, w, h in rows if m == month and h is not None)
        held = np.cumsum([w for _, w in known])
        line = known[int(np.argmax(2 * held >= held[-1]))][0] / 2
        here = [(w, h) for m, d, w, h in rows if m == month and dpto in (None, d)]
        weight = sum(w for w, h in here if h is not None)
        assert row["people"] == pytest.approx(sum(w for w, _ in here))
        assert row["unknown_people"] == pytest.approx(sum(w for w, h in here if h is None))
        assert row["mean_per_head"] == pytest.approx(sum(w * h for w, h in here if h is not None) / weight)
        assert row["low_income_line"] == pytest.approx(line)
        assert row["low_income_pct"] == pytest.approx(100 * sum(w for w, h in here if h is not None and h < line) / weight)


def test_low_income_without_weight_or_rows(spark):
    keys = "directorio long, person_seq int, hogar int, orden int, survey_month string, dpto string, fex_c double"
    people = spark.createDataFrame([(1, 1, 1, 1, "2024-01", "05", None)], keys)
    jobs = spark.createDataFrame([], keys + ", p6500 string")
    assert {tuple(r) for r in low_income(people, jobs).collect()} == {
        ("2024-01", dpto, 0.0, 0.0, None, None, None) for dpto in ("05", None)}
    assert low_income(people.limit(0), jobs).count() == 0


def test_cell_factors_meet_all_sums():
    rng = np.random.default_rng(2)
    codes = [c.ravel() for c in np.indices((6, 5, 4))]
    given = rng.uniform(1, 50, 120) * (rng.random(120) < 0.8)
    wanted = given * np.exp(sum(rng.normal(size=c.max() + 1)[c] for c in codes))
    factors = cell_factors(given, wanted, codes)
    assert (given * factors) == pytest.approx(wanted, rel=1e-8)
    assert cell_factors(given, given, codes) == pytest.approx(np.ones(120))


def test_sums_that_no_weights_can_meet():
    """Two ways of grouping that agree on every chosen row, but want different sums."""
    codes = [np.array([0, 1, 0]), np.array([0, 1, 1])]
    with pytest.raises(ValueError):
        cell_factors(np.array([1.0, 1.0, 0.0]), np.array([1.0, 1.0, 1.0]), codes)


def test_calibrated_weights_of_complete_rows_stay(spark):
    rows = spark.createDataFrame([("a", "x", True, 2.0), ("b", "x", True, 3.0), ("b", "y", True, 5.0)],
                                 "g string, h string, seen boolean, w double")
    assert all(r["calibrated"] == pytest.approx(r["w"]) for r in calibrate(rows, "seen", "w", [["g"], ["h"]]).collect())
    assert calibrate(rows.limit(0), "seen", "w", [["g"], ["h"]]).count() == 0


def test_wage_earners_stand_for_all_employed(spark, sf_medium):
    people = population.employed_people(spark, sf_medium).where("covered")
    weights = population.wage_earner_weights(spark, sf_medium)
    assert weights.count() == people.where("earner").count() and weights.where("not weight > 0").isEmpty()
    earners = weights.join(people.drop("fex_c"), stages.KEY)
    for columns in population.WEIGHT_GROUPS:
        total = lambda df, c: {tuple(r)[:-1]: r[-1] for r in df.groupBy(*columns).agg({c: "sum"}).collect()}
        assert total(earners, "weight") == pytest.approx(total(people, "fex_c"), rel=1e-8)


def test_release_levels(spark):
    rows = [("a", "x", 1)] * 3 + [("a", "x", 2)] * 2 + [(None, "y", 1)] * 3 + [("b", "y", 5), ("c", "z", 1)]
    df = spark.createDataFrame(rows, "p string, q string, n int")
    found = Counter(tuple(r) for r in release_levels(df, [["p", "n"], ["p", "q"], ["q"]], 2).collect())
    assert found == {("a", "x", 1, 1): 3, ("a", "x", 2, 1): 2, (None, "y", 1, 1): 3, ("b", "y", 5, None): 1, ("c", "z", 1, None): 1}


def test_nobody_is_rare_in_public_microdata(spark, sf_medium):
    released = microdata.public_use_microdata(spark, sf_medium)
    shown = [c for c in released.columns if c != "hourly_wage"]
    assert not set(shown) & {*stages.KEY, "delivery_id"}
    groups = released.groupBy(*shown).count().collect()
    assert groups and min(r["count"] for r in groups) >= 10
    # Nobody who could be shown in full is shown in less detail.
    full = Counter((r["dpto"], r["female"], r["age"], r["education"])
                   for r in stages.analysis_table(spark, sf_medium).collect())
    assert released.where("detail_level = 1").count() == sum(n for n in full.values() if n >= 10)


def test_learned_wages_beat_the_equation_in_unseen_dwellings(spark, sf_medium):
    rows = learning.learned_wage_prediction(spark, sf_medium)
    held_out = stages.analysis_table(spark, sf_medium).where("directorio % 5 = 0").count()
    errors = rows.selectExpr("count(*) n", "count(predicted_log_wage) predicted", "avg(abs(log_wage - predicted_log_wage)) learned",
                             "avg(abs(log_wage - equation_log_wage)) equation").first()
    assert errors["n"] == errors["predicted"] == held_out > 0
    assert errors["learned"] <= 0.95 * errors["equation"]


def test_values_never_seen_still_get_a_prediction(spark, sf_small):
    rows = learning.worker_features(spark, sf_small)
    odd = rows.limit(5).replace(rows.first()["rama2d"], "new industry", "rama2d").selectExpr(
        "* except (dpto, month)", "'nowhere' dpto", "'2099-01' month")
    found = learning.wage_learner().fit(rows).transform(odd)
    assert found.where("predicted_log_wage is not null and not isnan(predicted_log_wage)").count() == 5


def test_dashboard_is_published_as_a_whole(spark, sf_small, tmp_path, monkeypatch):
    folder = str(tmp_path / "dashboard")
    listed = {r["table_name"]: r["rows"] for r in dashboard.publish_dashboard_tables(spark, sf_small, folder).collect()}
    assert len(listed) == 27
    for report in (describe.headline_metrics, models.segment_comparison):
        table = dashboard.published_table(spark, report.__name__, folder)
        assert table.count() == listed[report.__name__]
        assert sorted(map(str, table.collect())) == sorted(map(str, report(spark, sf_small).collect()))

    def broken(spark, data_dir):
        raise RuntimeError("made to fail")
    before = dashboard.published_table(spark, "qq_line", folder).inputFiles()
    monkeypatch.setitem(dashboard.TABS, "data", [broken])
    with pytest.raises(RuntimeError):
        dashboard.publish_dashboard_tables(spark, sf_small, folder)
    assert dashboard.published_table(spark, "qq_line", folder).inputFiles() == before
