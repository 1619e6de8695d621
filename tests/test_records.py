"""Current records, quarantine and load counts on a hand-made module."""

from __future__ import annotations

import datetime as dt

from wagespark.operators import records

SCHEMA = ("directorio long, secuencia_p int, secuencia_encuesta int, hogar int, orden int, "
          "survey_month string, p6040 int, delivery_id long, loaded_at timestamp")


def _t(day):
    return dt.datetime(2024, 1, day, 12, 0, 0)


ROWS = [
    # person 1: loaded twice (repeat), then corrected later -> current is the correction
    (1, 1, None, 1, 1, "2024-01", 30, 10, _t(1)),
    (1, 1, None, 1, 1, "2024-01", 30, 10, _t(1)),
    (1, 1, None, 1, 1, "2024-01", 31, 11, _t(5)),
    # person 2: the key under the 2024 sequence name
    (2, None, 1, 1, 1, "2024-01", 40, 10, _t(1)),
    # person 3: two different rows at the same latest time -> ambiguous
    (3, 1, None, 1, 1, "2024-01", 50, 10, _t(1)),
    (3, 1, None, 1, 1, "2024-01", 51, 10, _t(2)),
    (3, 1, None, 1, 1, "2024-01", 52, 12, _t(2)),
    # missing keys
    (None, 1, None, 1, 2, "2024-01", 20, 10, _t(1)),
    (4, None, None, 1, 1, "2024-01", 20, 10, _t(1)),
    # same person, other month: its own key
    (1, 1, None, 1, 1, "2024-02", 30, 13, _t(3)),
]


def test_current_and_quarantine(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    state = records.resolve_module(raw, "person")
    current = {(r["directorio"], r["survey_month"]): r for r in state.current.collect()}
    assert set(current) == {(1, "2024-01"), (2, "2024-01"), (1, "2024-02")}
    assert current[(1, "2024-01")]["p6040"] == 31
    assert current[(2, "2024-01")]["person_seq"] == 1
    q = sorted((r["reason"], r["directorio"] or 0) for r in records.quarantine_rows(state).collect())
    assert q == [("ambiguous", 3), ("ambiguous", 3), ("ambiguous", 3),
                 ("missing_key", 0), ("missing_key", 4)]
    counts = {r["survey_month"]: r for r in records.load_counts(state, "person").collect()}
    jan = counts["2024-01"]
    assert (jan["rows_read"], jan["repeated_rows"], jan["quarantined_rows"],
            jan["superseded_rows"], jan["current_rows"]) == (9, 1, 5, 1, 2)
    for r in counts.values():
        assert r["rows_read"] == (r["repeated_rows"] + r["quarantined_rows"]
                                  + r["superseded_rows"] + r["current_rows"])


def test_rerun_is_stable(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    a = records.resolve_module(raw, "person").current
    b = records.resolve_module(raw.repartition(3), "person").current
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_days_late_ignore_session_time_zone(spark):
    # Made-up rows: one row of 2024-01 loaded 3 days into 2024-03 by a
    # batch of 2024-03.
    rows = spark.createDataFrame(
        [(1, 1, None, 1, 1, "2024-01", 30, 20, dt.datetime(2024, 3, 3, 1, 0, 0))], SCHEMA)
    deliveries = spark.createDataFrame([(20, "person", "2024-03")],
                                       "delivery_id long, module string, survey_month string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/Bogota", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            raw = spark.createDataFrame(rows.collect(), rows.schema)
            out = records.misfiled_late_rows(deliveries, {"person": raw}).first()
            results.append(out["max_days_late"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert results == [31, 31, 31]


def test_rows_are_shuffled_once(spark):
    state = records.resolve_module(spark.createDataFrame(ROWS, SCHEMA), "person")
    for table in (state.current, state.quarantine, records.first_records(state)):
        assert table._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_what_became_of_each_row(spark):
    rows = records.delivered_rows(spark.createDataFrame(ROWS, SCHEMA)).collect()
    assert sorted((r["p6040"], r["survey_month"], r["copies"], r["revised"], r["first"], r["status"]) for r in rows) == [
        (20, "2024-01", 1, False, False, "missing_key"), (20, "2024-01", 1, False, False, "missing_key"),
        (30, "2024-01", 2, True, True, "superseded"), (30, "2024-02", 1, False, True, "current"),
        (31, "2024-01", 1, True, False, "current"), (40, "2024-01", 1, False, True, "current"),
        (50, "2024-01", 1, True, True, "ambiguous"), (51, "2024-01", 1, True, False, "ambiguous"),
        (52, "2024-01", 1, True, False, "ambiguous")]
