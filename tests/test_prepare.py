"""Income parsing, derived variables, validity rules and education bands."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wagespark.functions.numbers import parse_decimal
from wagespark.operators import prepare

KEY = ["id"]


def test_parse_decimal(spark):
    cases = {
        "866000": 866000.0, "  614000  ": 614000.0, " 705000 ": 705000.0,
        "1496000.00": 1496000.0, "-12.5": -12.5, "+3": 3.0, ".5": 0.5, "5.": 5.0,
        "1e3": 1000.0, "2E-2": 0.02, "0": 0.0,
        "": None, "   ": None, "n/a": None, "N/A": None, "NaN": None, "nan": None,
        "inf": None, "-Infinity": None, "1.234,5": None, "1.786.000,00": None,
        "98 000": None, "1e999": None, "12a": None, "0x10": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_decimal("t").alias("v")).collect()}
    assert got == cases


# Cleaning rules: (income, hours, education, age, sex) -> kept?
CLEANING = [
    ("866000", 40.0, 11, 30, 2, True),
    ("866000", 40.0, 11, 15, 1, True),
    ("866000", 40.0, 25, 65, 1, True),
    ("866000", 40.0, 11, 30, None, True),
    ("-866000", -40.0, 11, 30, 1, True),
    ("866000", 0.0, 11, 30, 1, False),
    ("0", 40.0, 11, 30, 1, False),
    ("n/a", 40.0, 11, 30, 1, False),
    ("1.234,5", 40.0, 11, 30, 1, False),
    ("NaN", 40.0, 11, 30, 1, False),
    ("inf", 40.0, 11, 30, 1, False),
    ("866000", 40.0, -1, 40, 1, False),
    ("866000", 40.0, 26, 40, 1, False),
    ("866000", 40.0, 11, 14, 1, False),
    ("866000", 40.0, 11, 66, 1, False),
    ("866000", 40.0, 11, None, 1, False),
    ("866000", 40.0, 99, 999, 1, False),
    ("866000", None, 11, 30, 1, False),
]


def _merged(spark):
    rows = [(i, *r[:5]) for i, r in enumerate(CLEANING)]
    return spark.createDataFrame(
        rows, "id int, p6500 string, p6800 double, p3042 int, p6040 int, p3271 int")


def test_derive_and_filter(spark):
    derived = prepare.derive_wage_variables(_merged(spark), KEY)
    rows = {r["id"]: r for r in derived.collect()}
    assert len(rows) == len(CLEANING)
    assert rows[0]["hourly_wage"] == pytest.approx(5000.0)
    assert rows[0]["experience"] == 13 and rows[0]["female"] == 1
    assert rows[1]["experience"] == 0
    assert rows[3]["female"] == 0
    assert rows[4]["hourly_wage"] == pytest.approx(5000.0)
    assert rows[5]["hourly_wage"] is None
    assert rows[15]["experience"] is None
    assert rows[0]["informal"] is None
    kept = {r["id"] for r in prepare.filter_valid(derived).collect()}
    assert kept == {i for i, r in enumerate(CLEANING) if r[5]}


def test_education_bands(spark):
    values = [0, 5, 5.5, 10, 11, 12, 15, 16, 17, 25]
    df = spark.createDataFrame([(float(v),) for v in values], "education double")
    out = prepare.education_bands(df).orderBy("education").collect()
    assert [r["band_order"] for r in out] == [1, 1, 2, 2, 3, 4, 4, 5, 6, 6]
    assert out[0]["education_band"] == "primary" and out[-1]["education_band"] == "postgraduate"


def test_trim_keeps_cutoff_rows(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 4, 8)], "hourly_wage double")
    cut = prepare.wage_cutoffs(df)
    kept = sorted(r[0] for r in prepare.trim_wages(df, cut).collect())
    assert kept == [2.0, 4.0]
    row = cut.first()
    assert row["p1"] == pytest.approx(1.03) and row["p99"] == pytest.approx(7.88)


def test_bind_roles_requires_columns(spark):
    emp = spark.createDataFrame([("1", 1.0)], "p6500 string, p6800 double")
    per = spark.createDataFrame([(1, 2, 3)], "p3042 int, p6040 int, p3271 int")
    roles = prepare.bind_roles(emp, per)
    assert ("informal", "employment_records", "informal", False) in roles
    with pytest.raises(ValueError):
        prepare.bind_roles(emp.drop("p6800"), per)


def test_monthly_hours_factor(spark):
    derived = prepare.derive_wage_variables(_merged(spark), KEY)
    r = derived.where(F.col("id") == 0).first()
    assert r["monthly_hours"] == pytest.approx(40 * 4.33)
