"""The analysts' module merge and its size reports."""

from __future__ import annotations

import pytest

from wagespark.operators import merge


def test_left_join_with_null_keys_and_suffixes(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "directorio long, x string")
    right = spark.createDataFrame([(1, "p"), (1, "q"), (None, "r")], "directorio long, x string")
    out = merge.merge_modules(left, right)
    assert out.columns == ["directorio", "x_ocup", "x_carac"]
    rows = sorted((r[0] or 0, r[1], r[2] or "") for r in out.collect())
    assert rows == [(0, "c", "r"), (1, "a", "p"), (1, "a", "q"), (2, "b", "")]
    s = merge.merge_summary(left, right).first()
    assert (s["left_rows"], s["rows"], s["unmatched_rows"], s["fanout_rows"]) == (3, 4, 1, 1)
    assert s["columns"] == 3 and s["keys"] == "directorio"


def test_no_shared_key_is_an_error(spark):
    left = spark.createDataFrame([(1,)], "a long")
    right = spark.createDataFrame([(1,)], "b long")
    with pytest.raises(ValueError):
        merge.merge_modules(left, right, keys=["directorio"])
    with pytest.raises(ValueError):  # a shared column that is no key does not stand in for one
        merge.merge_modules(left.withColumn("clase", left.a), right.withColumn("clase", right.b))
