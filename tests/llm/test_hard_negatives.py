"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wagespark.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def _expected(rows, step, positives, negatives):
    usable = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    dims = max((len(v) for _, v, _ in usable), default=0)
    usable = [(i, np.pad(v, (0, dims - len(v))), label) for i, v, label in usable]
    out = []
    for anchor, vector, label in usable:
        if anchor % step:
            continue
        scored = sorted((-int(v @ vector), i, other) for i, v, other in usable if i != anchor)
        for near, positive, _ in [row for row in scored if row[2] == label][:positives]:
            hard = [(i, -s) for s, i, other in scored if other != label and 30 * -near <= 100 * -s <= 90 * -near]
            out += [(anchor, positive, rank, i, -near, s) for rank, (i, s) in enumerate(hard[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("pages", [4, 128])
def test_negatives_equal_brute_force(spark, monkeypatch, pages):
    monkeypatch.setattr(hard_negatives, "PAGE_ROWS", pages)
    monkeypatch.setattr(hard_negatives, "FANOUT", 3)
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    rng = np.random.default_rng(pages)
    centres = rng.normal(size=(6, 5))
    labels = rng.integers(0, 6, 600)
    vectors = (centres[labels] + rng.normal(size=(600, 5))) / 4
    rows = [(i, v.tolist(), int((label + (i % 5 == 0)) % 6)) for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(1000 + i, rows[3][1], i % 2) for i in range(150)]  # many equal vectors
    rows += [(2000, None, 1), (2010, [1.0, None, 0.0, 0.0, 0.0], 1), (2020, [float("nan")] * 5, 1), (2030, [math.inf] * 5, 1),
             (2040, [0.5] * 5, None), (2050, [], 1), (2060, [0.25, 0.5], 2), (None, [1.0] * 5, 1),
             (2070, [0.0] * 5, 3), (2080, [-0.5] * 5, 4)]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, 4, 6).collect()
    assert sorted(map(tuple, found)) == _expected(rows, 10, 4, 6)


def test_small_and_empty_tables(spark):
    for rows in ([], [(10, [1.0, 0.0], 1)], [(10, [], 1), (11, [], 1), (12, [], 2)], [(1, [1.0], 1), (2, [1.0], 2)]):
        found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
        assert sorted(map(tuple, found)) == _expected(rows, 10, 5, 10)
