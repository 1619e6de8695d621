"""Every job that reference SQL can state is compared with DuckDB.

Runs on the smallest scale and on the odd tables (nulls, repeated rows,
repeated keys, junk codes).
"""

from __future__ import annotations

import os

import pytest

from wagespark.plans import describe, diagnostics, distribution, loading, models, population, preparation
from wagespark.plans.reference_sql import BY_QUERY

from .compare import compare_query

JOBS = {}
for module in (describe, diagnostics, distribution, loading, models, population, preparation):
    for name in BY_QUERY:
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_statement_has_a_job():
    assert set(JOBS) == set(BY_QUERY)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    compare_query(spark, JOBS[name], BY_QUERY[name], data_dir)
