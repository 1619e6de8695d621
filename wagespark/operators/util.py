"""Helpers for small intermediate tables.

Model tables, quantile targets and cut-offs have one row per group. They
are read several times (to count them, to join them, to report them), so
they are computed once, written as a table under the shared folder and read
back, which also cuts the lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import delete_at_exit, table_path

SMALL_ROWS = 100_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, into a table of its own."""
    path = table_path(df.sparkSession, "intermediate", uuid.uuid4().hex)
    df.write.parquet(path)
    delete_at_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, limit: int = SMALL_ROWS) -> DataFrame:
    """Broadcast hint only when the counted row number is under ``limit``."""
    return F.broadcast(df) if df.count() <= limit else df
