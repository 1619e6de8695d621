"""Joining the employment module to the characteristics module.

Two joins are offered:

* :func:`merge_modules` reproduces the survey analyst's left join of the raw
  modules on the household and person keys, where a missing key matches a
  missing key and repeated keys multiply rows;
* :func:`merge_current` attaches current records to current records, one
  row per employment record.

The size reports (:func:`merge_summary`, :func:`join_key_coverage`) never
build the multiplied rows: both sides are first reduced to one row per key
with its count, and the counts are multiplied after the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Household and person keys shared by the survey modules, in the order the
# merge looks for them.
DEFAULT_KEYS = ["directorio", "secuencia_p", "secuencia_encuesta", "hogar", "orden"]
SUFFIXES = ("_ocup", "_carac")


def shared_keys(left: DataFrame, right: DataFrame, keys: list[str] | None = None) -> list[str]:
    """Requested keys (the survey's by default) present on both sides; raises if none is left."""
    lcols, rcols = set(left.columns), set(right.columns)
    wanted = DEFAULT_KEYS if keys is None else keys
    found = [k for k in wanted if k in lcols and k in rcols]
    if not found:
        raise ValueError("no join key is present in both modules")
    return found


def merge_modules(left: DataFrame, right: DataFrame, keys: list[str] | None = None,
                  suffixes: tuple[str, str] = SUFFIXES,
                  match_nulls: bool = True) -> DataFrame:
    """Left equi-join of two modules; shared non-key columns get suffixes.

    Output columns: the keys, the left side's own columns, the right side's
    own columns, then each shared column twice (left then right suffix).
    """
    used = shared_keys(left, right, keys)
    shared = [c for c in left.columns if c in right.columns and c not in used]
    l = left.select(*[F.col(c).alias(c + suffixes[0]) if c in shared else F.col(c)
                      for c in left.columns])
    r = right.select(*[F.col(c).alias(c + suffixes[1]) if c in shared else
                       F.col(c).alias("__r_" + c) if c in used else F.col(c)
                       for c in right.columns])
    cond = reduce(lambda a, b: a & b, [
        l[k].eqNullSafe(r["__r_" + k]) if match_nulls else l[k] == r["__r_" + k]
        for k in used])
    joined = l.join(r, cond, "left")
    left_own = [c for c in left.columns if c not in used and c not in shared]
    right_own = [c for c in right.columns if c not in used and c not in shared]
    pairs = [c + s for c in shared for s in suffixes]
    return joined.select(*used, *left_own, *right_own, *pairs)


def _match_counts(left: DataFrame, right: DataFrame, keys: list[str],
                  left_group: list[str]) -> DataFrame:
    """Per left key (and ``left_group``): left rows and matching right rows."""
    lagg = left.groupBy(*keys, *left_group).agg(F.count(F.lit(1)).alias("left_rows"))
    ragg = right.groupBy(*[F.col(k).alias("__r_" + k) for k in keys]).agg(
        F.count(F.lit(1)).alias("matches"))
    cond = reduce(lambda a, b: a & b,
                  [lagg[k].eqNullSafe(ragg["__r_" + k]) for k in keys])
    return (lagg.join(ragg, cond, "left")
            .select(*keys, *left_group, "left_rows",
                    F.coalesce(F.col("matches"), F.lit(0)).alias("matches")))


def merge_summary(left: DataFrame, right: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keys used, row counts and fan-out of :func:`merge_modules`."""
    used = shared_keys(left, right, keys)
    n_columns = len(left.columns) + len(right.columns) - len(used)
    counts = _match_counts(left, right, used, [])
    merged = F.col("left_rows") * F.greatest(F.col("matches"), F.lit(1))
    out = counts.agg(
        F.sum("left_rows").alias("left_rows"),
        F.sum(merged).alias("rows"),
        F.sum(F.when(F.col("matches") == 0, F.col("left_rows"))).alias("unmatched_rows"),
    )
    return out.select(
        F.lit(",".join(used)).alias("keys"),
        F.coalesce(F.col("left_rows"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.lit(n_columns).cast("int").alias("columns"),
        F.coalesce(F.col("unmatched_rows"), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.coalesce(F.col("left_rows"), F.lit(0)))
        .cast("bigint").alias("fanout_rows"),
    )


def join_key_coverage(left: DataFrame, right: DataFrame, by: str = "survey_month",
                      keys: list[str] | None = None) -> DataFrame:
    """Per ``by`` value of the left side: rows with no, one or several matches."""
    used = shared_keys(left, right, keys)
    counts = _match_counts(left, right, used, [by])
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in used])
    return counts.groupBy(by).agg(
        F.sum("left_rows").cast("bigint").alias("employment_rows"),
        F.sum(F.when(F.col("matches") == 0, F.col("left_rows")).otherwise(0))
        .cast("bigint").alias("no_match"),
        F.sum(F.when(F.col("matches") == 1, F.col("left_rows")).otherwise(0))
        .cast("bigint").alias("one_match"),
        F.sum(F.when(F.col("matches") > 1, F.col("left_rows")).otherwise(0))
        .cast("bigint").alias("multi_match"),
        F.sum(F.col("left_rows") * F.greatest(F.col("matches"), F.lit(1)))
        .cast("bigint").alias("merged_rows"),
        F.sum(F.when(any_null, F.col("left_rows")).otherwise(0))
        .cast("bigint").alias("null_key_rows"),
    )


# Columns the wage analysis takes from each current-record table.
EMPLOYMENT_FIELDS = ["dpto", "p6500", "p6800", "informal"]
PERSON_FIELDS = ["p6040", "p3271", "p3042"]
# Columns a release may lack; they count as unknown for everyone.
OPTIONAL_FIELDS = ["informal"]


def merge_current(employment: DataFrame, person: DataFrame, key: list[str],
                  employment_fields: list[str] = EMPLOYMENT_FIELDS,
                  person_fields: list[str] = PERSON_FIELDS) -> DataFrame:
    """Current employment records with their current person record attached.

    Both inputs have one row per key, so the left join keeps one row per
    employment record; ``matched`` tells whether a person record exists.
    """
    absent = {c: F.lit(None).cast("int") for c in OPTIONAL_FIELDS if c not in employment.columns}
    emp = employment.withColumns(absent).select(*key, *employment_fields)
    per = person.select(*key, *person_fields, F.lit(True).alias("matched"))
    return (emp.join(per, key, "left")
            .select(*key, *employment_fields, *person_fields,
                    F.coalesce(F.col("matched"), F.lit(False)).alias("matched")))
