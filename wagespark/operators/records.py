"""Current records of a survey module, and the batch bookkeeping around them.

Rows arrive in delivery batches. A batch can be loaded twice (identical
rows), a correction batch restates a person with a later ``loaded_at``, and
some rows lack the person key. The current record of a person key is its
single distinct row with the greatest ``loaded_at``; a key whose greatest
``loaded_at`` is shared by several distinct rows is ambiguous, and all its
rows go to quarantine together with the rows that lack a key.

:func:`delivered_rows` settles all of this in one shuffle of the rows by
person key: each distinct row appears once, with its number of copies and
what became of it. Current records, quarantine, load counts, reconciliation
and corrections are filters and sums over that table. The rows of a key are
sorted, not buffered, so a heavily revised key spills to disk instead of
filling a task's memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Person key: dwelling, household sequence (under either of its names),
# household, person number, plus the survey month.
KEY = ["directorio", "person_seq", "hogar", "orden", "survey_month"]


def person_seq(df: DataFrame) -> Column:
    """The household sequence: ``secuencia_p`` if filled, else its 2024 name."""
    return F.coalesce(F.col("secuencia_p"), F.col("secuencia_encuesta"))


def missing_key(df: DataFrame) -> Column:
    return F.col("directorio").isNull() | (
        F.col("secuencia_p").isNull() & F.col("secuencia_encuesta").isNull())


def output_columns(columns: list[str]) -> list[str]:
    """Key columns first, then the module's own columns in table order."""
    return KEY + [c for c in columns if c not in KEY]


# What became of a delivered row.
CURRENT, SUPERSEDED, AMBIGUOUS, MISSING_KEY = "current", "superseded", "ambiguous", "missing_key"
QUARANTINED = [AMBIGUOUS, MISSING_KEY]


@dataclass
class ModuleState:
    """The pieces of one module's load, all lazy DataFrames.

    ``rows`` are the module's :func:`delivered_rows`; ``current`` and
    ``quarantine`` are the two outputs; ``quarantined`` holds the whole
    quarantined rows with their ``reason``.
    """

    columns: list[str]
    rows: DataFrame
    current: DataFrame
    quarantine: DataFrame
    quarantined: DataFrame


def delivered_rows(raw: DataFrame) -> DataFrame:
    """Every distinct row once: its columns, ``person_seq``, and what became of it.

    ``copies`` counts identical rows, ``revised`` tells whether the person key has
    other distinct rows, ``first`` marks the single row that a key was first
    delivered with, and ``status`` is ``current``, ``superseded``, ``ambiguous`` or
    ``missing_key``.
    """
    columns = raw.columns
    # Nulls leave a hash as it is, so their places are hashed too.
    digest = F.xxhash64(*columns, *[F.isnull(c) for c in columns])
    # A row without a key only meets its own copies.
    group = [*KEY, "__unkeyed"]
    # The digest is worked out after the shuffle, which it would only swell.
    dealt = (raw.withColumn("person_seq", person_seq(raw)).withColumn("__unkeyed", F.when(missing_key(raw), digest))
             .repartition(*group).withColumns({"__time": F.unix_micros("loaded_at"), "__digest": digest}))
    in_order = Window.partitionBy(*group).orderBy("__time", "__digest")
    same = in_order.rangeBetween(Window.currentRow, Window.currentRow)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    time, turned = F.col("__time"), F.struct("__time", F.bitwise_not("__digest").alias("d"))
    # The ends of a key's rows in order of time and digest, and in order of time and falling digest:
    # a time is shared by distinct rows exactly when the two ends differ.
    found = dealt.select(
        "*", F.count("*").over(same).alias("copies"), F.row_number().over(in_order).alias("__row"),
        F.rank().over(in_order).alias("__rank"), F.first("__time").over(whole).alias("__t0"),
        F.first("__digest").over(whole).alias("__d0"), F.last("__time").over(whole).alias("__t1"),
        F.last("__digest").over(whole).alias("__d1"), F.min(turned).over(whole).alias("__low"),
        F.max(turned).over(whole).alias("__high")).where("__row = __rank")
    keyed = F.col("__unkeyed").isNull()
    status = (F.when(~keyed, MISSING_KEY).when(F.col("__d1") != F.bitwise_not("__high.d"), AMBIGUOUS)
              .when(time.eqNullSafe(F.col("__t1")), CURRENT).otherwise(SUPERSEDED))
    return found.select(
        *output_columns(columns), "copies",
        (~F.col("__t0").eqNullSafe(F.col("__t1")) | (F.col("__d0") != F.col("__d1"))).alias("revised"),
        (keyed & time.eqNullSafe(F.col("__t0")) & (F.col("__d0") == F.bitwise_not("__low.d"))).alias("first"),
        status.alias("status"))


def resolve_module(raw: DataFrame, module: str, rows: DataFrame | None = None) -> ModuleState:
    """Split one module's raw rows into current records and quarantine.

    ``rows`` may be the stored :func:`delivered_rows` of the same rows.
    """
    columns = raw.columns
    rows = delivered_rows(raw) if rows is None else rows
    quarantined = rows.where(F.col("status").isin(QUARANTINED)).select(
        *output_columns(columns), F.col("status").alias("reason"))
    quarantine = quarantined.select(
        F.lit(module).alias("module"), "reason", "directorio", "person_seq",
        "hogar", "orden", "survey_month", "delivery_id", "loaded_at")
    current = rows.where(F.col("status") == CURRENT).select(*output_columns(columns))
    return ModuleState(columns, rows, current, quarantine, quarantined)


def first_records(state: ModuleState) -> DataFrame:
    """The record that each person key was first delivered with, where it is a single one."""
    return state.rows.where("first").select(*output_columns(state.columns))


# Columns of a row that tell where it came from, not what it says.
ORIGIN = ["secuencia_p", "secuencia_encuesta", "delivery_id", "loaded_at"]


def corrections(state: ModuleState) -> DataFrame:
    """One row per value that a later version of a person's record changed.

    A key's distinct rows are its versions, in order of ``loaded_at``; where several
    share a time, none of them counts. Nulls and NaNs equal themselves. Numbers and texts
    have their own pairs of old and new value.
    """
    columns = [c for c in state.columns if c not in KEY + ORIGIN]
    # Few keys have several rows: only those are compared.
    versions = state.rows.where("revised")
    in_order = Window.partitionBy(*KEY).orderBy(F.unix_micros("loaded_at"))
    alone = versions.withColumn("__same_time", F.count("*").over(in_order.rangeBetween(0, 0))).where("__same_time = 1")
    compared = alone.withColumn("__old", F.lag(F.struct(*columns)).over(in_order)).where("__old is not null")

    def change(column: str) -> Column:
        old, new = F.col("__old")[column], F.col(column)
        text = isinstance(versions.schema[column].dataType, StringType)
        number = lambda c: F.lit(None).cast("double") if text else c.cast("double")
        words = lambda c: c if text else F.lit(None).cast("string")
        return F.when(~old.eqNullSafe(new), F.struct(
            F.lit(column).alias("column_name"), number(old).alias("old_number"), number(new).alias("new_number"),
            words(old).alias("old_text"), words(new).alias("new_text")))
    return (compared.withColumn("c", F.explode(F.array_compact(F.array(*map(change, columns)))))
            .select(*KEY, "loaded_at", "c.column_name", "delivery_id", "c.old_number", "c.new_number",
                    "c.old_text", "c.new_text"))


def load_counts(state: ModuleState, module: str) -> DataFrame:
    """Per survey month: rows read, repeats, quarantined, superseded, current.

    The four parts add up to the rows read.
    """
    number = lambda *statuses: F.count_if(F.col("status").isin(*statuses))
    return state.rows.groupBy("survey_month").agg(
        F.sum("copies").alias("rows_read"), F.sum(F.col("copies") - 1).alias("repeated_rows"),
        number(*QUARANTINED).alias("quarantined_rows"), number(SUPERSEDED).alias("superseded_rows"),
        number(CURRENT).alias("current_rows")).select(F.lit(module).alias("module"), "*")


def quarantine_rows(state: ModuleState) -> DataFrame:
    """One row per distinct quarantined row."""
    return state.quarantine


def reconcile_deliveries(deliveries: DataFrame, modules: dict[str, DataFrame]) -> DataFrame:
    """Declared row count of each batch against the distinct rows received.

    ``modules`` maps module name to its :func:`delivered_rows`. Counting happens
    per ``delivery_id`` before the join, so the join sees one row per batch.
    """
    received = None
    for module, rows in modules.items():
        per_batch = (rows.groupBy("delivery_id").agg(
                         F.count(F.lit(1)).alias("received_rows"),
                         F.sum(F.col("copies") - 1).alias("repeated_rows"))
                     .withColumn("module", F.lit(module)))
        received = per_batch if received is None else received.unionByName(per_batch)
    joined = deliveries.join(received, ["delivery_id", "module"], "left")
    received_rows = F.coalesce(F.col("received_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "delivery_id", "module", "survey_month", "revision", "declared_rows",
        received_rows.alias("received_rows"),
        F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("bigint").alias("repeated_rows"),
        (received_rows - F.col("declared_rows")).alias("difference"),
        F.when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") == received_rows, F.lit("ok"))
        .otherwise(F.lit("mismatch")).alias("status"),
    )


def misfiled_late_rows(deliveries: DataFrame, modules: dict[str, DataFrame]) -> DataFrame:
    """Rows carried by a batch of a later month than their own survey month.

    Rows are reduced to the columns the report needs after removing
    repeats; the batch month comes from the deliveries manifest, whose
    size grows with the number of batches and is left to the planner.
    """
    parts = []
    for module, raw in modules.items():
        distinct = raw.dropDuplicates().select(
            F.lit(module).alias("module"), "delivery_id", "survey_month",
            "directorio", "loaded_at")
        parts.append(distinct)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    manifest = deliveries.select("delivery_id", F.col("module").alias("batch_module"),
                                 F.col("survey_month").alias("batch_month"))
    joined = rows.join(manifest, "delivery_id", "inner").where(
        F.col("batch_month") != F.col("survey_month"))
    # First instant (UTC) of the month after the row's own survey month, in
    # microseconds; date arithmetic keeps it independent of the session zone.
    next_month = F.add_months(F.to_date(F.concat(F.col("survey_month"), F.lit("-01"))), 1)
    month_end = F.unix_date(next_month).cast("long") * F.lit(86_400_000_000)
    days_late = F.floor((F.unix_micros("loaded_at") - month_end)
                        / F.lit(86_400_000_000)).cast("int")
    return joined.groupBy("module", "batch_month", "survey_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("directorio").alias("persons"),
        F.max(days_late).alias("max_days_late"),
    )


def person_key_variants(modules: dict[str, DataFrame]) -> DataFrame:
    """Which name the household-sequence column goes by, per module and month."""
    parts = []
    for module, raw in modules.items():
        p = F.col("secuencia_p").isNotNull()
        e = F.col("secuencia_encuesta").isNotNull()
        parts.append(raw.groupBy("survey_month").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(p & ~e).alias("only_secuencia_p"),
            F.count_if(~p & e).alias("only_secuencia_encuesta"),
            F.count_if(p & e).alias("both"),
            F.count_if(~p & ~e).alias("neither"),
        ).withColumn("module", F.lit(module)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(
        "module", "survey_month", "rows", "only_secuencia_p", "only_secuencia_encuesta",
        "both", "neither",
        F.when(F.col("only_secuencia_p") > F.col("only_secuencia_encuesta"),
               F.lit("secuencia_p"))
        .when(F.col("only_secuencia_p") < F.col("only_secuencia_encuesta"),
              F.lit("secuencia_encuesta")).alias("key_column"),
    )
