"""Jobs over uploaded survey CSV files (the ``upload_lines`` table).

An upload session is a pair of files sent together: the employment module
(``ocupados``) and the characteristics module (``caracteristicas``). For
each session with two readable files the lines are merged on the household
and person keys both files carry, cleaned like the survey tables, and the
earnings equation is fitted per session in one grouped job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import parse_decimal
from ..operators import effects, prepare, regression
from ..operators.merge import DEFAULT_KEYS
from ..sources import tables, uploads
from . import stages
from .models import BASE_TERMS, LABEL

EMPLOYMENT_HINT = "ocupados"
PERSON_HINT = "caracteristicas"
UPLOAD_KEYS = [k.upper() for k in DEFAULT_KEYS]
# Upper-case header names of the model roles in uploaded files.
UPLOAD_ROLES = prepare.Roles(income="P6500", hours="P6800", informal="INFORMAL",
                             education="P3042", age="P6040", sex="P3271")


def _parsed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Per-file dialects and the split data lines, both written once.

    Decoding and splitting happen once per input; every upload report reads
    the two written tables.
    """
    inputs = [tables.UPLOAD_LINES]
    dialects = stages.stage(
        spark, data_dir, "upload_files", inputs,
        lambda: uploads.file_dialects(tables.read_upload_lines(spark, data_dir)))
    split = stages.stage(
        spark, data_dir, "upload_cells", inputs,
        lambda: uploads.split_lines(tables.read_upload_lines(spark, data_dir), dialects))
    return dialects, split


def upload_file_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: encoding, separator, columns, lines read and rejected."""
    dialects, split = _parsed(spark, data_dir)
    rejected = split.groupBy("upload_id").agg(F.count_if("too_many").alias("rejected_lines"))
    return (dialects.join(rejected, "upload_id", "left")
            .select("upload_id", "session_id", "module_hint", "encoding", "separator",
                    "readable",
                    F.when(F.col("readable"), F.size("names")).cast("int").alias("columns"),
                    "data_lines",
                    F.coalesce(F.col("rejected_lines"), F.lit(0)).cast("bigint")
                    .alias("rejected_lines")))


def normalize_upload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per readable file and header cell: position, raw name and normalised name."""
    dialects, _ = _parsed(spark, data_dir)
    return uploads.header_cells(dialects)


def read_module_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of every accepted data line under its normalised column name.

    What is not accepted is written to the table of :func:`refused_uploads`.
    """
    refused_uploads(spark, data_dir)
    _, split = _parsed(spark, data_dir)
    return uploads.cells_long(split)


def refused_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and lines that were not read, each with its reason and raw line (written)."""
    dialects, split = _parsed(spark, data_dir)
    return stages.stage(spark, data_dir, "upload_refusals", [tables.UPLOAD_LINES], lambda: uploads.refusals(
        tables.read_upload_lines(spark, data_dir), dialects, split))


def _number(name: str) -> Column:
    return parse_decimal(uploads.cell_of(name))


def _session_pairs(dialects: DataFrame) -> DataFrame:
    """Sessions with one readable file of each module and their shared keys."""
    emp = dialects.where(F.col("readable") & (F.col("module_hint") == EMPLOYMENT_HINT)).select(
        "session_id", F.col("upload_id").alias("emp_upload"), F.col("names").alias("emp_names"))
    per = dialects.where(F.col("readable") & (F.col("module_hint") == PERSON_HINT)).select(
        "session_id", F.col("upload_id").alias("per_upload"), F.col("names").alias("per_names"))
    shared = F.array_intersect(F.array_intersect("emp_names", "per_names"),
                               F.array(*[F.lit(k) for k in UPLOAD_KEYS]))
    return (emp.join(per, "session_id").withColumn("shared_keys", shared)
            .where(F.size("shared_keys") > 0))


def _keyed(split: DataFrame, pairs: DataFrame, upload_col: str, values: dict) -> DataFrame:
    lines = split.where(~F.col("too_many")).join(
        pairs.select("session_id", F.col(upload_col).alias("upload_id"), "shared_keys"),
        ["session_id", "upload_id"])
    keys = {f"k_{k}": F.when(F.array_contains("shared_keys", k), _number(k))
            for k in UPLOAD_KEYS}
    return lines.select("session_id", "line_no", *[v.alias(n) for n, v in keys.items()],
                        *[v.alias(n) for n, v in values.items()])


def session_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment lines left-joined to characteristics lines, per session.

    Keys are those of the survey keys present in both files, compared as
    numbers; a missing key matches a missing key.
    """
    dialects, split = _parsed(spark, data_dir)
    pairs = _session_pairs(dialects)
    r = UPLOAD_ROLES
    emp = _keyed(split, pairs, "emp_upload", {
        r.income: uploads.cell_of(r.income), r.hours: _number(r.hours),
        r.informal: _number(r.informal)})
    per = _keyed(split, pairs, "per_upload", {
        r.education: _number(r.education), r.age: _number(r.age), r.sex: _number(r.sex)})
    per = per.select("session_id", *[F.col(f"k_{k}").alias(f"p_{k}") for k in UPLOAD_KEYS],
                     r.education, r.age, r.sex)
    cond = emp["session_id"] == per["session_id"]
    for k in UPLOAD_KEYS:
        cond = cond & emp[f"k_{k}"].eqNullSafe(per[f"p_{k}"])
    return (emp.join(per, cond, "left")
            .select(emp["session_id"], F.col("line_no").alias("emp_line"),
                    r.income, r.hours, r.informal, r.education, r.age, r.sex))


def _session_stages(spark: SparkSession, data_dir: str):
    """Merged, valid and kept rows per session; merged and derived rows are written."""
    inputs = [tables.UPLOAD_LINES]
    merged = stages.stage(spark, data_dir, "upload_merged", inputs,
                          lambda: session_rows(spark, data_dir))

    derived = stages.stage(
        spark, data_dir, "upload_derived", inputs,
        lambda: prepare.derive_wage_variables(merged, ["session_id", "emp_line"],
                                              UPLOAD_ROLES))
    valid = prepare.filter_valid(derived)
    cut = prepare.wage_cutoffs(valid, by=["session_id"])
    kept = prepare.trim_wages(valid, cut, by=["session_id"])
    return merged, valid, kept


def upload_session_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload session: merged, valid and kept rows, and how many were dropped."""
    merged, valid, kept = _session_stages(spark, data_dir)
    m = merged.groupBy("session_id").agg(F.count(F.lit(1)).alias("merged_rows"))
    v = valid.groupBy("session_id").agg(F.count(F.lit(1)).alias("valid_rows"))
    k = kept.groupBy("session_id").agg(F.count(F.lit(1)).alias("kept_rows"))
    out = m.join(v, "session_id", "left").join(k, "session_id", "left").fillna(
        0, ["valid_rows", "kept_rows"])
    return out.select("session_id", "merged_rows", "valid_rows", "kept_rows",
                      (F.col("merged_rows") - F.col("kept_rows")).alias("dropped_rows"))


def upload_session_to_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust earnings-equation coefficients per uploaded pair of files."""
    _, _, kept = _session_stages(spark, data_dir)
    models = regression.fit_robust(kept, LABEL, BASE_TERMS, ["session_id"])
    return effects.coefficient_table(models, ["session_id"]).select(
        "session_id", "term", "term_order", "coefficient", "std_error", "n")
