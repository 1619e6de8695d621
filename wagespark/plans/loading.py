"""Loading the survey modules from their delivery batches.

Jobs in this module take ``(spark, data_dir)``, where ``data_dir`` holds the
survey tables as Parquet, and return a DataFrame. Tables they are asked to
keep (current records, quarantine, reconciliation) are written under the
shared folder by :mod:`wagespark.plans.stages`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import records
from ..session import table_path
from ..sources import tables
from . import stages
from .stages import _signature

PERSON_COLUMNS = [
    "directorio", "person_seq", "hogar", "orden", "survey_month", "secuencia_p",
    "secuencia_encuesta", "dpto", "clase", "p6040", "p3271", "p3042", "p6050", "fex_c",
    "delivery_id", "loaded_at"]
EMPLOYMENT_COLUMNS = [
    "directorio", "person_seq", "hogar", "orden", "survey_month", "secuencia_p",
    "secuencia_encuesta", "dpto", "clase", "p6500", "inglabo", "p6800", "informal", "p6430",
    "rama2d", "fex_c", "obs", "delivery_id", "loaded_at"]


def _modules(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {m: tables.read_table(spark, data_dir, t) for m, t in tables.MODULE_TABLES.items()}


def current_person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current record of every person key of the characteristics module."""
    return stages.current_records(spark, data_dir, "person").select(*PERSON_COLUMNS)


def current_employment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current record of every person key of the employment module."""
    return stages.current_records(spark, data_dir, "employment").select(*EMPLOYMENT_COLUMNS)


def quarantine_survey_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows that cannot become current records, with the reason."""
    return stages.quarantine(spark, data_dir)


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared row count of each delivery batch against the rows received."""
    return stages.stage(
        spark, data_dir, "reconciliation",
        [tables.DELIVERIES, tables.PERSON, tables.EMPLOYMENT],
        lambda: records.reconcile_deliveries(tables.read_deliveries(spark, data_dir), {
            m: stages.module_state(spark, data_dir, m).rows for m in tables.MODULE_TABLES}))


def load_survey_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both modules: write current, quarantine and reconciliation tables.

    Returns per module and survey month the rows read, split into repeats,
    quarantined, superseded and current rows.
    """
    current_person_records(spark, data_dir)
    current_employment_records(spark, data_dir)
    quarantine_survey_rows(spark, data_dir)
    reconcile_deliveries(spark, data_dir)
    parts = [records.load_counts(stages.module_state(spark, data_dir, m), m)
             for m in ("person", "employment")]
    counts = parts[0].unionByName(parts[1])
    tag = _signature(spark, data_dir, [tables.PERSON, tables.EMPLOYMENT])
    path = table_path(spark, "wagespark", tag, spark.sparkContext.applicationId,
                      "load_counts")
    counts.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def misfiled_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows carried by a batch of a later survey month than their own."""
    return records.misfiled_late_rows(tables.read_deliveries(spark, data_dir),
                                      _modules(spark, data_dir))


def person_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which name the household-sequence key goes by, per module and month."""
    return records.person_key_variants(_modules(spark, data_dir))


def record_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that a later delivery changed: old, new, and the delivery that changed it."""
    parts = [records.corrections(stages.module_state(spark, data_dir, module)).select(F.lit(module).alias("module"), "*")
             for module in ("person", "employment")]
    return parts[0].unionByName(parts[1])
