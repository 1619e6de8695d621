"""Readers for the survey tables stored as Parquet.

Each table is one Parquet dataset named after it inside a data folder.
Reading is lazy: projections and filters applied later reach the scan, so a
job that needs three columns reads three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PERSON = "person_records"
EMPLOYMENT = "employment_records"
DELIVERIES = "deliveries"
DEPARTMENTS = "departments"
UPLOAD_LINES = "upload_lines"

# Module names used in reports, and the table that carries each module.
MODULE_TABLES = {"person": PERSON, "employment": EMPLOYMENT}


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one survey table from ``data_dir``."""
    return spark.read.parquet(table_location(data_dir, name))


def read_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PERSON)


def read_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EMPLOYMENT)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DELIVERIES)


def read_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DEPARTMENTS)


def read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPLOAD_LINES)
