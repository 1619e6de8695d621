"""Written stages of the survey pipeline.

raw modules -> current records (+ quarantine) -> merged records -> valid rows
-> analysis table -> model tables.

Each stage is written as Parquet under the shared folder
(``spark.checkpoint.dir``), in a folder named after the input data and the
Spark application, and is read back by the next stage. Writing cuts the
lineage, so a lost executor only recomputes the stage it was working on,
and later reports read a narrow, already-cleaned table instead of
repeating the joins. A rerun on the same input writes the same tables;
tables of other runs are left alone.

Within one Spark application a stage built for the same inputs is reused.
"""

from __future__ import annotations

import threading
from collections import defaultdict
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import merge, prepare, records
from ..session import input_tag, table_path
from ..sources import tables

_BUILT: dict[tuple[str, str, str], tuple[str, StructType]] = {}
_LOCKS: dict[tuple[str, str, str], threading.Lock] = defaultdict(threading.Lock)

KEY = records.KEY


@dataclass(frozen=True)
class Choices:
    """What an analysis is built from.

    ``version`` is ``current`` for records with all corrections, or ``first`` for records
    as first delivered. ``roles`` names the columns that the model's variables come from.
    """

    version: str = "current"
    roles: prepare.Roles = prepare.DEFAULT_ROLES

    def name(self, table: str) -> str:
        """Name of a written table that depends on these choices."""
        if self == DEFAULT_CHOICES:
            return table
        return "-".join(map(str, [table, self.version, *astuple(self.roles)]))


DEFAULT_CHOICES = Choices()


def _signature(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """Tag of the input files: path, length and time of change, in any file system."""
    parts = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(tables.table_location(data_dir, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        found = []
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()}:{file.getLen()}:{file.getModificationTime()}")
        parts += sorted(found)
    return input_tag(*parts)


def stage(spark: SparkSession, data_dir: str, name: str, inputs: list[str],
          build, folders: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Write ``build()`` once per application and input set; read it back.

    Rows with different values in the last columns, ``folders``, are kept in folders of their own.
    """
    tag = _signature(spark, data_dir, inputs)
    key = (spark.sparkContext.applicationId, tag, name)
    with _LOCKS[key]:
        if key not in _BUILT:
            path = table_path(spark, "wagespark", tag, spark.sparkContext.applicationId, name)
            built = build()
            built.write.mode("overwrite").partitionBy(*folders).parquet(path)
            _BUILT[key] = path, built.schema
        path, schema = _BUILT[key]
    return spark.read.schema(schema).parquet(path)


def module_state(spark: SparkSession, data_dir: str, module: str) -> records.ModuleState:
    """One module's load (written): a table each of current, superseded and quarantined records."""
    table = tables.MODULE_TABLES[module]
    raw = tables.read_table(spark, data_dir, table)
    rows = stage(spark, data_dir, f"records_{module}", [table], lambda: records.delivered_rows(raw), ["status"])
    return records.resolve_module(raw, module, rows)


def current_records(spark: SparkSession, data_dir: str, module: str,
                    version: str = "current") -> DataFrame:
    """Current-record table of one module, or that of first-delivered records (written)."""
    state = module_state(spark, data_dir, module)
    return records.first_records(state) if version == "first" else state.current


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows of both modules, with the reason (written)."""
    def build():
        parts = [records.quarantine_rows(module_state(spark, data_dir, m))
                 for m in ("person", "employment")]
        return parts[0].unionByName(parts[1])
    return stage(spark, data_dir, "quarantine", [tables.PERSON, tables.EMPLOYMENT], build)


def merged_records(spark: SparkSession, data_dir: str,
                   choices: Choices = DEFAULT_CHOICES) -> DataFrame:
    """Current employment records with the current person record attached.

    Fails if a column that a role is bound to is absent.
    """
    roles = choices.roles

    def build():
        employment, person = (current_records(spark, data_dir, module, choices.version)
                              for module in ("employment", "person"))
        prepare.bind_roles(employment, person, roles)
        return merge.merge_current(employment, person, KEY,
                                   ["dpto", roles.income, roles.hours, roles.informal],
                                   [roles.age, roles.sex, roles.education])
    return stage(spark, data_dir, choices.name("merged"), [tables.PERSON, tables.EMPLOYMENT], build)


def derived_rows(spark: SparkSession, data_dir: str,
                 choices: Choices = DEFAULT_CHOICES) -> DataFrame:
    """Merged records with wage, experience and the female flag (written).

    Writing the derived columns before filtering matters: a filter over the
    unwritten projection would be pushed below it, and the income parsing
    would run once per predicate instead of once per row.
    """
    return stage(spark, data_dir, choices.name("derived"), [tables.PERSON, tables.EMPLOYMENT],
                 lambda: prepare.derive_wage_variables(merged_records(spark, data_dir, choices),
                                                       KEY, choices.roles))


def valid_rows(spark: SparkSession, data_dir: str,
               choices: Choices = DEFAULT_CHOICES) -> DataFrame:
    """Derived rows that pass the validity filter."""
    return prepare.filter_valid(derived_rows(spark, data_dir, choices))


def wage_cutoffs(spark: SparkSession, data_dir: str,
                 choices: Choices = DEFAULT_CHOICES) -> DataFrame:
    """Exact 1st and 99th hourly-wage percentiles of the valid rows (written)."""
    return stage(spark, data_dir, choices.name("cutoffs"), [tables.PERSON, tables.EMPLOYMENT],
                 lambda: prepare.wage_cutoffs(valid_rows(spark, data_dir, choices)))


def trimmed_rows(spark: SparkSession, data_dir: str,
                 choices: Choices = DEFAULT_CHOICES) -> DataFrame:
    return prepare.trim_wages(valid_rows(spark, data_dir, choices),
                              wage_cutoffs(spark, data_dir, choices))


def analysis_table(spark: SparkSession, data_dir: str,
                   choices: Choices = DEFAULT_CHOICES) -> DataFrame:
    """The analysis table of the wage equation (written)."""
    return stage(spark, data_dir, choices.name("analysis"), [tables.PERSON, tables.EMPLOYMENT],
                 lambda: prepare.education_bands(trimmed_rows(spark, data_dir, choices)))


def row_counts(spark: SparkSession, data_dir: str,
               choices: Choices = DEFAULT_CHOICES) -> DataFrame:
    """One row: merged, valid and kept records of the preparation (written)."""
    def build():
        derived = derived_rows(spark, data_dir, choices)
        kept = analysis_table(spark, data_dir, choices).count()
        return derived.agg(F.count("*").alias("merged"),
                           F.count_if(prepare.valid_rows(derived)).alias("valid"),
                           F.lit(kept).alias("kept"))
    return stage(spark, data_dir, choices.name("row_counts"), [tables.PERSON, tables.EMPLOYMENT], build)


def require_rows(df: DataFrame, what: str) -> DataFrame:
    if df.isEmpty():
        raise ValueError(f"no {what} remain after cleaning")
    return df
