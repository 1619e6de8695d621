"""Prepare a document table for training, in five stages.

Every stage reads what the one before kept. All but the last return the
columns of ``documents`` (doc_id, text, lang, source, n_chars, and any others);
the last adds ``copies``, how often the mix takes a document.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagespark.llm import decontamination, jaccard_join, language_id, line_chunks, source_mix
from wagespark.session import table_path
from wagespark.sources.tables import read_table, table_location

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_other_columns(stage: Stage) -> Stage:
    """Carry further columns through a stage as one, so that their names never meet those of its steps."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        others = [F.col(f"`{name}`") for name in docs.columns if name not in COLUMNS]
        if not others:
            return stage(spark, docs, data_dir)
        kept = stage(spark, docs.select(*COLUMNS, F.struct(*others).alias("others")), data_dir)
        added = [name for name in kept.columns if name not in [*COLUMNS, "others"]]
        names = [name for name in docs.columns if name not in added]
        return kept.select(*[F.col(name) if name in COLUMNS else F.col("others")[name].alias(name) for name in names], *added)
    return run_stage


# From this score on, the language found replaces the one a document states.
CLEAR_SCORE = 0.99


@keeping_other_columns
def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter; fill in missing languages and correct clearly wrong ones."""
    model = language_id.learn(docs.select("doc_id", "text", "lang"))
    known = language_id.identify(docs, model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    found = F.when(F.col("lang").isNull() | (F.col("score") >= CLEAR_SCORE), F.col("lang_pred"))
    return known.withColumn("lang", F.coalesce(found, "lang")).select(docs.columns)


@keeping_other_columns
def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut blocks of lines that earlier documents have; drop documents with nothing left."""
    cut = line_chunks.remove_repeats(docs)
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.where("n_removed = 0 or trim(text) <> ''").withColumn("n_chars", length).select(docs.columns)


@keeping_other_columns
def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of alike ones."""
    return jaccard_join.keep_first(docs)


@keeping_other_columns
def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(docs.columns)


@keeping_other_columns
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep what the mix of sources takes, with the number of copies.

    Ids may be null or repeated, so the mix sees a digest of each row instead;
    rows with equal digests are numbered and take one decision each.
    """
    keyed = docs.drop("copies").withColumn("_key", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "source", "text"))
    number = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    mixed = source_mix.mix(source_mix.with_sizes(keyed).select(F.col("_key").alias("doc_id"), "source", "size"))
    taken = mixed.where("copies > 0").select(F.col("doc_id").alias("_key"), "copies").withColumn("_number", number)
    return keyed.withColumn("_number", number).join(taken, ["_key", "_number"]).drop("_key", "_number")


STAGES = [
    ("language", identify_language),
    ("lines", remove_repeated_lines),
    ("near copies", remove_near_copies),
    ("benchmark", remove_benchmark_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    docs = spark.read.parquet(table_location(data_dir, "documents"))
    root = table_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
