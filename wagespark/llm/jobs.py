"""Corpus jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``documents`` (doc_id, text, lang, source, n_chars),
``benchmark`` (item_id, text), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagespark.llm import (
    decontamination, fingerprints, hard_negatives, jaccard_join, language_id, lexical_search, line_chunks,
    source_mix, suffix_dedup, toxicity, url_templates,
)
from wagespark.sources.tables import read_table


def fold_of(column: str, folds: int) -> Column:
    """Stable fold of a row, from 0: CRC-32 of its id as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def compare_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of its edited text, and how alike they are."""
    return fingerprints.compare_with_next(read_table(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(fold_of("doc_id", 4) == 2, F.lit(False))
    model = language_id.learn(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"),
                                model).drop("text")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    sized = source_mix.with_sizes(read_table(spark, data_dir, "documents"))
    mixed = source_mix.mix(sized.select("doc_id", "source", "size"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


# Hand-kept address rules: verdict, and host with the start of the path.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page address, by rule or by its path template."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_templates.judge(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity")


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each document loses to earlier ones, and a digest of what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_chunks.remove_repeats(docs).select(
        "doc_id", "n_lines", "n_removed", F.length("text").alias("kept_chars"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of every document; a fifth of the labels is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scored = toxicity.score(docs, toxicity.learn(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents: one row per document and item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    items = read_table(spark, data_dir, "benchmark")
    return (decontamination.find_leaks(docs, items)
            .select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle-set size of every document and the group of alike documents it is in."""
    return jaccard_join.group_alike(read_table(spark, data_dir, "documents"),
                                    jaccard_join.Likeness(words=4, percent=85))


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long byte strings that each document loses to earlier documents."""
    return suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents"))


def search_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def mine_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    Every seventh label is moved to the next one, so that near rows of another
    label exist even where labels follow the vectors closely.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, data_dir, "embeddings").withColumn("label", label)
    return hard_negatives.mine(rows, F.col("vec_id") % 100 == 0)
