"""Running token totals by source, language and tokenizer version.

Changes arrive in named batches: a new document counts +1, a withdrawn one -1,
and a revised one -1 with its old values and +1 with its new ones. A batch is
reduced to one row per source, language and tokenizer version and added under
the rollup's folder; totals are sums over batches, so no earlier document is
read again.

Each try at a batch writes its own folder, and only the first complete one
counts: sending a batch twice, or again after a failure, changes nothing.
Null or empty texts count as documents with 0 tokens; null sources and
languages are groups of their own.
"""

from __future__ import annotations

import base64
import uuid

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How texts are cut before byte pairs are merged, for vocabularies given as ranks.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, docs long, tokens long"

_encodings: dict[str, tiktoken.Encoding] = {}


def _encoding(name: str, ranks: bytes) -> tiktoken.Encoding:
    """One encoding per worker process."""
    if name not in _encodings:
        merges = {base64.b64decode(token): int(rank)
                  for token, rank in map(bytes.split, ranks.splitlines())}
        _encodings[name] = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=merges,
                                             special_tokens={})
    return _encodings[name]


def with_tokens(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``tokens`` and ``tokenizer`` (file name and a digest of its content)."""
    spark = docs.sparkSession
    ranks = bytes(spark.read.format("binaryFile").load(ranks_file).select("content").first()[0])
    version = f"{ranks_file.rsplit('/', 1)[-1]}@{uuid.uuid5(uuid.NAMESPACE_OID, ranks.hex()).hex[:8]}"
    held = spark.sparkContext.broadcast(ranks)  # one vocabulary file

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoding = _encoding(version, held.value)
        return texts.map(lambda text: len(encoding.encode_ordinary(text)) if text else 0).astype("int64")

    return docs.withColumns({"tokens": count("text"), "tokenizer": F.lit(version)})


def commit(changes: DataFrame, root: str, batch: str) -> bool:
    """Add a batch to the rollup at ``root``; false if it was already there.

    ``changes`` has source, lang, tokenizer, tokens and ``sign`` (+1 or -1).
    """
    spark = changes.sparkSession
    if batch in committed(spark, root):
        return False
    (changes.groupBy(*KEYS)
     .agg(F.sum("sign").alias("docs"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
     .write.parquet(f"{root}/{batch}/{uuid.uuid4().hex}"))
    return True


def committed(spark: SparkSession, root: str) -> dict[str, str]:
    """Folder that counts for each complete batch."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    pattern = hadoop.Path(f"{root}/*/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    done = sorted((f.getModificationTime(), f.getPath().getParent().toString()) for f in found)
    return {folder.rsplit("/", 2)[-2]: folder for _, folder in reversed(done)}


def totals(spark: SparkSession, root: str) -> DataFrame:
    """Current totals; groups without documents are left out."""
    folders = list(committed(spark, root).values())
    rows = spark.read.schema(TOTALS).parquet(*folders) if folders else spark.createDataFrame([], TOTALS)
    return (rows.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
            .where("docs <> 0 or tokens <> 0"))
