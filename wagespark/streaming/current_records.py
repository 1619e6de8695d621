"""Keep current-record tables up to date from a stream of survey rows.

Rows of a module arrive as a stream (a folder of Parquet files, a message
bus...). Each micro-batch is handled by ``foreachBatch`` in three steps:

1. the batch is written to a landing table partitioned by survey month,
   key bucket and batch id (dynamic partition overwrite). Rewriting the same
   batch id replaces the same folders, so a batch replayed after a restart
   lands once;
2. the (survey month, key bucket) partitions the batch touched are read
   back (only their folders are listed) and recomputed with the batch
   logic of
   :func:`wagespark.operators.records.delivered_rows` (repeats removed,
   latest correction applied, missing or ambiguous keys quarantined);
3. those partitions of the ``records`` table are overwritten (dynamic
   partition overwrite). Each row there has a ``status``: ``current``, or
   the quarantine reason. Every touched partition has at least one row
   (each landed key ends up current or quarantined), so overwriting by
   partition replaces all of its old rows, and a key made ambiguous by a
   later batch leaves the current records.

Progress lives in the query's checkpoint folder. After a stop, the query
resumes from the last committed batch; the landing and output tables are
consistent with it, and a repeated batch changes nothing. Since a person
key includes its survey month and a key bucket, partitions are
independent, and the maintained records equal the batch result over all
rows received so far.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import records

# Rows of one survey month are spread over this many key buckets, so that a
# late row recomputes one bucket of its month rather than the whole month.
# Size it so that one (month, bucket) partition holds a few GB: more buckets
# for large months, fewer for small ones (each bucket costs a folder).
KEY_BUCKETS = 4
PARTITIONS = ["survey_month", "key_bucket"]
CURRENT = records.CURRENT
# Tasks that share the writing of one partition folder.
WRITERS = 4


def key_bucket(buckets: int = KEY_BUCKETS) -> Column:
    """Bucket of the person key; rows without a key use the same formula."""
    seq = F.coalesce(F.col("secuencia_p"), F.col("secuencia_encuesta"))
    return F.pmod(F.xxhash64(F.col("directorio"), seq, F.col("hogar"), F.col("orden")),
                  F.lit(buckets)).cast("int")


@dataclass
class CurrentRecordsSink:
    """Landing and records tables of one module under ``root``."""

    module: str
    root: str
    buckets: int = KEY_BUCKETS

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def records(self) -> str:
        return f"{self.root}/records"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        columns = batch.columns
        tagged = (batch.withColumn("key_bucket", key_bucket(self.buckets))
                  .withColumn("batch", F.lit(batch_id).cast("long"))).persist()
        try:
            land_partitions(tagged, self.landing, PARTITIONS + ["batch"])
            touched = tagged.select(*PARTITIONS).distinct().collect()
        finally:
            tagged.unpersist()
        if not touched:
            return
        landed = read_partitions(spark, self.landing, landing_schema(tagged),
                                 [(("survey_month", r["survey_month"]),
                                   ("key_bucket", r["key_bucket"])) for r in touched])
        rows = records.delivered_rows(landed.select(*columns)).where(F.col("status") != records.SUPERSEDED)
        out = rows.select(*records.output_columns(columns), "status",
                          key_bucket(self.buckets).alias("key_bucket"))
        write_partitions(out, self.records, PARTITIONS)


def land_partitions(tagged: DataFrame, path: str, partitions: list[str]) -> None:
    """Write a micro-batch into its own partitions of the landing table.

    The batch id is the last partition level, so dynamic overwrite replaces
    exactly this batch's folders: a batch replayed after a restart lands
    once.
    """
    write_partitions(tagged, path, partitions)


def write_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Dynamic partition overwrite, at most :data:`WRITERS` files per partition folder.

    Rows are first shuffled by the partition columns and a part of the person
    key, so each folder is written by a few tasks: not by one, which a large
    month would keep busy alone, and not in a small file from every task.
    """
    writer = F.pmod(F.hash("directorio", "hogar", "orden"), F.lit(WRITERS))
    (df.repartition(*partitions, writer).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path))


def read_partitions(spark: SparkSession, path: str, schema: T.StructType,
                    parts: list[tuple[tuple[str, object], ...]]) -> DataFrame:
    """Read only the listed partition folders of a partitioned table."""
    folders = ["/".join([path] + [f"{k}={v}" for k, v in part]) for part in parts]
    return (spark.read.schema(schema).option("basePath", path)
            .option("ignoreMissingFiles", "true").parquet(*folders))


def landing_schema(tagged: DataFrame) -> T.StructType:
    """Schema of a landing table, partition columns included.

    Given explicitly so that partition values such as ``2023-01`` keep
    their string type instead of being inferred.
    """
    return tagged.schema


def records_schema(module_schema: T.StructType) -> T.StructType:
    fields = [f for f in module_schema.fields]
    names = {f.name for f in fields}
    extra = [T.StructField("person_seq", T.IntegerType()), T.StructField("status", T.StringType()),
             T.StructField("key_bucket", T.IntegerType())]
    return T.StructType(fields + [f for f in extra if f.name not in names])


def start(source: DataFrame, module: str, root: str, checkpoint: str,
          trigger: dict | None = None, buckets: int = KEY_BUCKETS) -> StreamingQuery:
    """Start maintaining ``module``'s records under ``root``.

    ``source`` is a streaming DataFrame with the module's columns.
    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process
    what is available, then stop).
    """
    sink = CurrentRecordsSink(module, root, buckets)
    writer = (source.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(sink.apply_batch))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_records(spark: SparkSession, root: str, module_schema: T.StructType) -> DataFrame:
    return spark.read.schema(records_schema(module_schema)).parquet(f"{root}/records")


def read_current(spark: SparkSession, root: str, module_schema: T.StructType,
                 columns: list[str]) -> DataFrame:
    """The maintained current records, with the given columns."""
    return (read_records(spark, root, module_schema).where(F.col("status") == CURRENT)
            .select(*columns))


def read_quarantine(spark: SparkSession, root: str, module_schema: T.StructType,
                    module: str) -> DataFrame:
    """The maintained quarantine, in the columns of the batch quarantine report."""
    return (read_records(spark, root, module_schema).where(F.col("status") != CURRENT)
            .select(F.lit(module).alias("module"), F.col("status").alias("reason"),
                    "directorio", "person_seq", "hogar", "orden", "survey_month",
                    "delivery_id", "loaded_at"))
