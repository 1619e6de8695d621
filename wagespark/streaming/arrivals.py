"""Running arrival counts per module, survey month and department.

One streaming query per module keeps, in Spark's state store:

* every row, for the row count and the latest ``loaded_at``;
* each distinct row once (as a SHA-256 digest of the whole row, so the state
  holds 32 bytes per distinct row, not the row);
* each person key once per survey month and department.

Digests and person keys share one ``dropDuplicates``, and all goes into one
streaming aggregation. The state grows with the rows received, so it is kept in
RocksDB, on the executors' disks, instead of in their memory. Its result
has one row per survey month and department, a small table that is
rewritten whole after every micro-batch (complete output mode), so a batch
replayed after a restart writes the same table again. Progress and state
live in the checkpoint folder. Late rows count in their own survey month
whenever they arrive: there is no watermark, because lateness is unbounded
and nothing may be dropped for it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.records import person_seq

GROUP = ["survey_month", "dpto"]
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
ARRIVAL_SCHEMA = T.StructType([
    T.StructField("module", T.StringType()),
    T.StructField("survey_month", T.StringType()),
    T.StructField("dpto", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("distinct_rows", T.LongType()),
    T.StructField("persons", T.LongType()),
    T.StructField("last_loaded_at", T.TimestampType()),
])


def row_digest(rows: DataFrame):
    """SHA-256 of the whole row; equal rows, and only they, share it.

    Timestamps go in as microseconds, since JSON text would cut them to milliseconds.
    """
    whole = [F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in rows.dtypes]
    return F.sha2(F.to_json(F.struct(*whole)), 256)


def arrival_counts(rows: DataFrame, module: str) -> DataFrame:
    """Per survey month and department: rows, distinct rows, persons, last load.

    Works on a static or a streaming DataFrame of one module's rows.
    """
    seq = person_seq(rows)
    every = rows.select(*GROUP, F.lit("row").alias("kind"), "loaded_at")
    keyed = F.col("directorio").isNotNull() & seq.isNotNull()
    person = F.struct("directorio", seq.alias("person_seq"), "hogar", "orden")
    entry = lambda kind, digest, who: F.struct(F.lit(kind).alias("kind"), digest.alias("digest"), who.alias("person"))
    entries = F.array(entry("distinct", F.unhex(row_digest(rows)), F.when(F.lit(False), person)),
                      F.when(keyed, entry("person", F.lit(None).cast("binary"), person)))
    once = (rows.select(*GROUP, F.explode(F.array_compact(entries)).alias("e")).select(*GROUP, "e.*")
            .dropDuplicates().select(*GROUP, "kind", F.lit(None).cast("timestamp").alias("loaded_at")))
    tagged = every.unionByName(once)
    return tagged.groupBy(*GROUP).agg(
        F.count_if(F.col("kind") == "row").alias("rows"),
        F.count_if(F.col("kind") == "distinct").alias("distinct_rows"),
        F.count_if(F.col("kind") == "person").alias("persons"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).select(F.lit(module).alias("module"), *GROUP, "rows", "distinct_rows", "persons",
             "last_loaded_at")


@dataclass
class ArrivalsSink:
    root: str

    def apply_batch(self, counts: DataFrame, batch_id: int) -> None:
        counts.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/arrivals")


def start(source: DataFrame, module: str, root: str, checkpoint: str,
          trigger: dict | None = None) -> StreamingQuery:
    """Start counting arrivals of ``module``'s stream into ``root``."""
    writer = (arrival_counts(source, module).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(ArrivalsSink(root).apply_batch))
    conf = source.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    try:
        for key, value in STATE_STORE.items():
            conf.set(key, value)
        # A query keeps the settings that it started with.
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def read_arrivals(spark: SparkSession, roots: list[str]) -> DataFrame:
    """Arrival counts of one or more modules, in report column order."""
    parts = [spark.read.schema(ARRIVAL_SCHEMA).parquet(f"{r}/arrivals") for r in roots]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("module", "survey_month", "dpto", "rows", "distinct_rows", "persons",
                      "last_loaded_at")
