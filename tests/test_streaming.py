"""Streaming jobs equal the batch results after stops, restarts and replays."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from wagespark.operators import records
from wagespark.sources import tables
from wagespark.streaming import arrivals, current_records


def _replay(spark, raw, start, chunks=4, resend=True):
    """Write ``raw`` as arrival files in loaded_at order; stop and restart.

    With ``resend`` the first chunk arrives a second time after the restart.
    """
    base = tempfile.mkdtemp(prefix="stream-test-")
    incoming, root = os.path.join(base, "in"), os.path.join(base, "state")
    order = raw.withColumn("__c", F.ntile(chunks).over(Window.orderBy("loaded_at")))
    parts = [order.where(F.col("__c") == i).drop("__c") for i in range(1, chunks + 1)]
    for batch in (parts[:2], parts[2:], parts[:1] if resend else []):
        for part in batch:
            part.coalesce(1).write.mode("append").parquet(incoming)
        source = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1) \
            .parquet(incoming)
        start(source, root, os.path.join(root, "_checkpoint")).awaitTermination()
    return root


def test_current_records_stream(spark, sf_small):
    raw = tables.read_employment(spark, sf_small)
    root = _replay(spark, raw,
                   lambda s, r, c: current_records.start(s, "employment", r, c))
    got = current_records.read_current(spark, root, raw.schema,
                                       records.output_columns(raw.columns))
    want = records.resolve_module(raw, "employment").current
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    q = current_records.read_quarantine(spark, root, raw.schema, "employment")
    bq = records.quarantine_rows(records.resolve_module(raw, "employment"))
    assert q.exceptAll(bq).isEmpty() and bq.exceptAll(q).isEmpty()


def test_arrivals_stream(spark, sf_small):
    raw = tables.read_person(spark, sf_small)
    root = _replay(spark, raw, lambda s, r, c: arrivals.start(s, "person", r, c),
                   resend=False)
    got = arrivals.read_arrivals(spark, [root])
    seq = F.coalesce("secuencia_p", "secuencia_encuesta")
    person = F.when(F.col("directorio").isNotNull() & seq.isNotNull(),
                    F.struct("directorio", seq, "hogar", "orden"))
    want = raw.groupBy("survey_month", "dpto").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*raw.columns)).alias("distinct_rows"),
        F.count_distinct(person).alias("persons"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).select(F.lit("person").alias("module"), "survey_month", "dpto", "rows",
             "distinct_rows", "persons", "last_loaded_at")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert got.agg(F.sum("rows")).first()[0] == raw.count()
    # The state is on disk: RocksDB saves its files as archives.
    assert any(name.endswith(".zip") for _, _, names in os.walk(os.path.join(root, "_checkpoint", "state")) for name in names)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") != \
        arrivals.STATE_STORE["spark.sql.streaming.stateStore.providerClass"]


def test_a_large_folder_is_shared_by_several_tasks(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id directorio", "1 hogar", "1 orden", "'2024-01' survey_month", "0 key_bucket")
    together = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(together)
    spark.conf.set(together, "false")  # else so few rows end up in one task
    try:
        current_records.write_partitions(rows, str(tmp_path / "t"), current_records.PARTITIONS)
    finally:
        spark.conf.set(together, before)
    files = list((tmp_path / "t").rglob("part-*.parquet"))
    assert 1 < len(files) <= current_records.WRITERS
    assert spark.read.parquet(str(tmp_path / "t")).count() == 1000
