"""Handing tables to later steps and values to all tasks.

Tables go through the shared folder that ``spark.checkpoint.dir`` names, which
also cuts their lineage.
"""

from __future__ import annotations

import gc
import pickle
import uuid
from weakref import WeakKeyDictionary

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from wagespark.session import delete_at_exit, shared_dir, table_path

_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the folder ``spark.checkpoint.dir`` names.

    What led to the result is no longer needed then. Spark deletes those
    shuffle files once the driver's garbage collector has seen that, which may
    take half an hour; asking for it keeps the steps of a job from adding up
    on the executors' disks.
    """
    context = df.sparkSession.sparkContext
    root = shared_dir(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    kept = df.checkpoint()
    del df
    _release(kept.sparkSession)
    return kept


def store(df: DataFrame) -> DataFrame:
    """Like :func:`settle`, as a Parquet table: smaller, and later steps read only
    the columns they need. It is deleted when the application ends, or by :func:`discard`."""
    spark = df.sparkSession
    path = table_path(spark, f"step-{uuid.uuid4().hex}")
    df.write.parquet(path)
    delete_at_exit(spark, path)
    del df
    _release(spark)
    kept = spark.read.parquet(path)
    _STORED[kept] = path
    return kept


def discard(table: DataFrame) -> None:
    """Delete a table that :func:`store` made, once no later step reads it."""
    folder = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_STORED.pop(table))
    folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def _release(spark: SparkSession) -> None:
    gc.collect()
    spark.sparkContext._jvm.System.gc()


class Shared:
    """A value of bounded size for all tasks.

    It travels with the code of its class, so executors need no copy of this package.
    """

    def __init__(self, spark: SparkSession, value: object) -> None:
        self._held = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def get(self):
        return pickle.loads(self._held.value)
