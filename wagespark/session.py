"""Spark session settings and the shared work folder.

Jobs that write intermediate tables (current records, the analysis table,
model tables, streaming state) put them under the folder that the cluster
names in ``spark.checkpoint.dir``. On a cluster that folder must be shared
storage; only a local-mode session without the setting gets a private
temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# coalesces shuffle partitions at runtime, and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "wagespark", **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    Reads ``spark.checkpoint.dir`` from the session. A local-mode session
    without it gets a fresh private folder; a cluster session without it is
    an error, because a machine-local folder would not survive the loss of
    an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    root = tempfile.mkdtemp(prefix="wagespark-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def table_path(spark: SparkSession, *parts: str) -> str:
    """Path of a written table under the shared folder."""
    return "/".join([shared_dir(spark), *parts])


def input_tag(*paths: str) -> str:
    """Short stable tag for a set of input paths, used to name outputs."""
    digest = hashlib.sha1("\n".join(os.path.abspath(p) for p in paths).encode())
    return digest.hexdigest()[:12]


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have the written table at ``path`` deleted when the application ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
