"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagespark.llm.tables import settle


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to.

    ``links`` has ``a`` and ``b`` (long). Every round gives each node the
    smallest label around it and then that label's own label, so long chains
    shorten by half; it ends when no label changes.
    """
    both = settle(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = settle(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.col("node"), F.min("b")).alias("component")))
    while True:
        around = (both.join(labels, both["b"] == labels["node"]).groupBy("a")
                  .agg(F.min("component").alias("near")))
        nearest = (labels.join(around, labels["node"] == around["a"])
                   .select("node", F.least("component", "near").alias("next"),
                           F.col("component").alias("old")))
        jump = labels.select(F.col("node").alias("_node"), F.col("component").alias("_label"))
        moved = settle(nearest.join(jump, nearest["next"] == jump["_node"], "left")
                       .select("node", F.least("next", "_label").alias("component"), "old"))
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
