"""Connected components of a graph whose nodes are integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.rows import written


def connected(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with an edge.

    Each round gives a node the least root among its neighbours and itself, and
    then that root's own root, so chains shorten by half. It ends when no root
    changes. Every round is written to the shared folder.
    """
    both = edges.select(F.col(a).alias("node"), F.col(b).alias("near")).unionByName(edges.select(F.col(b).alias("node"), F.col(a).alias("near")))
    both = written(both.distinct())
    roots = written(both.groupBy("node").agg(F.least("node", F.min("near")).alias("root")))
    while True:
        seen = both.join(roots.withColumnRenamed("node", "near"), "near").select("node", "root")
        least = roots.withColumn("old", F.col("root")).unionByName(seen, allowMissingColumns=True)
        least = least.groupBy("node").agg(F.min("root").alias("root"), F.max("old").alias("old"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
        jumped = written(least.join(above, "root").select("node", F.col("top").alias("root"), "old"))
        roots = jumped.select("node", "root")
        if jumped.filter("root <> old").isEmpty():
            return roots
