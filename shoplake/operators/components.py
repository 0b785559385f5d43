"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.hot_keys import join_hot_keys
from shoplake.session import new_run_dir


def _towards_least(edges: DataFrame) -> DataFrame:
    """Link the neighbours of each ``node`` to the smallest of them, or to the node if it is smaller."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return join_hot_keys(edges, least, ["node"]).select("node", "other", F.least("node", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for all nodes of ``links`` (``a``, ``b``) but those smallest ones.

    Every round links each node's larger neighbours to its smallest one, then
    its smaller neighbours and itself, until each component is a star. The
    rounds grow with the logarithm of a component's size. Each is written to
    the shared work folder, so a lost executor costs one round at most.
    """
    spark, folder = links.sparkSession, new_run_dir(links.sparkSession, "components")
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).where("node > other").distinct()
    state = None
    for turn in range(200):
        both = edges.union(edges.select("other", "node"))
        large = _towards_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _towards_least(large)
        edges = (small.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
                 .where("node > other").distinct())
        edges.write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.withColumnRenamed("other", "component")
    raise RuntimeError("The components did not settle.")
