"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shredkit.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """One row per node of the links (a, b): node and component, the same for all nodes that are connected.

    In each round every node joins the first of its neighbours and itself, and the links between the joined nodes are
    the graph of the next round; it ends when none are left.  Every other round puts the nodes in a new random order,
    so a long chain shrinks by a constant factor, whatever its ids.  Neighbours are compared by an aggregate, never
    gathered, so a node may have any number of them.
    """
    links = written(links.where("a <> b").select("a", "b").distinct(), "links")
    labels = written(links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
                     .withColumn("component", F.col("node")), "labels")
    turn = 0
    while links.take(1):
        order = F.col("b") if turn % 2 == 0 else F.xxhash64(F.lit(turn), F.col("b"))
        both = links.union(links.select("b", "a")).union(links.select("a", F.col("a").alias("b"))).union(
            links.select("b", F.col("b").alias("a")))
        joined = written(both.groupBy("a").agg(F.min(F.struct(order.alias("order"), "b")).alias("first"))
                         .select(F.col("a").alias("node"), F.col("first.b").alias("to")), "joined")
        links = written(
            links.join(joined.withColumnRenamed("to", "one"), F.col("a") == F.col("node")).drop("node")
            .join(joined.withColumnRenamed("to", "two"), F.col("b") == F.col("node"))
            .where("one <> two").select(F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b")).distinct(),
            "links")
        labels = written(
            labels.withColumnRenamed("node", "of").join(joined, F.col("component") == F.col("node"), "left")
            .select(F.col("of").alias("node"), F.coalesce("to", "component").alias("component")), "labels")
        turn += 1
    return labels
