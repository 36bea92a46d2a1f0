"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b).

    In each round every node joins its smallest neighbour and the links are rewritten
    between what the nodes became; links inside one node go. At least half of the nodes
    that still have links disappear each round, and long chains shrink as fast.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = stored(nodes.withColumn("component", F.col("node")), "labels")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joins = stored(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("into")), "joins")
        of = lambda c: joins.select(F.col("a").alias(c), F.col("into").alias(f"{c}_into"))
        moved = links.join(of("a"), "a").join(of("b"), "b").select(
            F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b")
        )
        labels = stored(
            labels.join(of("component"), "component", "left").select(
                "node", F.coalesce("component_into", "component").alias("component")
            ), "labels",
        )
        links = stored(moved.where("a <> b").distinct(), "links")
    return labels
