"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.rows import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node, from links ``a``, ``b`` between long integers.

    Returns ``node`` and ``component`` for each node that has a link. In each
    round, a node takes the smallest label among its neighbours, and then the
    label of the node its own label names, which halves long chains. Every
    round is written to the shared folder, so a lost executor costs one round.
    """
    links = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("component")), "labels")
    while True:
        reached = links.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "component")
        nearest = reached.union(labels).groupBy("node").agg(F.min("component").alias("component"))
        nearest = stored(nearest, "labels")
        jump = nearest.select(F.col("node").alias("component"), F.col("component").alias("further"))
        before = labels.withColumnRenamed("component", "before")
        labels = stored(
            nearest.join(jump, "component").select("node", F.col("further").alias("component")).join(before, "node"), "labels"
        )
        moved = labels.filter("component <> before").limit(1).count()
        labels = labels.drop("before")
        if not moved:
            return labels
