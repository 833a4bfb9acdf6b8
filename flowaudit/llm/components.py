"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowaudit.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each round a node takes the smallest label among its neighbours, and then the label which that
    label has itself, so labels travel ever longer ways. It ends when a round changes nothing. The
    minimum is combined before the shuffle, so a node with very many links is no hot spot.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")),
                    "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        closer = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                  F.least("component", "near").alias("component"))
        after = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = stored(closer.join(after, "component").select(
            "node", F.least("component", "next").alias("component"), "old"), "labels")
        if labels.where("component != old").isEmpty():
            return labels.drop("old")
        labels = labels.drop("old")
