"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrank.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns a, b) with the smallest node it reaches.

    Each round moves every node to its smallest neighbour and contracts the edges, so the
    graph shrinks until no edge is left. Rounds are written tables; nothing is collected.
    Returns node and component.
    """
    labels = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(both.groupBy("a").agg(F.min("b").alias("b"))
                      .select(F.col("a").alias("node"), F.least("a", "b").alias("next")), "cc-step")
        if labels is None:
            labels = step.select("node", F.col("next").alias("component"))
        else:
            moved = step.select(F.col("node").alias("component"), "next")
            labels = stored(labels.join(moved, "component", "left")
                            .select("node", F.coalesce("next", "component").alias("component")), "cc-labels")
        a = step.select(F.col("node").alias("a"), F.col("next").alias("na"))
        b = step.select(F.col("node").alias("b"), F.col("next").alias("nb"))
        edges = stored(edges.join(a, "a").join(b, "b").where("na <> nb")
                       .select(F.col("na").alias("a"), F.col("nb").alias("b")).distinct(), "cc-edges")
        if edges.isEmpty():
            return labels
