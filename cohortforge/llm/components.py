"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the edges (a, b); a component's id is its least
    node. Each turn maps a node to its first neighbour and contracts the graph. The order is
    that of the ids in two turns, which suits stars, and a new random one in each third,
    which shortens paths. Turns are checkpointed."""
    steps: list[DataFrame] = []
    edges = edges.select("a", "b").filter("a <> b")
    while True:
        turn = len(steps)
        place = F.xxhash64(F.lit(turn), "b") if turn % 3 == 2 else F.lit(0).cast("long")
        both = edges.union(edges.select("b", "a")).union(edges.select("a", "a")).union(edges.select("b", "b")).toDF("a", "b")
        parent = both.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(place.alias("place"), "b")).alias("first"))
        parent = parent.select("node", F.col("first.b").alias("component")).checkpoint()
        steps.append(parent)
        ends = [parent.select(F.col("node").alias(x), F.col("component").alias(f"new_{x}")) for x in ("a", "b")]
        mapped = edges.join(ends[0], "a").join(ends[1], "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        edges = mapped.filter("a <> b").distinct().checkpoint()
        if edges.isEmpty():
            break
    found = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("node").alias("component"), F.col("component").alias("later"))
        found = found.join(later, "component", "left").select("node", F.coalesce("later", "component").alias("component"))
    least = found.groupBy("component").agg(F.min("node").alias("least"))
    return found.join(least, "component").select("node", F.col("least").alias("component"))
