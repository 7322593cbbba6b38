"""Connected components of an undirected graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.llm.shared import store


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b), named by the smallest node reachable.

    Each step sends every node to its smallest neighbour (or itself) and replaces the edges by
    those between the targets. The graph at least halves per step, so the number of steps grows
    with the logarithm of its size. Nothing is gathered on the driver, and each step is stored.
    """
    edges = store(edges.select("a", "b").where("a <> b"), "edges")
    steps: list[DataFrame] = []
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        target = store(
            both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
            .select("node", F.least("node", "near").alias("target")),
            "components",
        )
        if target.isEmpty():
            break
        steps.append(target)
        a = target.select(F.col("node").alias("a"), F.col("target").alias("to_a"))
        b = target.select(F.col("node").alias("b"), F.col("target").alias("to_b"))
        edges = store(
            edges.join(a, "a").join(b, "b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .where("a <> b").distinct(),
            "edges",
        )
    if not steps:
        return target.select("node", F.col("target").alias("component"))
    found = steps[-1].select("node", F.col("target").alias("component"))
    for step in reversed(steps[:-1]):
        later = found.select(F.col("node").alias("target"), F.col("component").alias("last"))
        found = step.join(later, "target", "left").select(
            "node", F.coalesce("last", "target").alias("component")
        )
    return found
