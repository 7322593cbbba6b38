"""Groups of things that are linked with one another, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.session import store_step


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node of ``links`` (a, b); ``group`` is the least node of the group.

    Every step draws a new random order of the nodes, moves each node to the first one among itself
    and its neighbours, and keeps the links between the places moved to. About half of the places
    stay empty, whatever the shape of the group, so a chain of a million links takes some twenty
    steps. Each step is stored; nothing is gathered on the driver. Links of a node with itself put
    it in a group of its own.
    """
    links = store_step(links.select("a", "b").distinct(), "links")
    steps: list[DataFrame] = []
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = [F.struct(F.xxhash64(F.col(c), F.lit(len(steps))).alias("h"), F.col(c).alias("node")) for c in ("a", "b")]
        moved = both.groupBy("a").agg(F.min(F.least(*order)).alias("first")).select(F.col("a").alias("node"), F.col("first.node").alias("to"))
        steps.append(moved)
        rest = links.where("a <> b")
        for side, other in (("a", "b"), ("b", "a")):
            rest = rest.join(moved.withColumnRenamed("node", side), side).select(F.col("to").alias(side), other)
        links = store_step(rest.where("a <> b").distinct(), "links")
        if links.isEmpty():
            break
    places = steps[-1]
    for step in reversed(steps[:-1]):
        onward = places.select(F.col("node").alias("to"), F.col("to").alias("last"))
        places = step.join(onward, "to", "left").select("node", F.coalesce("last", "to").alias("to"))
    places = store_step(places, "groups")
    names = places.groupBy("to").agg(F.min("node").alias("group"))
    return places.join(names, "to").select("node", "group")
