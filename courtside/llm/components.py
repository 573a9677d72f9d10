"""Connected components of a table of links, by contraction.

In each round every node joins the neighbour (or itself) that comes first in a random order, and
the links move to what their ends have joined.  The order changes with every round, so even a long
chain takes few of them, and a star takes one or two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id that links lead to) of every id in columns ``a`` and ``b``."""
    edges = stored(links.filter("a < b").select("a", "b").union(links.filter("a > b").select("b", "a")).distinct(), "links")
    joined = edges.select(F.col("a").alias("id"), F.col("a").alias("component")).limit(0)
    turn = 0
    while not edges.isEmpty():
        turn += 1

        def place(node: Column) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), node).alias("hash"), node.alias("node"))

        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(place(F.col("b"))).alias("best"))
        moved = stored(first.select(F.col("a").alias("node"), F.least("best", place(F.col("a")))["node"].alias("to")), "joined")
        if turn == 1:
            joined = moved.select(F.col("node").alias("id"), F.col("to").alias("component"))
        else:
            further = joined.join(moved, joined["component"] == moved["node"], "left")
            joined = stored(further.select("id", F.coalesce("to", "component").alias("component")), "components")
        for end in ("a", "b"):
            edges = edges.withColumnRenamed(end, "node").join(moved, "node").drop("node").withColumnRenamed("to", end)
        edges = stored(edges.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    smallest = joined.groupBy("component").agg(F.min("id").alias("smallest"))
    return joined.join(smallest, "component").select("id", F.col("smallest").alias("component"))
