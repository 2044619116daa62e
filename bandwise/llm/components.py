"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwise.llm.tables import saved, spread


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for each end of ``links(a, b)``; the component is its smallest id.

    Each pass joins every node to the neighbour that comes first in an order
    drawn anew for the pass, then replaces nodes by those neighbours and
    drops links that became loops. A random order shrinks a long chain by a
    constant share, whatever its ids, so the passes grow with the logarithm
    of the longest chain. The loop ends when no link is left.
    """
    edges = saved(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct())
    steps, turn = [], 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a")).toDF("id", "other")
        rank = lambda column: F.struct(F.xxhash64(F.col(column), F.lit(turn)), F.col(column).alias("to"))
        first = saved(both.groupBy("id").agg(F.min(rank("other")).alias("o"))
                      .select("id", F.least("o", rank("id")).getField("to").alias("to")))
        steps.append(first)
        moved = edges
        for end in ("a", "b"):
            moved = moved.join(spread(first.toDF(end, "to")), end).drop(end).withColumnRenamed("to", end)
        edges = saved(moved.where("a <> b").distinct())
        turn += 1
    if not steps:
        return links.select(F.col("a").cast("long").alias("id"), F.col("a").cast("long").alias("component")).limit(0)

    def follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
        return earlier.join(spread(later.toDF("to", "root")), "to", "left").select(
            "id", F.coalesce("root", "to").alias("to"))

    roots = saved(reduce(follow, reversed(steps[:-1]), steps[-1]))
    smallest = roots.groupBy("to").agg(F.min("id").alias("component"))
    return roots.join(spread(smallest), "to").select("id", "component")
