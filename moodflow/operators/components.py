"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(id, component) of every id in ``links`` (columns a, b); component is the smallest id.

    Each step hooks every group to its neighbour that comes first in a random order and
    contracts the links, so the number of steps grows with the logarithm of the size,
    on long chains too. ``write`` stores a table and returns it as read back; all state is
    in such tables. A hub's links are only joined and pre-aggregated, never gathered. Links
    from an id to itself or to null count as none, and without links the result is empty.
    """
    edges = write(links.filter("a <> b").select("a", "b").distinct())
    labels = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b").alias("h"), "b")).alias("m"))
        own = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("b"))
        parent = write(first.select(F.col("a").alias("id"), F.least("m", own)["b"].alias("to")))
        if labels is None:
            labels = parent
        else:
            step = parent.select(F.col("id").alias("to"), F.col("to").alias("next"))
            labels = write(labels.join(step, "to", "left").select("id", F.coalesce("next", "to").alias("to")))
        ends = [parent.select(F.col("id").alias(c), F.col("to").alias(f"{c}_to")) for c in "ab"]
        edges = write(edges.join(ends[0], "a").join(ends[1], "b").filter("a_to <> b_to")
                      .select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct())
    if labels is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    smallest = labels.groupBy("to").agg(F.min("id").alias("component"))
    return labels.join(smallest, "to").select("id", "component")
