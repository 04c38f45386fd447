"""Connected components of graphs of any size, by contracting them round by round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.plans.common import stored


def smaller_first(edges: DataFrame) -> DataFrame:
    """Edges as distinct (node, root) with root < node."""
    return (edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
            .where("node > root").distinct())


def to_roots(links: DataFrame) -> DataFrame:
    """Follow links (node, root) to their ends; every root is smaller than its node."""
    while True:
        further = links.select(F.col("node").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "component-roots")
        moved = not links.where("moved").isEmpty()
        links = links.drop("moved")
        if not moved:
            return links


def relabel(edges: DataFrame, roots: DataFrame) -> DataFrame:
    a = roots.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
    b = roots.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
    return (edges.join(a, "a", "left").join(b, "b", "left")
            .select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the edges (a, b) that isn't the smallest
    of its component; the component is that smallest node.  Each round links every
    node to its smallest neighbour and merges what is linked."""
    rest = stored(smaller_first(edges), "component-edges")
    found = None
    while not rest.isEmpty():
        roots = to_roots(stored(rest.groupBy("node").agg(F.min("root").alias("root")), "component-links"))
        if found is None:
            found = roots
        else:
            later = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
            found = stored(found.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
                           .unionByName(roots), "component-found")
        pairs = rest.select(F.col("node").alias("a"), F.col("root").alias("b"))
        rest = stored(smaller_first(relabel(pairs, roots)), "component-edges")
    found = rest if found is None else found
    return found.withColumnRenamed("root", "component")
