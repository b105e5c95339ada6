"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.session import checkpoint


def connected_components(edges):
    """(node, component) for every node of ``edges`` (columns a, b); component is the smallest node it reaches.

    Links to a node's larger and smaller neighbours are moved in turn to the
    smallest node in reach, until every node links to one that is the smallest
    of its component.  Each link meets a node's minimum by a join, so a node
    with very many links needs no large task.
    """
    links = checkpoint(_ordered(edges), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours of a node move to the smallest one in reach.
        large = checkpoint(_ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                                    .unionByName(least.select("a", F.col("m").alias("b")))), "links")
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = checkpoint(_ordered(large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                                    .unionByName(smallest.select("a", F.col("m").alias("b")))), "links")
        # Done when each node has one link and no node that is linked to has a link of its own.
        parents = small.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
        open_ends = parents.where("n > 1").select("a").unionByName(
            small.select(F.col("b").alias("a")).distinct().join(small.select("a").distinct(), "a", "left_semi"))
        links = small
        if open_ends.isEmpty():
            break
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())


def _ordered(edges):
    """Distinct links from the larger to the smaller node."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
