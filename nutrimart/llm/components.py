"""Connected components of a graph of linked ids, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutrimart.runtime import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph with ``edges`` (a, b), both long.

    Returns one row (node, component) for every node that has a link to another one; component is
    the smallest id reachable. Self-links and repeated links change nothing; a link with a null
    end is ignored. Each round links every node to the smallest neighbour it knows, which keeps a
    node with many neighbours from multiplying them, and writes the shrunken edge list to the
    checkpoint folder. Rounds end when the edge list stops changing.
    """
    shared_dir(edges.sparkSession)
    links = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
        .distinct()
        .checkpoint()
    )
    state = _fingerprint(links)
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        before, state = state, _fingerprint(links)
        if state == before:
            return links.select("node", F.col("to").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id around that node."""
    both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    smallest = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
    return both.where("to > node").join(smallest, "node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("to").alias("low"))
    moved = links.join(smallest, "node").where("to <> low").select(F.col("to").alias("node"), F.col("low").alias("to"))
    return moved.unionByName(smallest.select("node", F.col("low").alias("to"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
    return tuple(row)
