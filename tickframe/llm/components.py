"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links``.

    ``links`` has two columns of one orderable type; self-links and links with a
    null end are ignored.  Large-star and small-star steps alternate until every
    node points at the smallest node of its component; the number of rounds
    grows with the logarithm of the graph.  Each round is written to the shared
    folder, which ends the lineage.  The smallest neighbour of a node is
    aggregated before the shuffle, so hubs do not gather their links in one task.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = staged(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct(), "links"
    )
    before = _digest(edges)
    while before[0]:
        edges = staged(_small_star(_large_star(edges)), "links")
        now = _digest(edges)
        if now == before:
            break
        before = now
    return edges


def _digest(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("node", "component")
    row = edges.agg(F.count("*"), F.sum(F.pmod(mixed, F.lit(1 << 31))), F.bit_xor(mixed)).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    turned = edges.select(F.col("component").alias("node"), F.col("node").alias("component"))
    both = edges.unionByName(turned)
    smallest = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("low"))
    larger = turned.join(smallest, "node").select(F.col("component").alias("node"), F.col("low").alias("component"))
    return larger.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("component").alias("low"))
    moved = edges.join(smallest, "node").where(F.col("component") != F.col("low"))
    moved = moved.select(F.col("component").alias("node"), F.col("low").alias("component"))
    return moved.unionByName(smallest.withColumnRenamed("low", "component")).distinct()
