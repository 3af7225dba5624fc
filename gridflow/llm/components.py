"""Connected components of a graph that no machine holds whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest one around it."""
    both = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    return (
        both.where("low > node").join(least, "node")
        .select(F.col("low").alias("node"), F.least("node", "least").alias("low")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    moved = edges.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.union(least.select("node", F.col("least").alias("low"))).distinct()


def _mark(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a round changed anything."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two long columns, one row per link in either direction;
    repeated links and self-links are harmless.  Returns (node, low) for every
    node that isn't the smallest of its component.  Alternates large-star and
    small-star steps until the edges stop changing; each round is written to
    the shared folder.
    """
    a, b = links.columns
    edges = stored(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node > low").distinct(), "links"
    )
    mark = _mark(edges)
    while mark[0]:
        edges = stored(_small_star(_large_star(edges)), "links")
        if mark == (mark := _mark(edges)):
            break
    return edges
