"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each (u, v) edge with ``m``, the smallest of u and its neighbours.

    The minimum is partially aggregated before the shuffle; the join back
    lets AQE split a node that has very many neighbours.
    """
    smallest = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(smallest, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(u, v)``: the smallest node it can reach.

    Alternates two steps until the edges stop changing: every node first hands
    its smallest neighbour to its larger neighbours, then to its smaller ones.
    Each pass shortens paths by a constant factor, so a chain of n nodes takes
    about log n passes.  Edges never outnumber the input's, and lineage is cut
    with ``checkpoint()`` in the shared checkpoint folder.  Null ends and
    self-links are ignored; an empty edge table gives an empty result.
    """
    links = edges.select("u", "v").where("u <> v")
    links = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where("u <> v").distinct()
        near = _with_smallest(larger)
        smaller = near.select(F.col("v").alias("u"), F.col("m").alias("v")).union(near.select("u", F.col("m").alias("v")))
        links = smaller.where("u <> v").distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    centres = links.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(centres)
