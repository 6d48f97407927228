"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.session import ensure_checkpoint_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node in ``links`` (longs ``a``, ``b``), the smallest node it can reach.

    Returns ``node`` and ``component``, one row per node.  Alternating star
    contraction: every node points its larger neighbours, then its smaller ones,
    to the smallest node that it knows, until nothing changes.  The number of
    passes grows with the logarithm of the longest chain.  Minima are combined
    before the shuffle, so a node with very many links is no bottleneck.
    Each pass is kept in the shared checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # Larger neighbours of a node move to its smallest neighbour.
        edges = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        # A node and its smaller neighbours move to the smallest of them.
        edges = edges.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
        ).select("e.a", "e.b").where("a <> b").distinct().checkpoint()
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    # Every remaining link leads from a node straight to the smallest one of its component.
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
