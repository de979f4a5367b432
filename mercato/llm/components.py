"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest node) of every node of `edges` (columns a and b, both long).

    Alternately links each node's larger and smaller neighbours to the smallest one, until every component
    is a star; the number of rounds grows with the logarithm of its size. No node's neighbours are ever
    gathered, only their minimum. Each round is checkpointed to shared storage.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        linked = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        linked = linked.distinct()
        smallest = linked.groupBy("a").agg(F.min("b").alias("least"))
        lower = linked.join(smallest, "a")
        lower = lower.select("a", F.col("least").alias("b")).union(lower.select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = lower.where("a != b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = links.groupBy("b").agg(F.min("b").alias("component")).select(F.col("b").alias("node"), "component")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
