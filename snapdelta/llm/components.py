"""Connected components of a graph stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.llm.staging import stage


def _stars(edges: DataFrame, small: bool) -> DataFrame:
    """Link neighbours to the least one: of every node its greater ones, or (``small``) the rest and itself."""
    both = edges.select("node", "root") if small else edges.select("node", "root").union(edges.select("root", "node"))
    # Stored apart, so that the join can split the neighbours of one node over several tasks.
    least = stage(both.groupBy("node").agg(F.min("root").alias("least")), "least-neighbours")
    linked = both.join(least, "node").select(F.col("root").alias("other"), F.least("least", "node").alias("least"), "node")
    if small:
        pairs = linked.select("other", "least").union(linked.select("node", "least"))
    else:
        pairs = linked.where("other > node").select("other", "least")
    return pairs.toDF("node", "root").where("node > root").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node of each node's component, for every node but the least ones.

    ``edges`` has node and root, with node > root.  Each round turns neighbourhoods into stars around their least
    node, so the number of rounds grows with the logarithm of the longest chain.  Returns node and root.
    """
    last = None
    while True:
        edges = stage(_stars(_stars(edges, small=False), small=True), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38)"))).first()
        if state == last:
            return edges
        last = state
