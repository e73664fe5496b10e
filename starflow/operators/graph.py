"""Connected components by alternating star contractions.

Each round rewires every edge towards the least node its ends know of (first the larger
neighbours, then the smaller ones), which joins long chains in a number of rounds that grows
with the logarithm of their length, not with the length. A round is two grouped minima and
two joins; its edges are checkpointed to the session's shared checkpoint folder, so lost
executors cost one round and the plan stays small. The loop ends when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.session import checkpoint_root


def star_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that has an edge to another node.

    ``component`` is the least node of the component. NULL ends and self-edges are ignored;
    repeated edges and both directions count once.
    """
    checkpoint_root(edges.sparkSession)
    current = _rewired(edges.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("m"))
                       .where(F.col(a).isNotNull() & F.col(b).isNotNull()))
    mark = _fingerprint(current)
    while True:
        both = current.union(current.select("m", "v")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select("v", "m").distinct()
        least = large.groupBy("v").agg(F.min("m").alias("least"))
        small = large.join(least, "v").select(F.col("m").alias("v"), F.col("least").alias("m"))
        current = _rewired(small.union(least))
        settled, mark = mark, _fingerprint(current)
        if mark == settled:
            return current.select(F.col("v").alias("node"), F.col("m").alias("component"))


def connected_components(links: DataFrame, node: str, via: str) -> DataFrame:
    """``(node, component, size)`` for every node of ``links`` (rows of ``node``, ``via``).

    Nodes that share a ``via`` value belong together. Rows with a NULL ``via`` only make
    their node known; a NULL ``node`` is ignored. ``component`` is the least node id of the
    component (strings compare by UTF-8 bytes) and ``size`` the number of nodes in it.
    """
    links = links.select(node, via).where(F.col(node).isNotNull()).distinct()
    hubs = links.where(F.col(via).isNotNull()).groupBy(via).agg(F.min(node).alias("_hub"))
    found = star_components(links.join(hubs, via), node, "_hub")
    labels = links.select(node).distinct().join(found.withColumnRenamed("node", node), node, "left").select(
        node, F.coalesce("component", F.col(node)).alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(node, "component", "size")


def _rewired(edges: DataFrame) -> DataFrame:
    return edges.where("v <> m").distinct().checkpoint(eager=True)


def _fingerprint(edges: DataFrame) -> tuple:
    hashed = F.xxhash64("v", "m")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(hashed), F.sum(hashed.cast("decimal(20,0)"))).first())
