"""Connected components of a graph given as a table of links.

Every round turns the links of each node toward the least node it knows: first its greater
neighbours are linked to that node, then its lesser ones. Chains shorten by a factor in each round,
so even long ones take few, and in the end each component is a star around its least node. No task ever
holds a component or all neighbours of a node: the least neighbour comes from an aggregation, and a
join brings it to the neighbours, whose tasks adaptive execution splits for a node with very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import cut_lineage


def _toward_least(links: DataFrame, from_nodes: DataFrame) -> DataFrame:
    """(node, other, least): every row of ``links`` with the least node that ``node`` has in ``from_nodes``."""
    least = from_nodes.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least.select("node", F.least("node", "least").alias("least")), "node")


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other")), F.bit_xor(F.xxhash64("other", "node"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that ``links`` connects to another; ``component`` is the least node in reach.

    Links have no direction; repeated ones, links of a node to itself and links with a NULL end change nothing.
    """
    one, other = F.col(a), F.col(b)
    stars = links.where(one != other).select(F.greatest(one, other).alias("node"), F.least(one, other).alias("other")).distinct()
    stars, before = cut_lineage(stars), None
    while (now := _fingerprint(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        stars = _toward_least(both, both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        lesser = _toward_least(stars, stars)
        own = lesser.select("node", F.col("least").alias("other"))
        stars = own.unionByName(lesser.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))).distinct()
        stars = cut_lineage(stars)
    return stars.select("node", F.col("other").alias("component")).unionByName(stars.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
