"""Connected components of a graph given as a table of links.

Links are contracted until none is left. In each round every node joins its neighbour of least rank,
unless its own rank is lower; links then run between the joined nodes. Ranks are random, so a constant
share of the nodes goes in each round, also on long chains, and the number of rounds grows with the
logarithm of the number of nodes. A star takes two rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.session import stored


def _ranked(node: str) -> Column:
    return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that ``links`` (``src``, ``dst``) names: the least node
    reachable from it. Links with a null end are ignored; a link from a node to itself only names it.
    """
    both_ways = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = stored(links.where("src IS NOT NULL AND dst IS NOT NULL").select(F.inline(both_ways)).distinct(), "links")
    labels = links.select(F.col("src").alias("node"), F.col("src").alias("label")).distinct()
    links = links.where("src <> dst")
    while not links.isEmpty():
        least = links.groupBy("src").agg(F.min(_ranked("dst")).alias("least"))
        joined = stored(least.select(F.col("src").alias("label"), F.least("least", _ranked("src"))["node"].alias("into")), "joined")
        labels = labels.join(joined, "label", "left").select("node", F.coalesce("into", "label").alias("label"))
        ends = [joined.select(F.col("label").alias(end), F.col("into").alias(f"{end}_into")) for end in ("src", "dst")]
        links = links.join(ends[0], "src").join(ends[1], "dst").select(F.col("src_into").alias("src"), F.col("dst_into").alias("dst"))
        links = stored(links.where("src <> dst").distinct(), "links")
    labels = stored(labels, "labels")
    least = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(least, "label").select("node", "component")
