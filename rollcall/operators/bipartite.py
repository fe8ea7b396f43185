"""Paths of two steps in the graph of members and the groups they answer.

Groups that share members are found through those members, and pairing all groups of each member
costs the square of their number. Here every path starts at the end that has the most links of its
three nodes. A link then takes part in no more paths than the less linked of its two nodes has links,
however many groups one member answers or members one group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUPS, MEMBERS = "groups", "members"


def _rank(side: str, node: str) -> Column:
    """The order of nodes by their number of links; no two are equal."""
    return F.struct(F.col(f"{node}_links").alias("links"), F.lit(side).alias("side"), F.col(node).alias("node"))


def linked_paths(answers: DataFrame) -> DataFrame:
    """``(side, top, middle, low)`` for the distinct links ``(member, group)`` of ``answers``: from ``top``
    over ``middle`` to ``low``, where ``top`` has more links than both others.

    With ``side`` ``groups``, ``top`` and ``low`` are groups that share the member ``middle``; with
    ``members``, they are members who share the group ``middle``. Of any two groups and two members that
    are all linked, one pair is the ``top`` and ``low`` of two paths over the others. The numbers of links
    come along as ``top_links``, ``middle_links`` and ``low_links``.
    """
    counted = answers
    for node in ("member", "group"):
        counted = counted.join(answers.groupBy(node).agg(F.count(F.lit(1)).alias(f"{node}_links")), node)

    def ends(side: str, end: str, middle: str) -> DataFrame:
        return counted.select(F.lit(side).alias("side"), F.col(middle).alias("middle"), F.col(f"{middle}_links").alias("middle_links"),
                              F.col(end).alias("end"), F.col(f"{end}_links").alias("links"), _rank(side, end).alias("rank"),
                              (_rank(side, end) > _rank(MEMBERS if side == GROUPS else GROUPS, middle)).alias("above"))

    links = ends(GROUPS, "group", "member").unionByName(ends(MEMBERS, "member", "group"))
    top = links.where("above").select("side", "middle", F.col("end").alias("top"), F.col("links").alias("top_links"), F.col("rank").alias("top_rank"))
    low = links.select("side", "middle", "middle_links", F.col("end").alias("low"), F.col("links").alias("low_links"), F.col("rank").alias("low_rank"))
    return top.join(low, ["side", "middle"]).where("low_rank < top_rank").drop("top_rank", "low_rank")
