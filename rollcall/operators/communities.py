"""Communities of groups: connected components of the graph that links two groups when
at least two distinct members said yes to both.

Two groups and two members who are all linked appear as two paths between either the
groups or the members (``bipartite``). In the first case the groups are linked directly.
In the second, the two members share a set of groups, which are all linked with each
other; a star around the least of them says as much. Every edge produced is a link, so the
components are exactly those of the full link graph.

The result labels every group with the least group id of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.bipartite import GROUPS, MEMBERS, linked_paths
from rollcall.operators.components import connected_components


def yes_links(archive: DataFrame) -> DataFrame:
    """``(src, dst)`` edges whose connected components are those of the graph linking
    groups with at least two distinct members replying exactly ``yes`` to both."""
    yes = (archive.where(F.col("response") == F.lit("yes"))
           .select(F.col("member.member_id").alias("member"), F.col("group.group_id").alias("group"))
           .distinct())
    paths = linked_paths(yes)
    shared = (paths.groupBy("side", "top", "low")
              .agg(F.count(F.lit(1)).alias("n"), F.min("middle").alias("hub"))
              .where(F.col("n") >= F.lit(2)))
    pairs = shared.where(F.col("side") == GROUPS).select(F.col("top").alias("src"), F.col("low").alias("dst"))
    stars = (paths.where(F.col("side") == MEMBERS).join(shared, ["side", "top", "low"])
             .where(F.col("middle") != F.col("hub"))
             .select(F.col("hub").alias("src"), F.col("middle").alias("dst")))
    return pairs.unionByName(stars)


def group_communities(archive: DataFrame) -> DataFrame:
    """``(group_id, community, size)`` for every group in the archive."""
    nodes = archive.select(F.col("group.group_id").alias("node")).distinct()
    linked = connected_components(yes_links(archive))
    labels = nodes.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("group_id"), F.col("label").alias("community"), "size")
