"""Groups to recommend to members, learned from who answers which groups.

Two groups are alike when members answer both. A member who answers few groups says more about
them, so counts less the more groups there are, and says nothing about a pair of groups that both
have fewer members than that (``bipartite``). A member is offered the groups most like their own, then
the most popular ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.bipartite import GROUPS, linked_paths

#: Of the groups like a group, so many stand for it.
SIMILAR_GROUPS = 50
RECOMMENDED = 10
#: A task adds up about so many offers of like groups in memory.
OFFERS_PER_TASK = 1_000_000


def answered(rsvps: DataFrame) -> DataFrame:
    """The distinct ``(member, group)`` of RSVPs, whatever the reply."""
    return rsvps.select(F.col("member.member_id").alias("member"), F.col("group.group_id").alias("group")).distinct()


def _first_per(rows: DataFrame, key: str, order: list, most: int) -> DataFrame:
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.where(F.col("rank") <= most)


def similar_groups(answers: DataFrame, most: int = SIMILAR_GROUPS) -> DataFrame:
    """``(group, other, likeness)`` for the groups most like each group."""
    paths = linked_paths(answers).where(F.col("side") == GROUPS)
    shared = paths.groupBy("top", "low").agg(F.sum(1 / F.sqrt("middle_links")).alias("weight"),
                                             F.max("top_links").alias("top_links"), F.max("low_links").alias("low_links"))
    likeness = (F.col("weight") / F.sqrt(F.col("top_links") * F.col("low_links"))).alias("likeness")
    both = F.inline(F.array(F.struct(F.col("top").alias("group"), F.col("low").alias("other")),
                            F.struct(F.col("low").alias("group"), F.col("top").alias("other"))))
    return _first_per(shared.select(likeness, both), "group", [F.desc("likeness"), "other"], most).drop("rank")


def _offers(answers: DataFrame, alike: DataFrame, most: int = SIMILAR_GROUPS) -> DataFrame:
    """``(member, other, likeness)``: for each answer the groups like the answered one, up to ``most``."""
    # An answer is small but gives many offers, so the tasks are as many as the offers need: by the size of
    # the answers alone, Spark would leave them to a few tasks.
    parts = answers.count() * most // OFFERS_PER_TASK + 1
    return answers.repartition(parts, "group").join(alike.repartition(parts, "group"), "group").select("member", "other", "likeness")


def _popular(rsvps: DataFrame, answers: DataFrame, count: int) -> DataFrame:
    """``(member, group, place)``: for each member enough of the groups with the most members saying yes
    that ``count`` are left without those they answer themselves."""
    yes = answered(rsvps.where(F.col("response") == F.lit("yes"))).groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    groups = answers.select("group").distinct().join(yes, "group", "left")
    members = answers.groupBy("member").agg((F.count(F.lit(1)) + count).alias("needed"))
    longest = members.agg(F.max("needed")).first()[0] or 0
    order = [F.desc_nulls_last("n"), F.col("group")]
    # no more groups than the member with the longest list needs
    first = groups.orderBy(*order).limit(longest).withColumn("place", F.row_number().over(Window.orderBy(*order)))
    return members.select("member", F.explode(F.sequence(F.lit(1), F.col("needed").cast("int"))).alias("place")).join(
        first.select("place", "group"), "place")


def _unanswered(offers: DataFrame, answers: DataFrame, order: list, count: int) -> DataFrame:
    offers = offers.join(answers, ["member", "group"], "left_anti")
    return _first_per(offers, "member", order, count).select(
        F.col("member").alias("member_id"), "rank", F.col("group").alias("group_id"))


def popular_groups(rsvps: DataFrame, count: int = RECOMMENDED) -> DataFrame:
    """``(member_id, rank, group_id)``: the most popular groups that each member hasn't answered."""
    answers = answered(rsvps)
    return _unanswered(_popular(rsvps, answers, count), answers, ["place"], count)


def recommend_groups(rsvps: DataFrame, count: int = RECOMMENDED) -> DataFrame:
    """``(member_id, rank, group_id)``: for every member of ``rsvps`` the ``count`` groups to recommend,
    best first, all of them groups that the member has no row for. Fewer only if there are no more."""
    answers = answered(rsvps)
    alike = _offers(answers, similar_groups(answers)).groupBy("member", F.col("other").alias("group")).agg(
        F.sum("likeness").alias("likeness"))
    popular = _popular(rsvps, answers, count).withColumn("likeness", F.lit(0.0))
    offers = alike.withColumn("place", F.lit(None).cast("int")).unionByName(popular).groupBy("member", "group").agg(
        F.max("likeness").alias("likeness"), F.min("place").alias("place"))
    return _unanswered(offers, answers, [F.desc("likeness"), F.asc_nulls_last("place"), F.col("group")], count)


def hits(recommended: DataFrame, past: DataFrame, later: DataFrame) -> DataFrame:
    """One row: ``targets``, the members and groups that first said yes in ``later`` rows and could have been
    recommended from ``past`` ones, and how many of them were (``hits``)."""
    known = answered(past)
    targets = (answered(later.where(F.col("response") == F.lit("yes"))).join(known, ["member", "group"], "left_anti")
               .join(known.select("member").distinct(), "member").join(known.select("group").distinct(), "group"))
    found = recommended.select(F.col("member_id").alias("member"), F.col("group_id").alias("group"), F.lit(1).alias("hit"))
    return targets.join(found, ["member", "group"], "left").agg(
        F.count(F.lit(1)).alias("targets"), F.count("hit").alias("hits"))
