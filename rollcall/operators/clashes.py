"""Events that clash: a member said yes to both, and each starts before the other ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.running import running_sums


def member_event_clashes(archive: DataFrame, spans: DataFrame) -> DataFrame:
    """``(member_id, group_id, event_id, start_ms, end_ms, clashes)`` for each event that clashes
    with ``clashes`` others of its member. ``spans`` has each event's start and end.

    No pair of events is built. Of a member's events, those that start before this one ends, less
    those that end before it starts, are the ones it overlaps with, itself included; both counts come
    from one pass over the starts and ends in order of time.
    """
    accepted = archive.where(F.col("response") == F.lit("yes")).select(
        "member.member_id", "group.group_id", "event.event_id").distinct()
    bounds = F.array(F.struct(F.col("start_ms").alias("at"), F.lit(True).alias("starts")),
                     F.struct(F.col("end_ms").alias("at"), F.lit(False).alias("starts")))
    points = accepted.join(spans, ["group_id", "event_id"]).select("*", F.inline(bounds))
    # at one instant ends come first, as events that only touch don't clash
    begun = F.col("starts").cast("long")
    points = running_sums(points, "member_id", ["at", "starts"], {"started": begun, "ended": 1 - begun})
    counted = points.withColumn("met", F.when(F.col("starts"), -F.col("ended")).otherwise(F.col("started")))
    return (counted.groupBy("member_id", "group_id", "event_id", "start_ms", "end_ms")
            .agg((F.sum("met") - F.lit(1)).alias("clashes"))
            .where(F.col("clashes") > 0))
