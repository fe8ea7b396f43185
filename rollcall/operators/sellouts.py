"""Events that filled up: when their headcount reached the limit, and how often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.archive import arrival_order


def event_sellouts(headcounts: DataFrame, limits: DataFrame) -> DataFrame:
    """``(event_id, rsvp_limit, first_full, times_full, headcount, still_full)`` for every event whose
    headcount ever reached its limit.

    ``headcounts`` is the history of headcounts, which start from 0; ``limits`` has one ``rsvp_limit``
    above 0 for an event. The headcount before a change is known from the change itself, so rows of an
    event needn't be put in order, and a popular event is summed up where its rows are.
    """
    full = F.col("headcount") >= F.col("rsvp_limit")
    filled = full & (F.col("headcount") - F.col("change") < F.col("rsvp_limit"))
    events = headcounts.join(limits, "event_id").groupBy("event_id", "rsvp_limit").agg(
        F.min(F.when(filled, F.col("arrival_ts"))).alias("first_full"),
        F.count_if(filled).alias("times_full"),
        F.max_by("headcount", arrival_order()).alias("headcount"))
    return events.where("times_full > 0").withColumn("still_full", full)
