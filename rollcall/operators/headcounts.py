"""How many people each event can expect, followed through the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.archive import ARRIVAL_ORDER
from rollcall.operators.running import running_sums

INPUT_COLUMNS = ["seq", "arrival_ts", "rsvp_id", "response", "guests", "event_id"]


def headcount_history(decoded: DataFrame) -> DataFrame:
    """``(event_id, seq, arrival_ts, change, headcount)`` for each decoded row that changes an
    event's headcount, and that headcount after it.

    A yes counts its member and guests. A new version of an RSVP takes back what the version that
    landed before it counted, also where that was for another event.
    """
    heads = F.when(F.col("response") == F.lit("yes"), F.col("guests") + 1).otherwise(0)
    rows = decoded.select("seq", "arrival_ts", "rsvp_id", F.struct("event_id", heads.alias("change")).alias("new"))
    old = F.lag("new").over(Window.partitionBy("rsvp_id").orderBy(*ARRIVAL_ORDER))
    taken_back = F.struct(F.col("old.event_id").alias("event_id"), (-F.col("old.change")).alias("change"))
    changes = rows.withColumn("old", old).select("seq", "arrival_ts", F.inline(F.array("new", taken_back)))
    changes = changes.groupBy("event_id", "seq", "arrival_ts").agg(F.sum("change").alias("change")).where("change <> 0")
    return running_sums(changes, "event_id", list(ARRIVAL_ORDER), {"headcount": F.col("change")})
