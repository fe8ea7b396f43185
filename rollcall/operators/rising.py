"""Topics mentioned far more often in an hour than is usual for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.columns import DAY_MS, HOUR_MS, floor_to
from rollcall.operators.spellings import name_counted
from rollcall.operators.trending import THRESHOLD

#: How many times its hourly mean over the day before a topic must exceed.
RISE = 3


def rising_topics(mentions: DataFrame, since_ms: int | None, threshold: int = THRESHOLD, rise: int = RISE) -> DataFrame:
    """``(topic_name, hour, mentions, previous_day)`` for each UTC hour in which a topic is mentioned more than
    ``threshold`` times and more than ``rise`` times its hourly mean over the 24 hours before.

    Spellings of a topic count together, under its common name. The feed starts at ``since_ms``; hours without
    a whole day before them are not judged, and without a start none is.
    """
    counts = mentions.groupBy("topic_name", floor_to(F.col("time_ms"), HOUR_MS).alias("hour")).agg(F.count(F.lit(1)).alias("mentions"))
    names = name_counted(counts.groupBy("topic_name").agg(F.sum("mentions").alias("mentions"))).select("topic_name", "common_name")
    hourly = (counts.join(names, "topic_name").groupBy(F.col("common_name").alias("topic_name"), "hour")
              .agg(F.sum("mentions").alias("mentions")))
    # a topic has one row an hour, however often it is mentioned
    day_before = Window.partitionBy("topic_name").orderBy("hour").rangeBetween(-DAY_MS, -1)
    judged = hourly.withColumn("previous_day", F.coalesce(F.sum("mentions").over(day_before), F.lit(0)))
    return judged.where((F.col("mentions") > threshold) & (F.col("mentions") * 24 > F.col("previous_day") * rise)
                        & (F.col("hour") >= F.lit(since_ms).cast("bigint") + DAY_MS))
