"""Profiles of the archive and the feed: topics, members, conflicting group
descriptions, approximate distinct counts, heavy-hitter topics and arrival lag.

All are hash aggregates with map-side combine. Distinct counts that only need an
estimate use HyperLogLog sketches (Apache DataSketches), which merge partial sketches
instead of shuffling every (key, member) pair. These sketches keep exact lists of
hashes while a set is small, so small groups are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.columns import HOUR_MS, blank_if_null, epoch_ms, floor_to, strict_location
from rollcall.functions.columns import topics_or_empty

# log2 of the HyperLogLog register count: 2^14 registers give a relative standard error
# near 0.8%, so estimates stay within 5% of the truth with a wide margin.
SKETCH_LG_K = 14
# Rank accuracy of quantile sketches: ranks are off by at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def topic_catalog(archive: DataFrame) -> DataFrame:
    """Per distinct ``(topic_name, urlkey)`` listed by any group (nulls as values): the
    distinct groups listing it and its mentions, repeats counted."""
    listed = archive.select(F.col("group.group_id").alias("group_id"),
                            F.explode("group.group_topics").alias("t"))
    return listed.groupBy(F.col("t.topic_name").alias("topic_name"),
                          F.col("t.urlkey").alias("urlkey")).agg(
        F.count_distinct("group_id").alias("groups"),
        F.count(F.lit(1)).alias("mentions"))


def member_activity(archive: DataFrame) -> DataFrame:
    """Per member: RSVPs, yes replies, distinct groups and events, first and last mtime."""
    return archive.groupBy(F.col("member.member_id").alias("member_id")).agg(
        F.count(F.lit(1)).alias("rsvps"),
        F.count_if(F.col("response") == F.lit("yes")).alias("yes"),
        F.count_distinct("group.group_id").alias("groups"),
        F.count_distinct("event.event_id").alias("events"),
        F.min("mtime").alias("first_mtime"),
        F.max("mtime").alias("last_mtime"))


def group_attribute_conflicts(archive: DataFrame) -> DataFrame:
    """Groups described in more than one way across the archive: how many distinct
    descriptions, and their distinct names in code-point order. Descriptions are made
    distinct first, so the per-group lists hold only a group's few variants."""
    described = archive.select(
        F.col("group.group_id").alias("group_id"),
        F.col("group.group_name").alias("group_name"),
        F.col("group.group_city").alias("city"),
        F.col("group.group_country").alias("country"),
        strict_location(F.col("group.group_lat"), F.col("group.group_lon")).alias("location"),
        topics_or_empty(F.col("group.group_topics")).alias("topics"),
    ).distinct()
    return (described.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_set("group_name")).alias("names"))
        .where(F.col("variants") > 1))


def approx_distinct_members(archive: DataFrame, by: str) -> DataFrame:
    """Estimated distinct members per group (``by="group"``) or per group country
    (``by="country"``, empty when null)."""
    if by == "group":
        key = F.col("group.group_id").alias("group_id")
    elif by == "country":
        key = blank_if_null(F.col("group.group_country")).alias("country")
    else:
        raise ValueError(f"unknown grouping {by!r}")
    return archive.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("member.member_id", SKETCH_LG_K))
        .cast("double").alias("members_est"))


def topic_heavy_hitters(mention_rows: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Topics taking at least ``min_share`` of all mentions, with their counts.

    Counts per topic are exact (a hash aggregate whose size is the number of distinct
    topics, combined map-side) and checkpointed, since both the total (one scalar) and
    the result read them. Requires a checkpoint folder on the session."""
    counts = (mention_rows.groupBy("topic_name").agg(F.count(F.lit(1)).alias("n"))
              .checkpoint())
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(
        "topic_name", F.col("n").cast("double").alias("mentions_est"))


def arrival_lag_quantiles(decoded: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: messages, and the median, 95th and 99th percentile of lag
    from modification to landing (ms), from quantile sketches."""
    arrival_ms = epoch_ms(F.col("arrival_ts"))
    lags = decoded.select(floor_to(arrival_ms, HOUR_MS).alias("hour"),
                          (arrival_ms - F.col("mtime")).alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return lags.groupBy("hour").agg(F.count(F.lit(1)).alias("messages"), q.alias("q")).select(
        "hour", "messages", *[F.col("q")[i].cast("double").alias(name)
                              for i, name in enumerate(["p50", "p95", "p99"])])


def attendance_by_country_hourly(archive: DataFrame) -> DataFrame:
    """Per group country (empty when null) and UTC hour of mtime: responses, yes and no
    replies, and yes attendance (guests + 1)."""
    yes = F.col("response") == F.lit("yes")
    return archive.groupBy(
        blank_if_null(F.col("group.group_country")).alias("country"),
        floor_to(F.col("mtime"), HOUR_MS).alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(yes).alias("responses_yes"),
        F.count_if(F.col("response") == F.lit("no")).alias("responses_no"),
        F.sum(F.when(yes, F.col("guests") + F.lit(1)).otherwise(F.lit(0))).alias("attendees"))


def reject_counts_by_hour(parsed: DataFrame) -> DataFrame:
    """Per UTC hour of arrival and reject reason: quarantined messages, to watch the
    feed's quality over time. ``parsed`` is the output of ``decode.parse_feed``."""
    hour = floor_to(epoch_ms(F.col("arrival_ts")), HOUR_MS)
    return (parsed.where(F.col("reason").isNotNull())
            .groupBy(hour.alias("hour"), "reason")
            .agg(F.count(F.lit(1)).alias("messages")))
