"""Profiling jobs over the archive and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import clashes
from rollcall.operators import communities as C
from rollcall.operators import decode as D
from rollcall.operators import headcounts, histories
from rollcall.operators import insights as I
from rollcall.operators import map_tiles, profiles, rising, rollups, sellouts, spellings
from rollcall.operators import trending as TR
from rollcall.session import shared_dir
from rollcall.sources.tables import read_archive, read_event_bodies, read_feed


def topic_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.topic_catalog(read_archive(spark, data_dir))


def member_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.member_activity(read_archive(spark, data_dir))


def group_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.group_attribute_conflicts(read_archive(spark, data_dir))


def approx_distinct_members_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.approx_distinct_members(read_archive(spark, data_dir), "group")


def approx_distinct_members_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.approx_distinct_members(read_archive(spark, data_dir), "country")


def approx_topic_heavy_hitters(spark: SparkSession, data_dir: str,
                               min_share: float = 0.01) -> DataFrame:
    """Topics taking at least ``min_share`` of all topic mentions in the feed."""
    shared_dir(spark)
    decoded = D.decode_feed(read_feed(spark, data_dir), TR.MENTION_INPUTS)
    return I.topic_heavy_hitters(TR.mentions(decoded), min_share)


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.arrival_lag_quantiles(D.decode_feed(read_feed(spark, data_dir), ["arrival_ts", "mtime"]))


def attendance_by_country_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.attendance_by_country_hourly(read_archive(spark, data_dir))


def group_member_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of groups linked by two or more members who say yes to both."""
    shared_dir(spark)
    return C.group_communities(read_archive(spark, data_dir))


def reject_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined feed messages per arrival hour and reason."""
    return I.reject_counts_by_hour(D.parse_feed(read_feed(spark, data_dir), columns=()))


def member_event_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that overlap others the same member said yes to, with how many."""
    return clashes.member_event_clashes(
        read_archive(spark, data_dir), profiles.event_spans(read_event_bodies(spark, data_dir)))


def event_headcount_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of an event's expected headcount in the feed."""
    return headcounts.headcount_history(D.decode_feed(read_feed(spark, data_dir), headcounts.INPUT_COLUMNS))


def topic_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a topic in the feed with the topic's common name."""
    return spellings.common_names(TR.mentions(D.decode_feed(read_feed(spark, data_dir), TR.MENTION_INPUTS)))


def event_sellouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose headcount reached their limit, and whether they are still full."""
    return sellouts.event_sellouts(event_headcount_history(spark, data_dir), profiles.event_limits(read_event_bodies(spark, data_dir)))


def group_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when until when each name, place and topic list of a group held."""
    return histories.group_history(D.decode_feed(read_feed(spark, data_dir), histories.INPUT_COLUMNS))


def attendance_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yes replies, people and groups per web map tile and zoom level."""
    return map_tiles.attendance_map(rollups.flatten(read_archive(spark, data_dir)))


def rising_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics mentioned far more often in an hour than in the day before."""
    feed = read_feed(spark, data_dir)
    start = feed.agg(F.ceil(F.unix_micros(F.min("arrival_ts")) / 1000)).head()[0]
    return rising.rising_topics(TR.mentions(D.decode_feed(feed, TR.MENTION_INPUTS)), start)
