"""Daily rollups of the RSVP archive: today's rows, group and event descriptions, totals
and the run's snapshot rows.

Plan shape. The snapshot of a group joins each distinct description of the group to the
group's totals. Both sides come from the same rows, so instead of two scans and a join we
aggregate once by the full description (a hash aggregate with map-side combine: a group
holding a third of all rows collapses to one row per description and map task before the
shuffle) and then sum the per-description measures over the group with a window. That
second step sees only descriptions, which are few per group, so it cannot skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.columns import (
    doc_key,
    event_time_text,
    strict_location,
    topics_or_empty,
    utc_date,
    utc_day_start,
    utc_text_to_ms,
)
from rollcall.schemas import RSVP_FLAT_COLUMNS

GROUP_MEASURES = ["members", "events", "responses", "responses_yes", "responses_no",
                  "guests", "attendees"]
EVENT_MEASURES = GROUP_MEASURES[2:]

GROUP_DESCRIPTION = ["group_id", "group_name", "city", "country", "location", "topics"]
# Flat RSVP columns the snapshots read.
SNAPSHOT_INPUTS = ["rsvp_id", "response", "guests", "mtime", "event_id", "event_name",
                   "event_time", "group_id", "group_name", "group_city", "group_country",
                   "group_lat", "group_lon", "group_topics", "member_id"]
EVENT_DESCRIPTION = GROUP_DESCRIPTION + ["event_id", "event_name", "event_time"]


def flatten(archive: DataFrame) -> DataFrame:
    """Nested archive records as flat RSVP rows; values unchanged, venue fields null
    when the venue is null."""
    nested = {
        "event_id": "event.event_id", "event_name": "event.event_name",
        "event_url": "event.event_url", "event_time": "event.time",
        "venue_id": "venue.venue_id", "venue_name": "venue.venue_name",
        "venue_lat": "venue.lat", "venue_lon": "venue.lon",
    }
    for name in ("group_id", "group_name", "group_city", "group_country", "group_state",
                 "group_urlname", "group_lat", "group_lon", "group_topics"):
        nested[name] = f"group.{name}"
    for name in ("member_id", "member_name", "other_services", "photo"):
        nested[name] = f"member.{name}"
    return archive.select(*[F.col(nested.get(c, c)).alias(c) for c in RSVP_FLAT_COLUMNS])


def today(archive: DataFrame, run_ms: int) -> DataFrame:
    """Archived rows modified at or after the UTC midnight that starts ``run_ms``'s day.

    There is no upper bound. The predicate is on a top-level column, so it reaches the
    Parquet scan as a pushed filter.
    """
    return archive.where(F.col("mtime") >= F.lit(utc_day_start(run_ms)))


def rsvp_measures(response: Column, guests: Column, member_id: Column | None,
                  event_id: Column | None) -> list[Column]:
    """Row counts and yes-attendance sums. These count rows, not distinct members or
    events; responses other than exactly ``yes`` and ``no`` count only in ``responses``."""
    yes = response == F.lit("yes")
    measures = []
    if member_id is not None:
        measures.append(F.count(member_id).alias("members"))
    if event_id is not None:
        measures.append(F.count(event_id).alias("events"))
    measures += [
        F.count(response).alias("responses"),
        F.count_if(yes).alias("responses_yes"),
        F.count_if(response == F.lit("no")).alias("responses_no"),
        F.sum(F.when(yes, guests).otherwise(F.lit(0))).alias("guests"),
        F.sum(F.when(yes, guests + F.lit(1)).otherwise(F.lit(0))).alias("attendees"),
    ]
    return measures


def _group_description_cols() -> list[Column]:
    return [
        F.col("group.group_id").alias("group_id"),
        F.col("group.group_name").alias("group_name"),
        F.col("group.group_city").alias("city"),
        F.col("group.group_country").alias("country"),
        strict_location(F.col("group.group_lat"), F.col("group.group_lon")).alias("location"),
        topics_or_empty(F.col("group.group_topics")).alias("topics"),
    ]


def _event_description_cols() -> list[Column]:
    return _group_description_cols() + [
        F.col("event.event_id").alias("event_id"),
        F.col("event.event_name").alias("event_name"),
        event_time_text(F.col("event.time")).alias("event_time"),
    ]


def _archive_measures(with_member_event: bool) -> list[Column]:
    return rsvp_measures(
        F.col("response"), F.col("guests"),
        F.col("member.member_id") if with_member_event else None,
        F.col("event.event_id") if with_member_event else None,
    )


# ---- descriptions and totals -----------------------------------------------------------

def distinct_groups(rows: DataFrame) -> DataFrame:
    """Each distinct group description among archived rows; text and topic lists compare
    exactly, so a renamed group or a reordered topic list gives separate rows."""
    return rows.select(*_group_description_cols()).distinct()


def distinct_events(rows: DataFrame) -> DataFrame:
    """Each distinct event description with its group's attributes. The event time is
    UTC text to the second, with a fixed text for a missing time."""
    return rows.select(*_event_description_cols()).distinct()


def group_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.col("group.group_id").alias("group_id")).agg(*_archive_measures(True))


def event_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.col("event.event_id").alias("event_id")).agg(*_archive_measures(False))


def group_daily_totals(archive: DataFrame) -> DataFrame:
    """Group totals per UTC day of ``mtime`` over the whole archive."""
    return archive.groupBy(
        F.col("group.group_id").alias("group_id"), utc_date(F.col("mtime")).alias("day")
    ).agg(*_archive_measures(True))


# ---- snapshots -------------------------------------------------------------------------

def _group_descriptions_with_measures(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_group_description_cols()).agg(*_archive_measures(True))


def _event_descriptions_with_measures(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_event_description_cols()).agg(*_archive_measures(False))


def _group_snapshot_columns(run_ms: int) -> list[Column]:
    return [
        doc_key(F.col("group_id"), F.lit(run_ms)).alias("key"),
        "group_id", "group_name",
        F.col("city").alias("group_city"), F.col("country").alias("group_country"),
        "location", F.col("topics").alias("group_topics"),
        *GROUP_MEASURES,
        F.lit(run_ms).cast("bigint").alias("date"),
    ]


def _event_snapshot_columns(run_ms: int) -> list[Column]:
    return [
        F.concat(F.col("event_id"), F.lit("-"), F.lit(str(run_ms))).alias("key"),
        "event_id", "event_name",
        utc_text_to_ms(F.col("event_time")).alias("event_time"),
        "group_name",
        F.col("city").alias("group_city"), F.col("country").alias("group_country"),
        "location", F.col("topics").alias("group_topics"),
        *EVENT_MEASURES,
        F.lit(run_ms).cast("bigint").alias("date"),
    ]


def group_snapshot(rows: DataFrame, run_ms: int) -> DataFrame:
    """One row per distinct group description of ``rows``, each carrying its group's
    full totals (the join of descriptions to totals, computed in one pass)."""
    by_group = Window.partitionBy("group_id")
    described = _group_descriptions_with_measures(rows)
    joined = described.select(
        *GROUP_DESCRIPTION, *[F.sum(m).over(by_group).alias(m) for m in GROUP_MEASURES])
    return joined.select(*_group_snapshot_columns(run_ms))


def event_snapshot(rows: DataFrame, run_ms: int) -> DataFrame:
    """One row per distinct event description, each with its event's full totals; the
    group id is dropped after the descriptions are told apart."""
    by_event = Window.partitionBy("event_id")
    described = _event_descriptions_with_measures(rows)
    joined = described.select(
        *EVENT_DESCRIPTION, *[F.sum(m).over(by_event).alias(m) for m in EVENT_MEASURES])
    return joined.select(*_event_snapshot_columns(run_ms))


def _greatest(cols: list[str]) -> Column:
    """The greatest description by ``cols`` in order: nulls lowest, text by code point,
    lists element by element with a prefix lower than the longer list."""
    return F.max(F.struct(*cols))


def group_snapshot_stored(rows: DataFrame, run_ms: int) -> DataFrame:
    """One snapshot row per group for the run: its full totals, and of its descriptions
    the greatest by (name, city, country, location, topics)."""
    attrs = ["group_name", "city", "country", "location", "topics"]
    described = _group_descriptions_with_measures(rows)
    per_group = described.groupBy("group_id").agg(
        _greatest(attrs).alias("d"), *[F.sum(m).alias(m) for m in GROUP_MEASURES])
    return per_group.select("group_id", "d.*", *GROUP_MEASURES).select(
        *_group_snapshot_columns(run_ms))


def event_snapshot_stored(rows: DataFrame, run_ms: int) -> DataFrame:
    """One snapshot row per event for the run: its full totals, and of its descriptions
    the greatest by (name, time, group name, city, country, location, topics)."""
    attrs = ["event_name", "event_time", "group_name", "city", "country", "location",
             "topics"]
    described = _event_descriptions_with_measures(rows)
    per_event = described.groupBy("event_id").agg(
        _greatest(attrs).alias("d"), *[F.sum(m).alias(m) for m in EVENT_MEASURES])
    return per_event.select("event_id", "d.*", *EVENT_MEASURES).select(
        *_event_snapshot_columns(run_ms))
