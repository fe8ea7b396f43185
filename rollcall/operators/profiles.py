"""Group profiles and event pages from landed lookup response bodies.

A lookup body is ``{"results": [...], "meta": {...}}``. A profile body is usable when its
results hold at least one profile (the first one is taken); an event body is usable when
its results are an array, empty included (the first page is its first 20 events, in body
order). Bodies are parsed once into a VARIANT and fields are read by path, so a missing
key gives null and never voids the rest of the record.

A lookup run can land a body twice; copies are identical, so duplicates are dropped
after parsing with a hash aggregate that combines copies map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions import json_fields as J

PAGE_SIZE = 20

MALFORMED = "malformed"
NO_RESULTS = "no_results"
EMPTY_RESULTS = "empty_results"

PROFILE_SOURCE = "profile"
EVENTS_SOURCE = "events"

# Profile fields: output column, path inside the first profile, Spark type.
PROFILE_FIELDS = (
    ("profile_id", "id", "bigint"),
    ("name", "name", "string"),
    ("created", "created", "bigint"),
    ("country", "country", "string"),
    ("city", "city", "string"),
    ("lon", "lon", "double"),
    ("lat", "lat", "double"),
    ("category_id", "category.id", "bigint"),
    ("category_name", "category.name", "string"),
    ("topics", "topics", "array<struct<id:bigint,name:string,urlkey:string>>"),
    ("members", "members", "bigint"),
    ("rating", "rating", "double"),
    ("time", "time", "bigint"),
)
PROFILE_COLUMNS = ["group_id"] + [name for name, _, _ in PROFILE_FIELDS]

PAGE_EVENT_TYPE = (
    "array<struct<id:string,name:string,created:bigint,duration:bigint,status:string,"
    "rsvp_limit:bigint,yes_rsvp_count:bigint,maybe_rsvp_count:bigint,waitlist_count:bigint,"
    "time:bigint>>"
)

_BODY = "__body"


def _parsed(bodies: DataFrame) -> DataFrame:
    """Bodies with what they parse to. The optimizer does not push filters through the one-row
    generator; it would otherwise parse a body again wherever a filter reads a field."""
    parsed = F.struct(J.parse(F.col("body")).alias(_BODY))
    return bodies.select("group_id", "body", F.inline(F.array(parsed)))


def _results_kind() -> Column:
    return J.json_kind(F.col(_BODY), "$.results")


def _body_problem(profile: bool) -> Column:
    """Why a body gives nothing usable, or null when it is usable."""
    kind = _results_kind()
    reason = (F.when(~J.is_single_object(F.col("body"), F.col(_BODY)), F.lit(MALFORMED))
              .when(kind.isNull() | ~F.startswith(kind, F.lit("ARRAY")), F.lit(NO_RESULTS)))
    if profile:
        first = F.variant_get(F.col(_BODY), "$.results[0]", "variant")
        reason = reason.when(first.isNull(), F.lit(EMPTY_RESULTS))
    return reason


def profiles(bodies: DataFrame) -> DataFrame:
    """One profile per group with a usable body: the first profile of the response."""
    parsed = _parsed(bodies)
    body = F.col(_BODY)
    fields = [J.field(body, f"$.results[0].{path}", t).alias(name)
              for name, path, t in PROFILE_FIELDS]
    return (parsed.where(_body_problem(profile=True).isNull())
            .select("group_id", *fields)
            .distinct())


def event_pages(bodies: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per group, its first page of at most ``page_size`` events in body order. The list
    is empty for empty results and null when the body is not an object with a results
    array."""
    parsed = _parsed(bodies)
    events = J.field(F.col(_BODY), "$.results", PAGE_EVENT_TYPE)
    usable = _body_problem(profile=False).isNull()
    page = F.when(usable, F.slice(events, 1, page_size))
    return parsed.select("group_id", page.alias("events")).distinct()


def listed_event_ids(bodies: DataFrame) -> DataFrame:
    """``(group_id, event_id)`` for every element of every usable event body, beyond the
    first page too, with ids read as text."""
    parsed = _parsed(bodies).where(_body_problem(profile=False).isNull())
    ids = J.field(F.col(_BODY), "$.results", "array<struct<id:string>>")
    return parsed.select("group_id", F.explode(ids).alias("e")).select(
        "group_id", F.col("e.id").alias("event_id"))


def _integer(value: Column) -> Column:
    """A variant's value if it is an integer, else null."""
    return F.when(J.json_kind(value, "$") == F.lit(J.INTEGER), J.field(value, "$", "bigint"))


def event_limits(bodies: DataFrame) -> DataFrame:
    """``(event_id, rsvp_limit)``: the least integer above 0 that usable event bodies give as the limit of
    an event, beyond the first page too. Events without one are left out."""
    parsed = _parsed(bodies).where(_body_problem(profile=False).isNull())
    listed = J.field(F.col(_BODY), "$.results", "array<struct<id:string,rsvp_limit:variant>>")
    limits = parsed.select(F.explode(listed).alias("e")).select(
        F.col("e.id").alias("event_id"), _integer(F.col("e.rsvp_limit")).alias("rsvp_limit"))
    return limits.where("rsvp_limit > 0").groupBy("event_id").agg(F.min("rsvp_limit").alias("rsvp_limit"))


def event_spans(bodies: DataFrame) -> DataFrame:
    """``(group_id, event_id, start_ms, end_ms)`` of the events in usable event bodies, beyond the
    first page too. Of elements with one id the first counts; an event whose time or duration is
    not an integer, or that lasts no time, has no span."""
    parsed = _parsed(bodies).where(_body_problem(profile=False).isNull())
    listed = J.field(F.col(_BODY), "$.results", "array<struct<id:string,time:variant,duration:variant>>")

    events = parsed.select("group_id", F.posexplode(listed).alias("place", "e")).select(
        "group_id", "place", F.col("e.id").alias("event_id"),
        F.struct(_integer(F.col("e.time")).alias("time"), _integer(F.col("e.duration")).alias("duration")).alias("span"))
    first = events.groupBy("group_id", "event_id").agg(F.min_by("span", "place").alias("span"))
    return first.where("span.time IS NOT NULL AND span.duration > 0").select(
        "group_id", "event_id", F.col("span.time").alias("start_ms"),
        (F.col("span.time") + F.col("span.duration")).alias("end_ms"))


def usable_event_groups(bodies: DataFrame) -> DataFrame:
    return (_parsed(bodies).where(_body_problem(profile=False).isNull())
            .select("group_id").distinct())


def lookup_rejects(profile_bodies: DataFrame, event_bodies: DataFrame) -> DataFrame:
    """``(source, group_id, reason, body)`` for every landed body that gives no usable
    profile or event list; repeated copies count once."""
    def rejected(bodies: DataFrame, source: str, profile: bool) -> DataFrame:
        return (_parsed(bodies)
                .select(F.lit(source).alias("source"), "group_id",
                        _body_problem(profile).alias("reason"), "body")
                .where(F.col("reason").isNotNull()))
    both = rejected(profile_bodies, PROFILE_SOURCE, True).unionByName(
        rejected(event_bodies, EVENTS_SOURCE, False))
    return both.distinct()


def with_events(profile_rows: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Profiles with their group's first page of events nested; null when the group has
    no event body or an unusable one."""
    return profile_rows.join(page_rows, "group_id", "left").select(*PROFILE_COLUMNS, "events")


def page_stats(page_rows: DataFrame) -> DataFrame:
    """Per group with a usable event page: events listed, upcoming events, yes replies
    (absent counts as 0) and the earliest upcoming event time."""
    events = F.col("events")
    upcoming = F.filter(events, lambda e: e["status"] == F.lit("upcoming"))
    upcoming_times = F.transform(F.filter(upcoming, lambda e: e["time"].isNotNull()),
                                 lambda e: e["time"])
    yes = F.aggregate(events, F.lit(0).cast("bigint"),
                      lambda acc, e: acc + F.coalesce(e["yes_rsvp_count"], F.lit(0).cast("bigint")))
    return page_rows.where(events.isNotNull()).select(
        "group_id",
        F.size(events).alias("events_listed"),
        F.size(upcoming).cast("bigint").alias("upcoming"),
        yes.alias("yes_rsvps"),
        F.array_min(upcoming_times).alias("next_time"))
