"""Declared schemas for the RSVP feed, the archive, lookup bodies and the output tables.

Every table is read with an explicit ``StructType`` so a job never depends on schema
inference, and every JSON text is decoded against one of the message schemas below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A topic a group lists: name and URL key, both optional.
TOPIC = T.StructType([
    T.StructField("topic_name", T.StringType()),
    T.StructField("urlkey", T.StringType()),
])
TOPICS = T.ArrayType(TOPIC)

EVENT = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_url", T.StringType()),
    T.StructField("time", T.LongType()),
])

GROUP = T.StructType([
    T.StructField("group_id", T.LongType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("group_city", T.StringType()),
    T.StructField("group_country", T.StringType()),
    T.StructField("group_state", T.StringType()),
    T.StructField("group_urlname", T.StringType()),
    T.StructField("group_lat", T.StringType()),
    T.StructField("group_lon", T.StringType()),
    T.StructField("group_topics", TOPICS),
])

MEMBER = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("other_services", T.StringType()),
    T.StructField("photo", T.StringType()),
])

VENUE = T.StructType([
    T.StructField("venue_id", T.LongType()),
    T.StructField("venue_name", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
])

# The archived RSVP: one typed, nested record per rsvp_id.
RSVP = T.StructType([
    T.StructField("rsvp_id", T.LongType()),
    T.StructField("response", T.StringType()),
    T.StructField("guests", T.LongType()),
    T.StructField("mtime", T.LongType()),
    T.StructField("visibility", T.StringType()),
    T.StructField("event", EVENT),
    T.StructField("group", GROUP),
    T.StructField("member", MEMBER),
    T.StructField("venue", VENUE),
])

# Raw messages as they land: a landing sequence number, the landing instant and the text.
FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Landed lookup response bodies, one per looked-up group.
LOOKUP = T.StructType([
    T.StructField("group_id", T.LongType()),
    T.StructField("fetched_ts", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Flat RSVP columns shared by the decoded feed, the archive and today's rows.
RSVP_FLAT = T.StructType([
    T.StructField("rsvp_id", T.LongType()),
    T.StructField("response", T.StringType()),
    T.StructField("guests", T.LongType()),
    T.StructField("mtime", T.LongType()),
    T.StructField("visibility", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_url", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("group_city", T.StringType()),
    T.StructField("group_country", T.StringType()),
    T.StructField("group_state", T.StringType()),
    T.StructField("group_urlname", T.StringType()),
    T.StructField("group_lat", T.StringType()),
    T.StructField("group_lon", T.StringType()),
    T.StructField("group_topics", TOPICS),
    T.StructField("member_id", T.LongType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("other_services", T.StringType()),
    T.StructField("photo", T.StringType()),
    T.StructField("venue_id", T.LongType()),
    T.StructField("venue_name", T.StringType()),
    T.StructField("venue_lat", T.StringType()),
    T.StructField("venue_lon", T.StringType()),
])
RSVP_FLAT_COLUMNS = [f.name for f in RSVP_FLAT.fields]

# A decoded feed row: landing position plus the flat RSVP.
DECODED = T.StructType(list(FEED.fields[:2]) + list(RSVP_FLAT.fields))
DECODED_COLUMNS = [f.name for f in DECODED.fields]

# Group lookup body: the fields a profile is cut to.
PROFILE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("created", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("category", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("topics", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("urlkey", T.StringType()),
    ]))),
    T.StructField("members", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("time", T.LongType()),
])

# Event lookup body: the fields an event is cut to.
PAGE_EVENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("created", T.LongType()),
    T.StructField("duration", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("rsvp_limit", T.LongType()),
    T.StructField("yes_rsvp_count", T.LongType()),
    T.StructField("maybe_rsvp_count", T.LongType()),
    T.StructField("waitlist_count", T.LongType()),
    T.StructField("time", T.LongType()),
])
PAGE_EVENTS = T.ArrayType(PAGE_EVENT)

# ---- the six output tables -------------------------------------------------------------

ATTENDANCE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("response", T.StringType()),
    T.StructField("guests", T.LongType()),
    T.StructField("attendees", T.LongType()),
    T.StructField("date", T.LongType()),
])

TRENDING_GLOBAL = T.StructType([
    T.StructField("topic_name", T.StringType()),
    T.StructField("counter", T.LongType()),
    T.StructField("date", T.LongType()),
])

TRENDING_BY_COUNTRY = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("topic_name", T.StringType()),
    T.StructField("counter", T.LongType()),
    T.StructField("date", T.LongType()),
])

_MEASURES = ["responses", "responses_yes", "responses_no", "guests", "attendees"]

GROUP_SNAPSHOT = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("group_city", T.StringType()),
        T.StructField("group_country", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("group_topics", TOPICS),
        T.StructField("members", T.LongType()),
        T.StructField("events", T.LongType()),
    ]
    + [T.StructField(m, T.LongType()) for m in _MEASURES]
    + [T.StructField("date", T.LongType())]
)

EVENT_SNAPSHOT = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("group_city", T.StringType()),
        T.StructField("group_country", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("group_topics", TOPICS),
    ]
    + [T.StructField(m, T.LongType()) for m in _MEASURES]
    + [T.StructField("date", T.LongType())]
)

# Output table name -> schema, in the order the tables are created.
OUTPUT_TABLES = {
    "rsvps": RSVP,
    "attendance_by_country": ATTENDANCE,
    "trending_global": TRENDING_GLOBAL,
    "trending_by_country": TRENDING_BY_COUNTRY,
    "group_snapshots": GROUP_SNAPSHOT,
    "event_snapshots": EVENT_SNAPSHOT,
}
