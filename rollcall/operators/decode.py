"""Decoding raw RSVP messages into typed rows, with a quarantine for the rest.

One parse per message yields both outputs: ``parse_feed`` adds a ``reason`` column that is
null for a decodable message; ``decoded`` and ``rejects`` split on it. Every feed row lands
in exactly one of the two. The work is a narrow, per-row projection: it scales with the
number of input splits and never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions import json_fields as J
from rollcall.functions.columns import topics_or_empty
from rollcall.schemas import DECODED_COLUMNS

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_TYPE = "bad_type"

# Required message fields: output column, JSON path, JSON type it must hold.
REQUIRED_FIELDS = (
    ("rsvp_id", "$.rsvp_id", J.INTEGER),
    ("response", "$.response", J.TEXT),
    ("guests", "$.guests", J.INTEGER),
    ("mtime", "$.mtime", J.INTEGER),
    ("visibility", "$.visibility", J.TEXT),
    ("event_id", "$.event.event_id", J.TEXT),
    ("group_id", "$.group.group_id", J.INTEGER),
    ("group_name", "$.group.group_name", J.TEXT),
    ("member_id", "$.member.member_id", J.INTEGER),
)

# Optional message fields: output column, JSON path, Spark type.
OPTIONAL_FIELDS = (
    ("event_name", "$.event.event_name", "string"),
    ("event_url", "$.event.event_url", "string"),
    ("event_time", "$.event.time", "bigint"),
    ("group_city", "$.group.group_city", "string"),
    ("group_country", "$.group.group_country", "string"),
    ("group_state", "$.group.group_state", "string"),
    ("group_urlname", "$.group.group_urlname", "string"),
    ("group_lat", "$.group.group_lat", "string"),
    ("group_lon", "$.group.group_lon", "string"),
    ("member_name", "$.member.member_name", "string"),
    ("photo", "$.member.photo", "string"),
    ("venue_id", "$.venue.venue_id", "bigint"),
    ("venue_name", "$.venue.venue_name", "string"),
    ("venue_lat", "$.venue.lat", "string"),
    ("venue_lon", "$.venue.lon", "string"),
)

TOPICS_PATH = "$.group.group_topics"
TOPICS_TYPE = "array<struct<topic_name:string,urlkey:string>>"
OTHER_SERVICES_PATH = "$.member.other_services"

_MSG = "__msg"


def _kind_column(name: str) -> str:
    return f"__kind_{name}"


def reject_reason(msg: Column, kinds: list[Column]) -> Column:
    """Why a message cannot be decoded, or null when it can. ``msg`` is null unless the text is one
    JSON object; ``kinds`` are the JSON types found at the required fields, in ``REQUIRED_FIELDS`` order."""
    missing = F.lit(False)
    wrong = F.lit(False)
    for kind, (_, _, expected) in zip(kinds, REQUIRED_FIELDS):
        missing = missing | J.is_absent_or_null(kind)
        wrong = wrong | (kind != F.lit(expected))
    return (
        F.when(msg.isNull(), F.lit(MALFORMED))
        .when(missing, F.lit(MISSING_FIELD))
        .when(wrong, F.lit(BAD_TYPE))
    )


def parse_feed(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Feed rows ``(seq, arrival_ts, value)`` with the decoded columns and ``reason``.

    ``columns`` names the decoded columns to extract (default: all). The reject reason
    always checks every required field; leaving out fields a job does not read saves
    their extraction, which the optimizer cannot prune through the generator below.
    Text fields are kept byte for byte; an object given for ``other_services`` becomes its
    compact JSON text as written; a null or absent topic list becomes the empty list.
    """
    text = F.col("value")
    wanted = DECODED_COLUMNS[2:] if columns is None else [
        c for c in DECODED_COLUMNS[2:] if c in set(columns)]
    optional = {name: (path, t) for name, path, t in (
        *OPTIONAL_FIELDS, ("group_topics", TOPICS_PATH, TOPICS_TYPE),
        ("other_services", OTHER_SERVICES_PATH, "variant")) if name in wanted}
    types = {path: "variant" for _, path, _ in REQUIRED_FIELDS} | dict(optional.values())
    parsed = feed.select("seq", "arrival_ts", "value", J.parse_fields(text, types).alias(_MSG))

    def found(path: str) -> Column:
        return F.col(path.replace("$", _MSG, 1))

    # The JSON types of the required fields are probed once, in their own projection:
    # the reject reason reads each of them twice.
    probed = parsed.select("*", *[F.schema_of_variant(found(path)).alias(_kind_column(name))
                                  for name, path, _ in REQUIRED_FIELDS])
    kinds = [F.col(_kind_column(name)) for name, _, _ in REQUIRED_FIELDS]
    fields = {name: J.field(found(path), "$", "bigint" if kind == J.INTEGER else "string")
              for name, path, kind in REQUIRED_FIELDS}
    fields |= {name: found(path) for name, (path, _) in optional.items()}
    if "group_topics" in fields:
        fields["group_topics"] = topics_or_empty(fields["group_topics"])
    if "other_services" in fields:
        fields["other_services"] = J.text_field(text, fields["other_services"], OTHER_SERVICES_PATH)
    fields["reason"] = reject_reason(F.col(_MSG), kinds)
    row = F.struct(*[fields[c].alias(c) for c in wanted + ["reason"]])
    # The one-row generator is a boundary the optimizer does not push filters through.
    # Without it, a filter on ``reason`` is rewritten onto the raw text and the message
    # is parsed again for every field the filter checks.
    return probed.select("seq", "arrival_ts", "value", F.inline(F.array(row)))


def _decoded_columns(parsed: DataFrame) -> list[str]:
    return [c for c in DECODED_COLUMNS if c in parsed.columns]


def decoded(parsed: DataFrame) -> DataFrame:
    """The decodable rows of ``parse_feed`` output, with the decoded columns only."""
    return parsed.where(F.col("reason").isNull()).select(*_decoded_columns(parsed))


def decoded_with_text(parsed: DataFrame) -> DataFrame:
    """Decodable rows with their original ``value`` text kept beside the columns."""
    return parsed.where(F.col("reason").isNull()).select(*_decoded_columns(parsed), "value")


def rejects(parsed: DataFrame) -> DataFrame:
    """The undecodable rows of ``parse_feed`` output, text unchanged, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "seq", "arrival_ts", "value", "reason")


def decode_feed(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return decoded(parse_feed(feed, columns))


def feed_rejects(feed: DataFrame) -> DataFrame:
    return rejects(parse_feed(feed, columns=()))


# ---- reading only the id, for relaying -------------------------------------------------

_ID_TEXT = r"^-?[0-9]+\z"


def rsvp_id_of(text: Column) -> Column:
    """The top-level ``rsvp_id`` of a text that is one JSON object; no other field is decoded.

    An integer, or text holding only an optional minus sign and digits, that fits a
    bigint; anything else gives null.
    """
    def checked(raw: Column) -> Column:
        return F.when(raw.rlike(_ID_TEXT) & J.is_one_object(text), raw.try_cast("bigint"))

    # read once, though the check and the result both need it
    return F.get(F.transform(F.array(F.get_json_object(text, "$.rsvp_id")), checked), F.lit(0))


def with_rsvp_id(feed: DataFrame) -> DataFrame:
    """The feed rows ``(seq, arrival_ts, value)`` that carry an RSVP id, with it as ``rsvp_id``."""
    # A generator as in ``parse_feed``: the filter would read each text again for itself.
    found = F.inline(F.array(F.struct(rsvp_id_of(F.col("value")).alias("rsvp_id"))))
    return feed.select("seq", "arrival_ts", "value", found).where(F.col("rsvp_id").isNotNull())


def shard_of(rsvp_id: Column, shards: int) -> Column:
    """Shard in ``0 .. shards-1`` for an id; negative ids included, so no id is lost."""
    return F.pmod(rsvp_id, F.lit(shards)).cast("int")


def shard_feed(feed: DataFrame, shards: int = 2) -> DataFrame:
    """``(seq, rsvp_id, shard)`` for every feed row that carries an id."""
    return with_rsvp_id(feed).select("seq", "rsvp_id", shard_of(F.col("rsvp_id"), shards).alias("shard"))
