"""The RSVP archive: the last written version of every RSVP, and views of its history.

Last write wins by arrival order ``(arrival_ts, seq)``, not by ``mtime``: a late, older
version that lands after a newer one replaces it, as an upsert by id does.

Resolution is an aggregate, not a window: ``max(struct(arrival_ts, seq, row...))`` per
``rsvp_id`` is combined map-side before the shuffle, so an id repeated across a third of
the feed still reaches the reducer as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.columns import epoch_ms
from rollcall.schemas import RSVP_FLAT, RSVP_FLAT_COLUMNS

ARRIVAL_ORDER = ("arrival_ts", "seq")


def arrival_order() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def latest_by(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (compared in that order, nulls
    lowest), with every column of ``rows`` kept."""
    payload = [c for c in rows.columns if c not in keys and c not in order]
    last = F.max(F.struct(*order, *payload)).alias("last")
    return (rows.groupBy(*keys).agg(last)
            .select(*keys, *[F.col(f"last.{c}").alias(c) for c in order + payload])
            .select(*rows.columns))


def latest_decoded(decoded: DataFrame) -> DataFrame:
    """Per rsvp_id the decoded row landed last, landing columns kept."""
    return latest_by(decoded, ["rsvp_id"], list(ARRIVAL_ORDER))


def latest_versions(decoded: DataFrame) -> DataFrame:
    """One row per rsvp_id: the row with the greatest ``(arrival_ts, seq)``, with the
    flat RSVP columns present in ``decoded`` (landing columns dropped)."""
    return latest_decoded(decoded).select(*[c for c in RSVP_FLAT_COLUMNS if c in decoded.columns])


def nest(flat: DataFrame) -> DataFrame:
    """Flat RSVP rows back into the archive's nested record shape; flat columns that
    are absent become null fields."""
    missing = [f for f in RSVP_FLAT.fields if f.name not in flat.columns]
    flat = flat.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
    has_venue = F.coalesce(F.col("venue_id").cast("string"), F.col("venue_name"),
                           F.col("venue_lat"), F.col("venue_lon")).isNotNull()
    venue = F.when(has_venue, F.struct(
        F.col("venue_id"), F.col("venue_name"),
        F.col("venue_lat").alias("lat"), F.col("venue_lon").alias("lon")))
    return flat.select(
        "rsvp_id", "response", "guests", "mtime", "visibility",
        F.struct("event_id", "event_name", "event_url",
                 F.col("event_time").alias("time")).alias("event"),
        F.struct("group_id", "group_name", "group_city", "group_country", "group_state",
                 "group_urlname", "group_lat", "group_lon", "group_topics").alias("group"),
        F.struct("member_id", "member_name", "other_services", "photo").alias("member"),
        venue.alias("venue"),
    )


def versions(parsed: DataFrame) -> DataFrame:
    """Per rsvp_id: how many decoded rows, how many distinct texts, the first and last
    response by arrival, the mtime range, and whether the last arrival is not the newest
    modification. ``parsed`` holds decoded rows with their ``value`` text."""
    order = arrival_order()
    # Texts are told apart by their SHA-256 digest: the shuffle carries 32 bytes per row
    # instead of the message, and a collision among one RSVP's few texts is not a
    # practical possibility.
    return parsed.withColumn("digest", F.sha2(F.col("value"), 256)).groupBy("rsvp_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("digest").alias("distinct_texts"),
        F.min_by("response", order).alias("first_response"),
        F.max_by("response", order).alias("last_response"),
        F.min("mtime").alias("min_mtime"),
        F.max("mtime").alias("max_mtime"),
        F.max_by("mtime", order).alias("last_mtime"),
    ).select(
        "rsvp_id", "versions", "distinct_texts", "first_response", "last_response",
        "min_mtime", "max_mtime", (F.col("last_mtime") < F.col("max_mtime")).alias("reordered"))


def duplicates(feed: DataFrame) -> DataFrame:
    """Texts landed more than once, compared byte for byte, with the first and last
    landing. Copies of one text are combined map-side before the shuffle."""
    order = arrival_order()
    return (feed.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("seq", order).alias("first_seq"),
        F.max_by("seq", order).alias("last_seq"))
        .where(F.col("copies") > 1))


def late_arrivals(decoded: DataFrame, max_lag_ms: int = 300_000) -> DataFrame:
    """Decoded rows that landed more than ``max_lag_ms`` after their modification."""
    arrival_ms = epoch_ms(F.col("arrival_ts"))
    return (decoded.select("seq", "rsvp_id", "mtime", arrival_ms.alias("arrival_ms"))
            .withColumn("lag_ms", F.col("arrival_ms") - F.col("mtime"))
            .where(F.col("lag_ms") > F.lit(max_lag_ms)))


def landing_batch(arrival_ts: Column, batch_seconds: int = 5) -> Column:
    """Micro-batch number of an arrival: ``floor(epoch seconds / batch_seconds)``."""
    micros = F.unix_micros(arrival_ts)
    return F.floor(micros / F.lit(batch_seconds * 1_000_000)).cast("bigint")
