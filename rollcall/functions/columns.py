"""Column expressions shared by the batch and streaming jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen, and
none depends on the session time zone: instants are computed in UTC explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.schemas import TOPICS

DAY_MS = 86_400_000
HOUR_MS = 3_600_000

# Text the batch job gives a missing event time, and the instant that text reads back to
# in UTC: a null time once went through the text form in a UTC+1 zone.
NULL_EVENT_TIME_TEXT = "1970-01-01 01:00:00"
SECOND_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _epoch_ntz() -> Column:
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'")


def utc_day_start(run_ms: int) -> int:
    """Epoch ms of the UTC midnight that starts the day of ``run_ms``."""
    return run_ms - run_ms % DAY_MS


def epoch_ms(ts: Column) -> Column:
    """A timestamp as epoch milliseconds, finer precision truncated."""
    return F.unix_millis(ts)


def floor_to(ms: Column, step: int) -> Column:
    """Epoch ms rounded down to a multiple of ``step`` (also for negative values)."""
    return ms - F.pmod(ms, F.lit(step))


def blank_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def strict_location(lat: Column, lon: Column) -> Column:
    """``lat,lon``; null when either part is null (the batch snapshot form)."""
    return F.concat(lat, F.lit(","), lon)


def lenient_location(lat: Column, lon: Column) -> Column:
    """``lat,lon`` with a missing part left empty (the streaming form); never null."""
    return F.concat(blank_if_null(lat), F.lit(","), blank_if_null(lon))


def doc_key(a: Column, b: Column) -> Column:
    """Document key ``a-b`` from the decimal text of both parts."""
    return F.concat(a.cast("string"), F.lit("-"), b.cast("string"))


def topics_or_empty(topics: Column) -> Column:
    """A topic list with null read as the empty list; order, repeats and nulls kept."""
    return F.coalesce(topics, F.array().cast(TOPICS))


def utc_second_text(ms: Column) -> Column:
    """Epoch ms as UTC text ``yyyy-MM-dd HH:mm:ss``, milliseconds dropped; null stays null."""
    seconds = F.floor(ms / F.lit(1000))
    return F.date_format(F.timestamp_add("SECOND", seconds, _epoch_ntz()), SECOND_TEXT_FORMAT)


def utc_text_to_ms(text: Column) -> Column:
    """UTC text ``yyyy-MM-dd HH:mm:ss`` back to epoch ms."""
    ntz = F.to_timestamp_ntz(text, F.lit(SECOND_TEXT_FORMAT))
    return F.timestamp_diff("MILLISECOND", _epoch_ntz(), ntz)


def event_time_text(ms: Column) -> Column:
    """The batch job's event-time text, with its fixed text for a missing time."""
    return F.coalesce(utc_second_text(ms), F.lit(NULL_EVENT_TIME_TEXT))


def utc_date(ms: Column) -> Column:
    """The UTC calendar date of an epoch-ms instant."""
    return F.to_date(F.timestamp_add("MILLISECOND", ms, _epoch_ntz()))
