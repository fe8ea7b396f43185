"""Attendance per group country, group location, response and modification instant.

Every decoded message counts, repeats and superseded versions included: the live job
sums each micro-batch as it arrives. ``attendees`` here is ``guests + 1`` for every
response, ``no`` included, unlike the daily snapshot which counts only ``yes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.columns import blank_if_null, doc_key, lenient_location
from rollcall.operators.archive import latest_by

ATTENDANCE_COLUMNS = ["key", "country", "location", "response", "guests", "attendees", "date"]
# Decoded columns attendance reads.
INPUT_COLUMNS = ["response", "guests", "mtime", "group_country", "group_lat", "group_lon"]


def attendance(decoded: DataFrame) -> DataFrame:
    """Sums per ``(country, location, response, mtime)`` of one batch of decoded rows."""
    keyed = decoded.select(
        blank_if_null(F.col("group_country")).alias("country"),
        lenient_location(F.col("group_lat"), F.col("group_lon")).alias("location"),
        "response", "mtime", "guests")
    sums = keyed.groupBy("country", "location", "response", "mtime").agg(
        F.sum("guests").alias("guests"),
        F.sum(F.col("guests") + F.lit(1)).alias("attendees"))
    return sums.select(
        doc_key(F.col("country"), F.col("mtime")).alias("key"),
        "country", "location", "response", "guests", "attendees",
        F.col("mtime").alias("date"))


def keep_one_per_key(rows: DataFrame, batch_col: str | None = None) -> DataFrame:
    """Attendance as stored, one document per ``country-mtime`` key.

    Location and response are not part of the key, so rows sharing it overwrite each
    other: the row of the latest batch wins, then the greatest ``(location, response)``.
    With ``batch_col`` the batch column is kept."""
    order = ([batch_col] if batch_col else []) + ["location", "response"]
    return latest_by(rows, ["key"], order)
