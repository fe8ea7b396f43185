"""Batch and streaming readers for the landed tables, always with declared schemas.

A data folder holds one Parquet location per table, ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall import schemas
from rollcall.session import table_path

FEED_TABLE = "rsvp_feed"
ARCHIVE_TABLE = "rsvp_index"
HISTORY_TABLE = "rsvp_history"
PROFILE_BODIES_TABLE = "group_profile_responses"
EVENT_BODIES_TABLE = "group_event_responses"


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw landed messages ``(seq, arrival_ts, value)``."""
    return spark.read.schema(schemas.FEED).parquet(table_path(data_dir, FEED_TABLE))


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RSVP archive: one typed, nested record per rsvp_id."""
    return spark.read.schema(schemas.RSVP).parquet(table_path(data_dir, ARCHIVE_TABLE))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived RSVPs to past events, whose replies are complete; same records as the archive."""
    return spark.read.schema(schemas.RSVP).parquet(table_path(data_dir, HISTORY_TABLE))


def read_profile_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.LOOKUP).parquet(table_path(data_dir, PROFILE_BODIES_TABLE))


def read_event_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.LOOKUP).parquet(table_path(data_dir, EVENT_BODIES_TABLE))


def feed_stream_path(data_dir: str) -> str:
    """A path a file stream can watch for the landed feed.

    The feed may land as a folder of files or as a single file; a glob that matches the
    location covers both, since a file stream source needs a folder or a pattern.
    """
    path = table_path(data_dir, FEED_TABLE)
    return path[:-1] + "[" + path[-1] + "]"


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """The landed feed as a stream of ``(seq, arrival_ts, value)``.

    Files are taken in landing order; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(schemas.FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
