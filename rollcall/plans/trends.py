"""Batch jobs for attendance and trending topics over the whole landed feed, and the
backfill job that replays the feed through the streaming logic in one batch.

Every decoded message counts here, repeats and superseded versions included, exactly as
the live job counts each micro-batch. Windows run on arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall import schemas
from rollcall.operators import archive as A
from rollcall.operators import attendance as AT
from rollcall.operators import decode as D
from rollcall.operators import rollups as R
from rollcall.operators import trending as TR
from rollcall.plans.ingest import parse_once
from rollcall.session import fresh_dir
from rollcall.sinks import keyed
from rollcall.sources.tables import read_feed


def _decoded(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return D.decode_feed(read_feed(spark, data_dir), columns)


def attendance_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests and attendees per country, location, response and instant, with the whole
    feed as one micro-batch."""
    return AT.attendance(_decoded(spark, data_dir, AT.INPUT_COLUMNS))


def _written(rows: DataFrame, schema: StructType, name: str, out_dir: str | None) -> DataFrame:
    """The stored table ``name`` after writing ``rows`` to it."""
    path = f"{out_dir or fresh_dir(rows.sparkSession, name)}/{name}"
    keyed.write_table(rows, path)
    return keyed.read_table(rows.sparkSession, path, schema)


def attendance_stored(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write attendance with one row per country and instant."""
    rows = AT.keep_one_per_key(attendance_by_country(spark, data_dir))
    return _written(rows, schemas.ATTENDANCE, "attendance_by_country", out_dir)


def topic_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.mentions(_decoded(spark, data_dir, TR.MENTION_INPUTS))


def country_topic_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.mentions(_decoded(spark, data_dir, TR.PLACE_INPUTS), with_place=True)


def trending_global_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.trending_windows(topic_mentions(spark, data_dir))


def trending_country_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.trending_country_windows(country_topic_mentions(spark, data_dir))


def trending_global_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the trend counter of each topic."""
    rows = TR.global_totals(trending_global_windows(spark, data_dir))
    return _written(rows, schemas.TRENDING_GLOBAL, "trending_global", out_dir)


def trending_country_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the trend counter of each topic in each country."""
    rows = TR.country_totals(trending_country_windows(spark, data_dir))
    return _written(rows, schemas.TRENDING_BY_COUNTRY, "trending_by_country", out_dir)


def top_topics_per_window(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return TR.top_topics_per_window(topic_mentions(spark, data_dir), k)


def country_top_topics(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return TR.country_top_topics(TR.country_totals(trending_country_windows(spark, data_dir)), k)


def rsvp_backfill_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the whole landed feed as one batch: write the archive, the rejects, stored
    attendance and both trend counter tables; return the global counters.

    Each message is parsed once; the parsed rows are written to ``parsed``, and the five outputs
    read what they need of them. Mentions are counted once per place; the global trends add these
    counts up. The raw text is kept only on rejected rows. Every table is written with overwrite, so
    running the job twice leaves the same tables."""
    out = out_dir or fresh_dir(spark, "rsvp-backfill")
    parsed = parse_once(spark, data_dir, out)
    decoded = D.decoded(parsed)
    keyed.write_table(A.nest(A.latest_versions(decoded)), f"{out}/rsvps")
    keyed.write_table(AT.keep_one_per_key(AT.attendance(decoded)), f"{out}/attendance_by_country")
    counts = TR.place_counts(parsed)
    keyed.write_table(counts, f"{out}/topic_counts")
    counts = keyed.read_table(spark, f"{out}/topic_counts", counts.schema)
    keyed.write_table(TR.global_totals(TR.windows_from_counts(counts, False)), f"{out}/trending_global")
    keyed.write_table(TR.country_totals(TR.windows_from_counts(counts, True)), f"{out}/trending_by_country")
    return keyed.read_table(spark, f"{out}/trending_global", schemas.TRENDING_GLOBAL)


def read_backfilled_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    """The archive written by ``rsvp_backfill_job``, one flat row per rsvp_id."""
    return R.flatten(keyed.read_table(spark, f"{out_dir}/rsvps", schemas.RSVP))
