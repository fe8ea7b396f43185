"""Streaming jobs run to completion over the landed feed: each starts its streaming
queries on the folder where the feed lands, processes everything available, and
returns the final table its sinks hold.

Each run uses a new folder below the session's shared folder for its checkpoints and
outputs. A live deployment starts the same queries with ``LIVE_TRIGGER`` and leaves
them running; a restart from the same folder resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import archive as A
from rollcall.plans import daily
from rollcall.session import fresh_dir
from rollcall.sinks import keyed
from rollcall.sources.tables import feed_stream_path, read_feed
from rollcall.streaming import jobs as S
from rollcall.streaming import relay as RL

# How long windows on modification time wait before they are shown. Most RSVPs land within
# seconds; those that land later are added to their windows when they come.
MTIME_DELAY = "10 minutes"


def _source(data_dir: str, max_files_per_trigger: int | None = None) -> S.StreamSource:
    return S.StreamSource(feed_stream_path(data_dir), max_files_per_trigger)


def _catch_up(queries) -> None:
    S.await_all(queries if isinstance(queries, list) else [queries])


def feed_decode_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the feed continuously; returns the decoded table (rejects land beside it)."""
    root = out_dir or fresh_dir(spark, "feed-decode-stream")
    _catch_up(S.start_core_stream(spark, _source(data_dir), root,
                                  (S.DECODED_DIR, S.REJECTS_DIR), S.CATCH_UP_TRIGGER))
    return S.read_decoded(spark, root)


def archive_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the archive current from the feed; returns the archive, one row per RSVP."""
    root = out_dir or fresh_dir(spark, "archive-stream")
    _catch_up(S.start_core_stream(spark, _source(data_dir), root,
                                  (S.ARCHIVE_DIR, S.REJECTS_DIR), S.CATCH_UP_TRIGGER))
    return S.read_archive(spark, root)


def attendance_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attendance sums per micro-batch, stored by country and instant; later batches
    overwrite earlier ones."""
    root = out_dir or fresh_dir(spark, "attendance-stream")
    _catch_up(S.start_core_stream(spark, _source(data_dir), root, (S.ATTENDANCE_DIR,),
                                  S.CATCH_UP_TRIGGER))
    return S.read_attendance(spark, root)


def _counted(spark: SparkSession, data_dir: str, root: str) -> str:
    """Count the feed's topic mentions below ``root``, which is returned."""
    _catch_up(S.start_core_stream(spark, _source(data_dir), root, (S.TOPIC_COUNTS_DIR,), S.CATCH_UP_TRIGGER))
    return root


def trending_global_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trending topic windows, each shown once it closes on arrival time."""
    return S.read_windows(spark, _counted(spark, data_dir, out_dir or fresh_dir(spark, "trending-global-stream")), False)


def trending_country_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same for each country and location."""
    return S.read_windows(spark, _counted(spark, data_dir, out_dir or fresh_dir(spark, "trending-country-stream")), True)


def trending_counters_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Global trend counters, every closed window added once."""
    return S.read_global_counters(spark, _counted(spark, data_dir, out_dir or fresh_dir(spark, "trending-counters-stream")))


def country_counters_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trend counters of each country, every closed window added once."""
    return S.read_country_counters(spark, _counted(spark, data_dir, out_dir or fresh_dir(spark, "country-counters-stream")))


def trending_mtime_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          delay: str = MTIME_DELAY) -> DataFrame:
    """Trending windows on modification time that ended ``delay`` or longer before the newest
    mention. Every mention counts, however late: the windows are the same whatever the
    landing pace and order."""
    root = out_dir or fresh_dir(spark, "trending-mtime-stream")
    _catch_up(S.start_core_stream(spark, _source(data_dir), root, (S.MTIME_COUNTS_DIR,), S.CATCH_UP_TRIGGER))
    return S.read_mtime_windows(spark, root, delay)


def rsvp_streaming_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The streaming job: archive, rejects, attendance and both trend counter tables,
    caught up with the landed feed; returns the final archive."""
    root = out_dir or fresh_dir(spark, "rsvp-streaming-job")
    _catch_up(S.start_streaming_job(spark, _source(data_dir), root, S.CATCH_UP_TRIGGER))
    return S.read_archive(spark, root)


def streamed_daily_job(spark: SparkSession, data_dir: str, run_ms: int = daily.DEFAULT_RUN_MS,
                       out_dir: str | None = None) -> DataFrame:
    """From the raw feed to the day's snapshots: the live archive, caught up with the feed, is
    written as the nested archive table, which the daily job reads. Returns the run's stored event
    snapshot; those of other runs under ``out_dir`` stay."""
    root = out_dir or fresh_dir(spark, "streamed-daily-job")
    live = archive_stream(spark, data_dir, f"{root}/live")
    keyed.write_table(A.nest(live), f"{root}/rsvps")
    daily.write_snapshots(spark.read.parquet(f"{root}/rsvps"), run_ms, root)
    return daily.read_event_snapshots(spark, root).where(f"date = {int(run_ms)}")


def _topic(spark: SparkSession, out_dir: str | None, brokers: str | None, name: str) -> RL.Topic:
    return RL.Topic(brokers, None if brokers else f"{out_dir or fresh_dir(spark, 'topic')}/records", name)


def broker_records(spark: SparkSession, data_dir: str, out_dir: str | None = None, brokers: str | None = None,
                   topic: str = RL.RSVP_TOPIC, shards: int = RL.SHARDS) -> DataFrame:
    """Publish the landed feed to the topic in one batch; returns the records in it."""
    published = _topic(spark, out_dir, brokers, topic)
    published.publish(RL.topic_records(read_feed(spark, data_dir), topic, shards))
    return published.records(spark)


def _relay(spark: SparkSession, data_dir: str, topic: RL.Topic, root: str, shards: int = RL.SHARDS) -> None:
    records = RL.topic_records(_source(data_dir).read(spark), topic.name, shards)
    _catch_up(topic.start_relay(records, f"{root}/_relayed", S.CATCH_UP_TRIGGER))


def rsvp_relay(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               brokers: str | None = None, topic: str = RL.RSVP_TOPIC,
               shards: int = RL.SHARDS) -> DataFrame:
    """Relay the landed feed as a stream of unkeyed topic records; returns those published."""
    root = out_dir or fresh_dir(spark, "rsvp-relay")
    relayed = _topic(spark, root, brokers, topic)
    _relay(spark, data_dir, relayed, root, shards)
    return relayed.records(spark)


def topic_live_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   brokers: str | None = None, topic: str = RL.RSVP_TOPIC) -> DataFrame:
    """From the feed through the message topic to the live tables: the relay publishes the landed
    feed, and the streaming job reads the topic instead of the feed. Returns the final archive."""
    root = out_dir or fresh_dir(spark, "topic-live-job")
    relayed = _topic(spark, root, brokers, topic)
    _relay(spark, data_dir, relayed, root)
    _catch_up(S.start_streaming_job(spark, relayed, root, S.CATCH_UP_TRIGGER))
    return S.read_archive(spark, root)
