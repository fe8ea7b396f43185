"""The message topic: what the relay publishes, and the live job reading it in any order."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from compare import assert_same_rows
from rollcall import schemas
from rollcall.plans import streams
from rollcall.plans.statements import statement
from rollcall.sources.tables import read_feed
from rollcall.streaming import jobs as S
from rollcall.streaming import relay as RL


def test_feed_to_topic_to_live_tables(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    for _ in range(2):  # a restart publishes and counts nothing twice
        archive = streams.topic_live_job(spark, data_dir, scratch_dir)
    assert_same_rows(archive, data_dir, statement("latest_rsvps"))
    assert_same_rows(RL.Topic(folder=f"{scratch_dir}/records").records(spark), data_dir, statement("relay_records"))


def test_published_records_keep_the_feed(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    assert_same_rows(streams.broker_records(spark, data_dir, scratch_dir), data_dir, statement("relay_records"))
    rows = spark.read.schema(RL.KAFKA_ROW).parquet(f"{scratch_dir}/records")
    assert rows.where(F.col("key").isNotNull()).isEmpty()
    back, feed = RL.feed_from_kafka_rows(rows), read_feed(spark, data_dir)
    assert back.exceptAll(feed).isEmpty() and back.count() == RL.topic_records(feed).count()


def test_relaying_reads_the_id_of_a_message_once(spark):
    feed = spark.createDataFrame([(1, None, '{"rsvp_id": 7}'), (2, None, '{"rsvp_id": "x"}'), (3, None, '{"rsvp_id": 7} 1')], schemas.FEED)
    records = RL.topic_records(feed)
    assert [(r.seq, r.shard) for r in records.collect()] == [(1, 1)]
    assert records._jdf.queryExecution().optimizedPlan().toString().count("$.rsvp_id") == 1
