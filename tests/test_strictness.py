"""Texts that only begin like an RSVP, rows that land just after a run, and runs without rows. The
texts are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollcall.functions import json_fields as J
from rollcall.operators.decode import feed_rejects, rsvp_id_of
from rollcall.plans import daily
from rollcall.sinks import keyed
from rollcall.sources.tables import read_feed


@pytest.mark.parametrize("text, whole, rsvp_id", [
    (' {"rsvp_id": 5}\n', True, 5),
    ('{"rsvp_id": "12"}', True, 12),
    ('{"rsvp_id": "12\\n"}', True, None),
    ('{"rsvp_id": 1}{"b": 2}', False, None),
    ('{"rsvp_id": 1},{"b": 2}', False, None),
    ('{"rsvp_id": 1} junk}', False, None),
    ('{"rsvp_id": 1} trailing', False, None),
    ("", False, None),
    # texts that close the brackets they might be put in
    ('{"rsvp_id": 1},"end":0}', False, None),
    ('{"rsvp_id": 1},0] {}', False, None),
    ('{"rsvp_id": 1}] {}', False, None),
])
def test_only_one_json_object_counts(spark, text, whole, rsvp_id):
    rows = spark.createDataFrame([(text,)], "text string").withColumn("parsed", J.parse(F.col("text")))
    assert rows.select(J.is_single_object(F.col("text"), F.col("parsed")), rsvp_id_of(F.col("text"))).head() == (whole, rsvp_id)


def test_a_row_landing_half_a_millisecond_late_is_left_out(spark, data_root):
    feed = read_feed(spark, f"{data_root}/sf0.001")
    good = feed.where(rsvp_id_of(F.col("value")).isNotNull()).limit(1)
    run_ms = daily.DEFAULT_RUN_MS
    run = dt.datetime.fromtimestamp(run_ms / 1000, dt.timezone.utc)
    at = lambda us: good.withColumn("arrival_ts", F.lit(run + dt.timedelta(microseconds=us)))
    assert daily.archive_as_of(at(500), run_ms).count() == 0
    assert daily.archive_as_of(at(0), run_ms).count() == daily.archive_as_of(at(-500), run_ms).count()


def test_rewriting_a_run_without_rows_empties_only_that_run(spark, scratch_dir):
    rows = spark.createDataFrame([(1, 10), (2, 20)], "id int, date long")
    for value in (10, 20):
        keyed.write_partition(rows.where(F.col("date") == value), scratch_dir, "date", value)
    keyed.write_partition(rows.where("false"), scratch_dir, "date", 10)
    assert [tuple(r) for r in keyed.read_table(spark, scratch_dir, rows.schema).collect()] == [(2, 20)]


def test_repeated_keys_make_a_message_malformed(spark):
    """Readers of such an object disagree on what it says, so it is not decoded; its id still tells its shard."""
    text = '{"rsvp_id": 1, "guests": 1, "guests": 2}'
    feed = spark.createDataFrame([(1, dt.datetime(2024, 5, 6), text)], "seq long, arrival_ts timestamp, value string")
    assert [r.reason for r in feed_rejects(feed).collect()] == ["malformed"]
    assert feed.select(rsvp_id_of(F.col("value"))).head()[0] == 1


def test_fields_of_one_object_are_read_together(spark):
    # texts made up for the test
    texts = ['{"id":1,"at":{"city":"x","zone":"late"},"more":[1]}', ' {"id":"1"} ', '{}', '{"id":1}{"id":2}', '{"id":1},', '[{"id":1}]', '{"id":1', None]
    types = {"$.id": "variant", "$.at.city": "string", "$.at.zone": "bigint"}
    read = J.parse_fields(F.col("text"), types).alias("found")
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(read).select(
        F.col("found").isNotNull(), F.schema_of_variant("found.id"), "found.at.city", "found.at.zone")
    assert [tuple(r) for r in rows.collect()] == [
        (True, "BIGINT", "x", None), (True, "STRING", None, None), (True, None, None, None)] + [(False, None, None, None)] * 5
