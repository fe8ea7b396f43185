"""Topic spellings, and the daily job on the archive that the live job wrote."""

from __future__ import annotations

from rollcall.operators import archive, decode, rollups, spellings
from rollcall.plans import daily, insights, streams, trends
from rollcall.plans.setup import create_output_tables
from rollcall.sources.tables import read_feed


def test_spellings_differ_in_case_blanks_and_composition_only(spark):
    # names made up for the test
    names = ["Café", "Café", "Café", "CAFÉ ", "Cafe", "STRASSE", "Straße", "a  b", "A B", "", "  "]
    rows = spellings.common_names(spark.createDataFrame([(n,) for n in names], "topic_name string")).collect()
    common = {row["topic_name"]: row["common_name"] for row in rows}
    assert common == {"Café": "Café", "Café": "Café", "CAFÉ ": "Café", "Cafe": "Cafe", "STRASSE": "STRASSE",
                      "Straße": "STRASSE", "a  b": "A B", "A B": "A B", "": "", "  ": ""}
    assert sum(row["mentions"] for row in rows) == len(names)


def test_common_names_stand_for_themselves(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = insights.topic_spellings(spark, data_dir).collect()
    common = {row["topic_name"]: row["common_name"] for row in rows}
    assert len(common) == len(rows) and all(common[name] == name for name in common.values())
    assert sum(row["mentions"] for row in rows) == trends.topic_mentions(spark, data_dir).count()


def test_daily_job_reads_the_streamed_archive(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    latest = archive.nest(archive.latest_versions(decode.decode_feed(read_feed(spark, data_dir))))
    want = rollups.event_snapshot_stored(rollups.today(latest, daily.DEFAULT_RUN_MS), daily.DEFAULT_RUN_MS)
    got = streams.streamed_daily_job(spark, data_dir, out_dir=scratch_dir)
    assert got.count() and sorted(got.collect(), key=str) == sorted(want.select(got.columns).collect(), key=str)


def test_recreated_tables_are_empty(spark, scratch_dir):
    schema = spark.range(1).selectExpr("id AS rsvp_id").schema
    for _ in range(2):
        create_output_tables(spark, schema, scratch_dir, "recreated")
        assert spark.table("recreated.rsvps").isEmpty()
        spark.sql("INSERT INTO recreated.rsvps VALUES (1)")
