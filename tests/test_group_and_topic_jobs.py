"""Histories of groups, events that fill up, rising topics, map tiles and erased members, on rows made up
for the tests."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

from rollcall.operators import decode, histories, map_tiles, rising, sellouts
from rollcall.operators.spellings import folded
from rollcall.plans import insights, trends
from rollcall.sources.tables import read_feed

HOUR = 3_600_000


def test_a_description_that_returns_starts_a_new_run(spark):
    rows = [(1, 10, "a"), (2, 30, "b"), (3, 20, "a"), (4, 40, "a"), (5, 40, "late"), (6, 50, None), (7, 60, None)]
    decoded = spark.createDataFrame(rows, "seq long, mtime long, group_name string").selectExpr(
        "*", "timestamp_seconds(seq) AS arrival_ts", "7L AS group_id", "'c' AS group_city", "'k' AS group_country",
        "'1' AS group_lat", "CAST(NULL AS string) AS group_lon",
        "CAST(array() AS array<struct<topic_name: string, urlkey: string>>) AS group_topics")
    runs = sorted((r.valid_from, r.valid_to, r.group_name, r.location) for r in histories.group_history(decoded).collect())
    assert runs == [(10, 30, "a", None), (30, 40, "b", None), (40, 50, "a", None), (50, None, None, None)]


def test_an_event_may_fill_up_again(spark):
    steps = [("e", 3), ("e", 2), ("e", -4), ("e", 5), ("f", 2), ("g", 9)]
    rows, total = [], Counter()
    for seq, (event, change) in enumerate(steps):
        total[event] += change
        rows.append((event, seq, change, total[event]))
    history = spark.createDataFrame(rows, "event_id string, seq long, change long, headcount long").selectExpr(
        "*", "timestamp_seconds(seq) AS arrival_ts")
    limits = spark.createDataFrame([("e", 5), ("f", 3)], "event_id string, rsvp_limit long")
    found = sellouts.event_sellouts(history, limits).selectExpr("event_id", "unix_seconds(first_full)", "times_full", "headcount", "still_full")
    assert [tuple(r) for r in found.collect()] == [("e", 1, 2, 6, True)]


def test_rising_topics_match_plain_counts(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    mentions = [(r.topic_name, r.time_ms) for r in trends.topic_mentions(spark, data_dir).collect()]
    spellings, hours = defaultdict(Counter), defaultdict(Counter)
    for name, time in mentions:
        spellings[folded(name)][name] += 1
        hours[folded(name)][time // HOUR] += 1
    start = read_feed(spark, data_dir).selectExpr("min(unix_micros(arrival_ts))").head()[0]
    want = set()
    for topic, counts in hours.items():
        common = min(spellings[topic], key=lambda name: (-spellings[topic][name], name))
        for hour, n in counts.items():
            before = sum(counts.get(hour - h, 0) for h in range(1, 25))
            if n > 5 and 8 * n > before and hour * HOUR * 1000 >= start + 24 * HOUR * 1000:
                want.add((common, hour * HOUR, n, before))
    got = [tuple(r) for r in insights.rising_topics(spark, data_dir).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_no_hour_is_judged_without_a_day_before(spark):
    mentions = spark.createDataFrame([("t", 30 * HOUR + i) for i in range(9)], "topic_name string, time_ms long")
    assert [tuple(r) for r in rising.rising_topics(mentions, 6 * HOUR).collect()] == [("t", 30 * HOUR, 9, 0)]
    assert rising.rising_topics(mentions, 6 * HOUR + 1).isEmpty() and rising.rising_topics(mentions, None).isEmpty()


def test_every_zoom_level_has_all_placed_replies(spark):
    places = [("0", "0"), ("52.5", "13.4"), ("-33.86", "151.2"), ("85.06", "1"), ("1", "180"), ("1", "-180"), (" 1", "1"), ("1e1", "1"), (None, "1")]
    rsvps = spark.createDataFrame([(g, lat, lon, "yes", 2) for g, (lat, lon) in enumerate(places)],
                                  "group_id long, group_lat string, group_lon string, response string, guests long")
    tiles = map_tiles.attendance_map(rsvps).collect()
    totals = Counter()
    for t in tiles:
        assert 0 <= t.x < 2 ** t.zoom and 0 <= t.y < 2 ** t.zoom
        totals[t.zoom] += t.headcount
    assert totals == {zoom: 12 for zoom in range(13)}
    assert (1, 1, 0) in {(t.zoom, t.x, t.y) for t in tiles}
