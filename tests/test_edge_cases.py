"""Edge cases on small rows built here. Every message, group and lookup body below is
made up for these tests; some are deliberately corrupted."""

from __future__ import annotations

import datetime as dt
import json

from rollcall import schemas
from rollcall.operators import archive as A
from rollcall.operators import attendance as AT
from rollcall.operators import decode as D
from rollcall.operators import profiles as P
from rollcall.operators import rollups as R
from rollcall.operators import trending as TR

T0 = dt.datetime(2024, 5, 12, 9, 0, 0, tzinfo=dt.timezone.utc)
RUN_MS = 1_715_504_400_000  # 2024-05-12 09:00 UTC
DAY_START = 1_715_472_000_000


def message(rsvp_id=1, response="yes", guests=0, mtime=RUN_MS, group_id=10, group_name="G",
            country="es", lat="40.5", lon="-3.7", topics=(("Hiking", "hiking"),), event_id="e1",
            event_time=None, member_id=100, **extra):
    msg = {
        "rsvp_id": rsvp_id, "response": response, "guests": guests, "mtime": mtime,
        "visibility": "public",
        "event": {"event_id": event_id, "event_name": "Walk", "time": event_time},
        "group": {"group_id": group_id, "group_name": group_name, "group_country": country,
                  "group_lat": lat, "group_lon": lon,
                  "group_topics": None if topics is None else
                  [{"topic_name": n, "urlkey": u} for n, u in topics]},
        "member": {"member_id": member_id, "member_name": "m"},
    }
    msg.update(extra)
    return json.dumps(msg, ensure_ascii=False)


def feed(spark, texts, start=T0, step_ms=1000):
    rows = [(i, start + dt.timedelta(milliseconds=i * step_ms), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schemas.FEED)


# ---- decoding -----------------------------------------------------------------------------

def test_rejects_carry_the_first_failing_reason(spark):
    texts = [
        "{bad",                                      # truncated, made up
        "",
        "   ",
        "<html><body>502</body></html>",             # an error page, made up
        "[1, 2]",
        "null",
        '{"rsvp_id": 1} trailing',                  # text after the object, made up
        message(rsvp_id=None),
        message(response=None),
        message(member_id=None),
        message().replace('"rsvp_id": 1', '"rsvp_id": "x1"'),
        message().replace('"guests": 0', '"guests": "0"'),
        message().replace('"response": "yes"', '"response": 5'),
        message().replace('"mtime": %d' % RUN_MS, '"mtime": 1.5'),
        message(venue=None),
    ]
    parsed = D.parse_feed(feed(spark, texts)).collect()
    reasons = [r.reason for r in sorted(parsed, key=lambda r: r.seq)]
    assert reasons == ["malformed"] * 7 + ["missing_field"] * 3 + ["bad_type"] * 4 + [None]


def test_decoded_text_is_kept_as_written(spark):
    nfd = "Cafe\u0301"  # decomposed: "e" followed by a combining acute accent
    text = message(topics=((nfd, None), ("Café", "cafe"), (None, "x"), ("Café", "cafe")),
                   group_name="  Grupo  ")
    obj = json.loads(text)
    obj["member"]["other_services"] = {"twitter": {"identifier": "@a"}, "facebook": {"id": 1}}
    row = D.decode_feed(feed(spark, [json.dumps(obj, ensure_ascii=False)])).collect()[0]
    assert row.group_name == "  Grupo  "
    assert [(t.topic_name, t.urlkey) for t in row.group_topics] == [
        (nfd, None), ("Café", "cafe"), (None, "x"), ("Café", "cafe")]
    assert row.other_services == '{"twitter":{"identifier":"@a"},"facebook":{"id":1}}'
    assert row.venue_id is None and row.event_time is None


def test_missing_topic_list_decodes_as_empty(spark):
    rows = D.decode_feed(feed(spark, [message(topics=None), message(rsvp_id=2, topics=())]))
    assert [r.group_topics for r in rows.orderBy("seq").collect()] == [[], []]


def test_every_row_is_decoded_or_rejected_once(spark, data_root):
    from rollcall.sources.tables import read_feed
    f = read_feed(spark, f"{data_root}/odd")
    parsed = D.parse_feed(f)
    assert D.decoded(parsed).count() + D.rejects(parsed).count() == f.count()


def test_shards_cover_negative_ids_and_text_ids(spark):
    texts = [message(rsvp_id=i) for i in (-3, 0, 1, 2)] + [
        message().replace('"rsvp_id": 1', '"rsvp_id": "12"'),
        message().replace('"rsvp_id": 1', '"rsvp_id": "x1"'),
        message().replace('"rsvp_id": 1', '"rsvp_id": 1.5'),
        message().replace('"rsvp_id": 1', '"rsvp_id": 9223372036854775808'),
        "{bad",                                      # truncated, made up
    ]
    got = {(r.rsvp_id, r.shard) for r in D.shard_feed(feed(spark, texts), 2).collect()}
    assert got == {(-3, 1), (0, 0), (1, 1), (2, 0), (12, 0)}


# ---- archive and attendance ----------------------------------------------------------------

def test_last_written_version_wins_even_with_an_older_mtime(spark):
    texts = [message(rsvp_id=1, response="yes", mtime=2000),
             message(rsvp_id=1, response="no", mtime=1000)]
    decoded = D.decode_feed(feed(spark, texts))
    archive = A.latest_versions(decoded).collect()
    assert [(r.rsvp_id, r.response, r.mtime) for r in archive] == [(1, "no", 1000)]
    assert AT.attendance(decoded).count() == 2


def test_attendance_counts_every_response_and_keeps_one_row_per_key(spark):
    texts = [message(rsvp_id=1, response="no", guests=2, mtime=5000),
             message(rsvp_id=2, response="yes", guests=0, mtime=5000),
             message(rsvp_id=3, response="yes", guests=1, mtime=6000, lat=None, lon="1")]
    rows = AT.attendance(D.decode_feed(feed(spark, texts)))
    got = {(r.key, r.location, r.response): (r.guests, r.attendees) for r in rows.collect()}
    assert got == {("es-5000", "40.5,-3.7", "no"): (2, 3), ("es-5000", "40.5,-3.7", "yes"): (0, 1),
                   ("es-6000", ",1", "yes"): (1, 2)}
    stored = {r.key: r.response for r in AT.keep_one_per_key(rows).collect()}
    assert stored == {"es-5000": "yes", "es-6000": "yes"}


# ---- trends ----------------------------------------------------------------------------------

def mentions_at(spark, ms, count, country="es", lat="1", lon="2", topic="Hiking"):
    start = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)
    texts = [message(rsvp_id=i, country=country, lat=lat, lon=lon, topics=((topic, "k"),))
             for i in range(count)]
    return D.decode_feed(feed(spark, texts, start=start, step_ms=0))


def test_threshold_is_strictly_more_than_five(spark):
    assert TR.trending_windows(TR.mentions(mentions_at(spark, 600_000, 5))).count() == 0
    windows = TR.trending_windows(TR.mentions(mentions_at(spark, 600_000, 6))).collect()
    assert sorted(r.date for r in windows) == list(range(610_000, 900_001, 10_000))
    assert {r.counter for r in windows} == {6}
    total = TR.global_totals(TR.trending_windows(TR.mentions(mentions_at(spark, 600_000, 6))))
    assert [(r.counter, r.date) for r in total.collect()] == [(180, 610_000)]


def test_country_threshold_applies_per_location(spark):
    a = mentions_at(spark, 600_000, 4, lat="1")
    b = mentions_at(spark, 600_000, 4, lat="2")
    both = a.unionByName(b)
    assert {r.counter for r in TR.trending_windows(TR.mentions(both)).collect()} == {8}
    assert TR.trending_country_windows(TR.mentions(both, with_place=True)).count() == 0


def test_null_topic_name_counts_as_empty_text(spark):
    rows = mentions_at(spark, 600_000, 6, topic=None)
    assert {r.topic_name for r in TR.trending_windows(TR.mentions(rows)).collect()} == {""}


# ---- daily snapshots --------------------------------------------------------------------------

def archive_rows(spark, rows):
    return A.nest(D.decode_feed(feed(spark, rows)).drop("seq", "arrival_ts"))


def test_today_keeps_midnight_and_later_rows_only(spark):
    rows = archive_rows(spark, [message(rsvp_id=1, mtime=DAY_START - 1),
                                message(rsvp_id=2, mtime=DAY_START),
                                message(rsvp_id=3, mtime=DAY_START + 86_400_000)])
    assert sorted(r.rsvp_id for r in R.today(rows, RUN_MS).collect()) == [2, 3]


def test_measures_count_rows_and_yes_attendance(spark):
    rows = archive_rows(spark, [message(rsvp_id=1, response="yes", guests=2),
                                message(rsvp_id=2, response="no", guests=1),
                                message(rsvp_id=3, response="waitlist", guests=0)])
    t = R.group_totals(R.today(rows, RUN_MS)).collect()[0]
    assert (t.members, t.events, t.responses, t.responses_yes, t.responses_no, t.guests,
            t.attendees) == (3, 3, 3, 1, 1, 2, 3)


def test_renamed_group_fans_out_and_stores_the_greatest_name(spark):
    rows = archive_rows(spark, [message(rsvp_id=1, group_name="A"),
                                message(rsvp_id=2, group_name="B", lat=None, lon="1")])
    today = R.today(rows, RUN_MS)
    snap = R.group_snapshot(today, RUN_MS).collect()
    assert sorted((r.group_name, r.location, r.responses) for r in snap) == [
        ("A", "40.5,-3.7", 2), ("B", None, 2)]
    stored = R.group_snapshot_stored(today, RUN_MS).collect()
    assert [(r.key, r.group_name) for r in stored] == [(f"10-{RUN_MS}", "B")]


def test_event_time_loses_milliseconds_and_null_reads_back_as_one_hour(spark):
    rows = archive_rows(spark, [message(rsvp_id=1, event_id="a", event_time=1_704_067_200_999),
                                message(rsvp_id=2, event_id="b", event_time=None,
                                        topics=((None, "x"),))])
    today = R.today(rows, RUN_MS)
    texts = {r.event_id: r.event_time for r in R.distinct_events(today).collect()}
    assert texts == {"a": "2024-01-01 00:00:00", "b": "1970-01-01 01:00:00"}
    snap = {r.event_id: r for r in R.event_snapshot_stored(today, RUN_MS).collect()}
    assert snap["a"].event_time == 1_704_067_200_000
    assert snap["b"].event_time == 3_600_000
    assert [(t.topic_name, t.urlkey) for t in snap["b"].group_topics] == [(None, "x")]


def test_snapshot_ordering_puts_nulls_lowest_and_prefixes_first(spark):
    rows = archive_rows(spark, [
        message(rsvp_id=1, topics=(("a", "x"),)),
        message(rsvp_id=2, topics=(("a", "x"), ("b", None))),
        message(rsvp_id=3, topics=(("a", None),)),
    ])
    stored = R.group_snapshot_stored(R.today(rows, RUN_MS), RUN_MS).collect()[0]
    assert [(t.topic_name, t.urlkey) for t in stored.group_topics] == [("a", "x"), ("b", None)]


# ---- lookups -----------------------------------------------------------------------------------

def bodies(spark, rows):
    return spark.createDataFrame([(g, T0, b) for g, b in rows], schemas.LOOKUP)


def test_profiles_take_the_first_profile_and_quarantine_the_rest(spark):
    profile = {"id": 7, "name": "G", "created": 1, "country": "ES", "lon": -3.7, "lat": 40.4,
               "category": {"id": 2, "name": "Out", "shortname": "o"},
               "topics": [{"id": 1, "name": "Hiking", "urlkey": "hiking"}], "members": 12,
               "time": 3}
    profile_rows = [
        (1, json.dumps({"results": [profile, dict(profile, id=8)], "meta": {}})),
        (1, json.dumps({"results": [profile, dict(profile, id=8)], "meta": {}})),
        (2, json.dumps({"results": []})),
        (3, json.dumps({"code": "not_found", "problem": "x"})),
        (4, '{"results": [{"id": 9'),                # truncated, made up
    ]
    events = [{"id": f"e{i}", "status": "upcoming" if i % 2 else "past", "time": 100 + i,
               "yes_rsvp_count": i} for i in range(25)]
    event_rows = [(1, json.dumps({"results": events})), (2, json.dumps({"results": []})),
                  (3, "<html>oops</html>")]          # an error page, made up
    profiles = P.profiles(bodies(spark, profile_rows)).collect()
    assert [(r.group_id, r.profile_id, r.rating, r.city) for r in profiles] == [(1, 7, None, None)]
    pages = {r.group_id: r.events for r in P.event_pages(bodies(spark, event_rows)).collect()}
    assert [e.id for e in pages[1]] == [f"e{i}" for i in range(20)]
    assert pages[2] == [] and pages[3] is None
    rejects = {(r.source, r.group_id, r.reason) for r in
               P.lookup_rejects(bodies(spark, profile_rows), bodies(spark, event_rows)).collect()}
    assert rejects == {("profile", 2, "empty_results"), ("profile", 3, "no_results"),
                       ("profile", 4, "malformed"), ("events", 3, "malformed")}
    stats = {r.group_id: r for r in P.page_stats(P.event_pages(bodies(spark, event_rows))).collect()}
    assert (stats[1].events_listed, stats[1].upcoming, stats[1].yes_rsvps, stats[1].next_time) == (
        20, 10, sum(range(20)), 101)
    assert (stats[2].events_listed, stats[2].upcoming, stats[2].yes_rsvps, stats[2].next_time) == (
        0, 0, 0, None)
