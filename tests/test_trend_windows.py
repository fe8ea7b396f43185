"""Trend windows made of running sums: their counts, and what is shuffled for them."""

from __future__ import annotations

import random
import re
from collections import Counter

from rollcall.operators import trending as TR

PLACES = "topic_name string, country string, location string, time_ms long"


def shuffled_by_window(frame) -> bool:
    """Whether rows of single windows are shuffled, of which each mention has 30."""
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return bool(re.search(r"hashpartitioning\([^)]*\bdate#", plan))


def test_country_windows_count_every_mention_and_shuffle_none_of_their_rows(spark):
    random.seed(3)
    hour = TR.WINDOW_MS * TR.STRETCH_WINDOWS
    # around the start of an hour, before 1970 too
    rows = [(random.choice("ab"), "de", random.choice(["1,1", "2,2"]), random.choice([-hour, 0, 5 * hour]) + random.randrange(-400_000, 400_000))
            for _ in range(600)]
    expected = Counter((t, c, p, ms // 10_000 * 10_000 + i * 10_000) for t, c, p, ms in rows for i in range(1, 31))
    windows = TR.trending_country_windows(spark.createDataFrame(rows, PLACES))
    assert {(r.topic_name, r.country, r.location, r.date): r.counter for r in windows.collect()} == {
        k: n for k, n in expected.items() if n > TR.THRESHOLD}
    assert windows.count() == sum(n > TR.THRESHOLD for n in expected.values())
    assert not shuffled_by_window(windows)


def test_places_add_up_counts_of_several_batches(spark):
    counts = spark.createDataFrame([("a", "de", "1,1", 600_000, n, 600_001) for n in (2, 4)] + [(None, None, None, None, 0, 700_000)],
                                   "topic_name string, country string, location string, bucket long, n long, latest long")
    windows = TR.windows_from_counts(counts, True)
    plan = windows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert sorted((r.date, r.counter) for r in windows.collect()) == [(600_000 + i * 10_000, 6) for i in range(1, 31)]


def test_country_counters_of_landed_counts_shuffle_no_windows(spark):
    counts = spark.createDataFrame([("a", "de", place, 600_000, 6, 600_001) for place in ("1,1", "2,2")],
                                   "topic_name string, country string, location string, bucket long, n long, latest long")
    totals = TR.country_totals(TR.windows_from_counts(counts, True))
    assert [(r.key, r.location, r.counter, r.date) for r in totals.collect()] == [("de-a", "1,1", 360, 610_000)]
    assert not shuffled_by_window(totals)


def country_totals(spark):
    rows = [("a", "de", "1,1", 600_000)] * 6 + [("b", "de", "1,1", 600_000)] * 7 + [("c", "de", "1,1", 600_000)] * 5
    return TR.country_totals(TR.trending_country_windows(spark.createDataFrame(rows, PLACES)))


def test_country_totals_shuffle_no_windows(spark):
    totals = country_totals(spark)
    assert sorted((r.key, r.counter) for r in totals.collect()) == [("de-a", 180), ("de-b", 210)]
    assert not shuffled_by_window(totals)


def test_top_topics_of_countries_shuffle_no_windows(spark):
    top = TR.country_top_topics(country_totals(spark), 1)
    assert [tuple(r) for r in top.collect()] == [("de", 1, "b", 210)]
    assert not shuffled_by_window(top)


def shuffled_by_slide(frame) -> bool:
    """Whether counts per slide are shuffled, which for single places are almost as many as mentions."""
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return bool(re.search(r"hashpartitioning\([^)]*\bbucket#", plan))


def test_country_totals_shuffle_each_mention_once(spark):
    assert not shuffled_by_slide(country_totals(spark))


def test_top_topics_of_countries_sort_only_stretches_that_can_hold_a_trend(spark):
    top = TR.country_top_topics(country_totals(spark))
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Filter .*total#\d+L? > 5", plan)
    assert [(r.rank, r.topic_name) for r in top.orderBy("rank").collect()] == [(1, "b"), (2, "a")]


def test_country_counters_add_up_windows_without_sorting_them(spark):
    counts = spark.createDataFrame([("a", "de", place, start, 6, start + 1) for place in ("2,2", "1,1") for start in (0, 600_000)],
                                   "topic_name string, country string, location string, bucket long, n long, latest long")
    totals = TR.country_totals(TR.windows_from_counts(counts, True))
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"HashAggregate\(keys=\[country#\d+, topic_name#\d+, location#\d+\], functions=\[partial_sum", plan)
    assert [(r.location, r.counter, r.date) for r in totals.collect()] == [("1,1", 720, 10_000)]
