"""Learning jobs evaluated on held-out rows, and the output tables' fixed schemas."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.operators import forecasting as FC
from rollcall.operators import recommending as RC
from rollcall.operators.running import running_sums
from rollcall.plans import models, setup
from rollcall.sources.tables import read_history


def _log_loss(rows, p):
    return -sum(math.log(p(r) if r.actual_yes else 1 - p(r)) for r in rows) / len(rows)


def test_response_prediction_beats_the_base_rate_on_held_out_rsvps(spark, data_root):
    scored = models.response_prediction(spark, f"{data_root}/sf0.01").collect()
    train = [r for r in scored if not r.held_out]
    held = [r for r in scored if r.held_out]
    assert held and train
    base = sum(r.actual_yes for r in train) / len(train)
    assert _log_loss(held, lambda r: r.p_yes) <= _log_loss(held, lambda r: base)
    assert all(0.0 < r.p_yes < 1.0 for r in scored)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_turnout_forecast_is_closer_than_average_growth(spark, data_root, folder):
    forecasts = models.event_turnout_forecast(spark, f"{data_root}/{folder}")
    rows = forecasts.collect()
    history = read_history(spark, f"{data_root}/{folder}").select("event.event_id", "mtime", "response").collect()
    first, replies = {}, defaultdict(list)
    for r in history:
        first[r.event_id] = min(first.get(r.event_id, r.mtime), r.mtime)
        if r.response == "yes":
            replies[r.event_id].append(r.mtime)
    want = {e: (at, sum(t < at + 86_400_000 for t in replies[e]), len(replies[e]), at >= models.HISTORY_CUTOFF_MS) for e, at in first.items()}
    assert {r.event_id: (r.first_ms, r.early_yes, r.final_yes, r.held_out) for r in rows} == want and len(rows) == len(want)
    assert all(r.forecast >= r.early_yes for r in rows)
    errors = FC.turnout_errors(forecasts).first()
    assert errors.events >= 30 and errors.error <= 0.8 * errors.rule_error


def test_turnout_without_past_events_is_the_early_count(spark, data_root):
    rows = models.event_turnout_forecast(spark, f"{data_root}/sf0.001", cutoff_ms=0).collect()
    assert rows and all(r.held_out and r.forecast == r.early_yes for r in rows)


def test_recommendations_meet_more_than_the_popular_groups(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    past = [r for r in read_history(spark, data_dir).select("mtime", "member.member_id", "group.group_id").collect()
            if r.mtime < models.HISTORY_CUTOFF_MS]
    answered, groups = defaultdict(set), {r.group_id for r in past}
    for r in past:
        answered[r.member_id].add(r.group_id)
    offered = defaultdict(dict)
    for r in models.group_recommendations(spark, data_dir).collect():
        offered[r.member_id][r["rank"]] = r.group_id
    assert offered.keys() == answered.keys()
    for member, ranked in offered.items():
        possible = groups - answered[member]
        assert set(ranked) == set(range(1, min(10, len(possible)) + 1))
        assert len(set(ranked.values())) == len(ranked) and set(ranked.values()) <= possible
    found = {r["list"]: r for r in models.recommendation_hits(spark, data_dir).collect()}
    assert found["recommended"].hits >= 1.5 * found["popular"].hits > 0


def test_running_sums_split_a_key_over_tasks(spark):
    rows = [("hot", i // 2, i) for i in range(2000)] + [(f"k{i}", 0, 1) for i in range(50)] + [(None, 5, 7)]
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    try:
        summed = running_sums(spark.createDataFrame(rows, "key string, at long, n long"), "key", ["at"], {"total": F.col("n")})
        found = summed.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(merge)
    assert len({r.task for r in found if r.key == "hot"}) > 1
    hot = sorted((r.n, r.total) for r in found if r.key == "hot")
    assert hot == [(i, sum(range(i // 2 * 2 + 2))) for i in range(2000)]  # equal instants count together
    assert {r.total for r in found if r.key != "hot" and r.key} == {1} and [r.total for r in found if not r.key] == [7]


def test_output_tables_are_recreated_empty_with_fixed_schemas(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    first = setup.output_tables_setup(spark, data_dir, location=f"{scratch_dir}/a",
                                      database="rollcall_test")
    again = setup.output_tables_setup(spark, data_dir, location=f"{scratch_dir}/b",
                                      database="rollcall_test")
    assert sorted(first.collect()) == sorted(again.collect())
    columns = {(r.table_name, r.position): (r.column_name, r.data_type) for r in again.collect()}
    for name, schema in schemas.OUTPUT_TABLES.items():
        for i, field in enumerate(schema.fields, start=1):
            assert columns[(name, i)] == (field.name, field.dataType.simpleString())
        assert spark.table(f"rollcall_test.{name}").count() == 0
    assert len(columns) == sum(len(s.fields) for s in schemas.OUTPUT_TABLES.values())


def test_offers_of_like_groups_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(RC, "OFFERS_PER_TASK", 100)
    answers = spark.range(20).selectExpr("id AS member", "id % 4 AS group")
    alike = spark.range(8).selectExpr("id % 4 AS group", "id + 10 AS other", "0.5D AS likeness")
    offers = RC._offers(answers, alike)
    assert offers.count() == 40
    assert offers.rdd.getNumPartitions() == 11
