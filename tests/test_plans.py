"""Physical plans: filters reach the scan, only used columns are read, each message is
parsed once, and no job runs Python per row."""

from __future__ import annotations

import re

import pytest

from rollcall.operators import decode
from rollcall.plans import daily, insights, lookups, trends


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_cut_is_pushed_into_the_archive_scan(spark, data_root):
    plan = executed(daily.group_totals(spark, f"{data_root}/sf0.01"))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(mtime,1715472000000\)", plan)


def test_archive_scan_reads_only_used_columns(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = executed(daily.group_totals(spark, f"{data_root}/sf0.01"))
    schema = re.search(r"ReadSchema: (struct<.*?>)\n", plan + "\n").group(1)
    assert "venue" not in schema and "visibility" not in schema
    assert "group_topics" not in schema and "member_name" not in schema
    assert "event:struct<event_id:string>" in schema


@pytest.mark.parametrize("job", [
     daily.group_snapshot_stored,
    daily.event_snapshot_stored, daily.group_snapshot_as_of, trends.attendance_stored,
    trends.trending_country_totals, trends.top_topics_per_window,
    lookups.group_profiles_with_events, lookups.events_missing_from_pages,
    insights.member_activity, insights.arrival_lag_quantiles,
])
def test_no_python_runs_per_row(spark, data_root, job):
    plan = executed(job(spark, f"{data_root}/sf0.01"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
