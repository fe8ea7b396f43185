"""Results do not depend on the session time zone: instants, day cuts and time text are
computed in UTC explicitly."""

from __future__ import annotations

import pytest

from rollcall.plans import daily, insights, trends


@pytest.mark.parametrize("job", [daily.distinct_events, daily.event_snapshot_stored,
                                 daily.group_daily_totals, insights.attendance_by_country_hourly,
                                 trends.trending_global_totals])
def test_same_rows_in_any_session_time_zone(spark, data_root, job):
    data_dir = f"{data_root}/sf0.001"
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = sorted(job(spark, data_dir).collect(), key=repr)
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far_east = sorted(job(spark, data_dir).collect(), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert in_utc == far_east
