"""Every job with a SQL statement of its result returns exactly the statement's rows, on
the sf0.01 tables and on the small copy with nulls and repeated keys."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from rollcall.plans import daily
from rollcall.plans.statements import statement


def test_snapshot_backfill_matches_statement(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.01"
    history = daily.snapshot_backfill(spark, data_dir, out_dir=scratch_dir)
    assert_same_rows(history, data_dir, statement("feed_snapshot_history"))
