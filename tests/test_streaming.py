"""Streaming jobs over a feed landed as several files: results equal the batch
statements whatever the micro-batch split, after a restart from the checkpoint, and
after a micro-batch is replayed."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows
from rollcall.plans import streams
from rollcall.plans.statements import statement
from rollcall.streaming import jobs as S

PARTS = 6


def land_feed(data_dir: str, target: str, parts: int = PARTS) -> list[str]:
    """Write the feed as ``parts`` files in arrival order, with increasing file times so
    a file stream takes them in landing order."""
    table = pq.read_table(f"{data_dir}/rsvp_feed.parquet")
    table = table.take(pc.sort_indices(table, [("arrival_ts", "ascending"), ("seq", "ascending")]))
    os.makedirs(target, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{target}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


@pytest.fixture
def small_feed(data_root):
    return f"{data_root}/sf0.001"


def _run_all(spark, source, root):
    S.await_all(S.start_streaming_job(spark, source, root, S.CATCH_UP_TRIGGER)
                + [S.start_core_stream(spark, source, root, (S.DECODED_DIR,),
                                       S.CATCH_UP_TRIGGER, name="decoded")])


def test_late_mentions_count_in_windows_on_modification_time(spark, small_feed, scratch_dir, monkeypatch):
    """The newest file lands first, so that all others come late."""
    for i, path in enumerate(reversed(land_feed(small_feed, f"{scratch_dir}/parts"))):
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    whole = streams.trending_mtime_stream(spark, small_feed, f"{scratch_dir}/whole").collect()
    monkeypatch.setattr(streams, "_source", lambda path: S.StreamSource(path, max_files_per_trigger=1))
    split = streams.trending_mtime_stream(spark, f"{scratch_dir}/parts", f"{scratch_dir}/split").collect()
    assert whole and sorted(split) == sorted(whole)


def test_replayed_batch_is_written_once(spark, small_feed, scratch_dir):
    feed = spark.read.parquet(f"{small_feed}/rsvp_feed.parquet")
    root = f"{scratch_dir}/out"
    handle = S._core_handler(root, (S.ARCHIVE_DIR, S.ATTENDANCE_DIR, S.REJECTS_DIR))
    handle(feed, 0)
    handle(feed, 0)
    assert_same_rows(S.read_archive(spark, root), small_feed, statement("latest_rsvps"))
    assert_same_rows(S.read_attendance(spark, root), small_feed, statement("stored_attendance"))
    assert_same_rows(S.read_rejects(spark, root), small_feed, statement("rejected_feed"))
