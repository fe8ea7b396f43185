"""The daily batch job and its parts: today's archived RSVPs, group and event
descriptions, totals and the run's snapshots, also rebuilt from the raw feed as the
archive stood at a past instant.

``run_ms`` is the run instant in epoch ms, passed in rather than read from a clock so a
run can be repeated. By default it is 2024-05-12 09:00 UTC, a day covered by the landed
archive, so the jobs are reproducible; pass the current instant for a live run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.columns import DAY_MS, utc_day_start
from rollcall.operators import archive as A
from rollcall.operators import decode as D
from rollcall.operators import rollups as R
from rollcall.session import fresh_dir, stored
from rollcall.sinks import keyed
from rollcall.sources.tables import read_archive, read_feed

DEFAULT_RUN_MS = 1_715_504_400_000
# Backfill runs: 09:00 UTC on each day from 2024-05-06 to 2024-05-12.
BACKFILL_FIRST_RUN_MS = 1_714_986_000_000
BACKFILL_DAYS = 7


def _today(spark: SparkSession, data_dir: str, run_ms: int) -> DataFrame:
    return R.today(read_archive(spark, data_dir), run_ms)


def rsvps_today(spark: SparkSession, data_dir: str, run_ms: int = DEFAULT_RUN_MS) -> DataFrame:
    """Archived RSVPs modified since the start of the run's UTC day, flattened."""
    return R.flatten(_today(spark, data_dir, run_ms))


def distinct_groups(spark: SparkSession, data_dir: str, run_ms: int = DEFAULT_RUN_MS) -> DataFrame:
    return R.distinct_groups(_today(spark, data_dir, run_ms))


def distinct_events(spark: SparkSession, data_dir: str, run_ms: int = DEFAULT_RUN_MS) -> DataFrame:
    return R.distinct_events(_today(spark, data_dir, run_ms))


def group_totals(spark: SparkSession, data_dir: str, run_ms: int = DEFAULT_RUN_MS) -> DataFrame:
    return R.group_totals(_today(spark, data_dir, run_ms))


def event_totals(spark: SparkSession, data_dir: str, run_ms: int = DEFAULT_RUN_MS) -> DataFrame:
    return R.event_totals(_today(spark, data_dir, run_ms))


def group_snapshot(spark: SparkSession, data_dir: str, run_ms: int = DEFAULT_RUN_MS) -> DataFrame:
    return R.group_snapshot(_today(spark, data_dir, run_ms), run_ms)


def event_snapshot(spark: SparkSession, data_dir: str, run_ms: int = DEFAULT_RUN_MS) -> DataFrame:
    return R.event_snapshot(_today(spark, data_dir, run_ms), run_ms)


def group_snapshot_stored(spark: SparkSession, data_dir: str, run_ms: int = DEFAULT_RUN_MS,
                          out_dir: str | None = None) -> DataFrame:
    """Write the run's group snapshot, one row per group, in place of what the run wrote before."""
    out = out_dir or fresh_dir(spark, "group-snapshots")
    rows = R.group_snapshot_stored(_today(spark, data_dir, run_ms), run_ms)
    keyed.write_partition(rows, f"{out}/group_snapshots", "date", run_ms)
    return read_group_snapshots(spark, out).where(f"date = {int(run_ms)}")


def event_snapshot_stored(spark: SparkSession, data_dir: str, run_ms: int = DEFAULT_RUN_MS,
                          out_dir: str | None = None) -> DataFrame:
    """Write the run's event snapshot, one row per event, in place of what the run wrote before."""
    out = out_dir or fresh_dir(spark, "event-snapshots")
    rows = R.event_snapshot_stored(_today(spark, data_dir, run_ms), run_ms)
    keyed.write_partition(rows, f"{out}/event_snapshots", "date", run_ms)
    return read_event_snapshots(spark, out).where(f"date = {int(run_ms)}")


def group_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group totals per UTC day over the whole archive."""
    return R.group_daily_totals(read_archive(spark, data_dir))


# ---- the job ---------------------------------------------------------------------------

def write_snapshots(archive: DataFrame, run_ms: int, out_dir: str) -> None:
    """Write the run's group and event snapshots under ``date = run_ms``. Rewriting a run
    replaces only that run's rows; other runs are kept."""
    rows = R.today(archive, run_ms)
    keyed.write_partition(R.group_snapshot_stored(rows, run_ms), f"{out_dir}/group_snapshots", "date", run_ms)
    keyed.write_partition(R.event_snapshot_stored(rows, run_ms), f"{out_dir}/event_snapshots", "date", run_ms)


def read_group_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    cols = [f.name for f in schemas.GROUP_SNAPSHOT.fields]
    return keyed.read_table(spark, f"{out_dir}/group_snapshots", schemas.GROUP_SNAPSHOT).select(*cols)


def read_event_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    cols = [f.name for f in schemas.EVENT_SNAPSHOT.fields]
    return keyed.read_table(spark, f"{out_dir}/event_snapshots", schemas.EVENT_SNAPSHOT).select(*cols)


def daily_snapshot_job(spark: SparkSession, data_dir: str, run_ms: int = DEFAULT_RUN_MS,
                       out_dir: str | None = None) -> DataFrame:
    """Read the archive with its declared schema, take today's rows and write the run's
    group and event snapshots; returns the stored group snapshot rows of this run."""
    out = out_dir or fresh_dir(spark, "daily-snapshots")
    write_snapshots(read_archive(spark, data_dir), run_ms, out)
    return read_group_snapshots(spark, out).where(f"date = {int(run_ms)}")


# ---- rebuilt from the raw feed ---------------------------------------------------------

def archive_as_of(feed: DataFrame, as_of_ms: int, columns: list[str] | None = None
                  ) -> DataFrame:
    """The nested archive as it stood at ``as_of_ms``: messages landed at or before that
    instant, decoded, last written version per rsvp_id. With ``columns``, only those
    flat fields are decoded and the others are null."""
    landed = feed.where(F.col("arrival_ts") <= F.timestamp_millis(F.lit(as_of_ms)))
    return A.nest(A.latest_versions(D.decode_feed(landed, columns)))


def group_snapshot_as_of(spark: SparkSession, data_dir: str,
                         run_ms: int = DEFAULT_RUN_MS) -> DataFrame:
    archive = archive_as_of(read_feed(spark, data_dir), run_ms, R.SNAPSHOT_INPUTS)
    return R.group_snapshot_stored(R.today(archive, run_ms), run_ms)


def event_snapshot_as_of(spark: SparkSession, data_dir: str,
                         run_ms: int = DEFAULT_RUN_MS) -> DataFrame:
    archive = archive_as_of(read_feed(spark, data_dir), run_ms, R.SNAPSHOT_INPUTS)
    return R.event_snapshot_stored(R.today(archive, run_ms), run_ms)


def backfill_runs(first_run_ms: int = BACKFILL_FIRST_RUN_MS, days: int = BACKFILL_DAYS) -> list[int]:
    return [first_run_ms + d * DAY_MS for d in range(days)]


def versions_at(decoded: DataFrame, runs: list[int]) -> DataFrame:
    """The rows of the archive that each of ``runs`` would find modified on its UTC day, with the instant
    in ``run``.

    A version is in the archive from when it landed until the next version of its RSVP lands, so the
    archive of every run comes from one pass over the versions."""
    next_version = F.lead("arrival_ts").over(Window.partitionBy("rsvp_id").orderBy(*A.ARRIVAL_ORDER))

    def found_at(run_ms: int) -> Column:
        run = F.timestamp_millis(F.lit(run_ms))
        current = (F.col("arrival_ts") <= run) & (F.col("until").isNull() | (F.col("until") > run))
        return F.when(current & (F.col("mtime") >= F.lit(utc_day_start(run_ms))), F.lit(run_ms))

    runs_of_row = F.array_compact(F.array(*map(found_at, runs)))
    return decoded.withColumn("until", next_version).withColumn("run", F.explode(runs_of_row)).drop("until")


def snapshot_backfill(spark: SparkSession, data_dir: str, runs: list[int] | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Rebuild the daily group snapshots of past runs from the raw feed. Each run's rows
    are written under their own date, so rerunning a run replaces only that run."""
    out, runs = out_dir or fresh_dir(spark, "snapshot-backfill"), runs or backfill_runs()
    found = stored(versions_at(D.decode_feed(read_feed(spark, data_dir), R.SNAPSHOT_INPUTS + ["arrival_ts", "seq"]), runs), "versions")
    for run_ms in runs:
        archive = A.nest(found.where(F.col("run") == F.lit(run_ms)).drop("run"))
        keyed.write_partition(R.group_snapshot_stored(archive, run_ms), f"{out}/group_snapshots", "date", run_ms)
    return read_group_snapshots(spark, out)
