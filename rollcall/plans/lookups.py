"""Jobs over landed group lookups: profiles, event pages, their quarantine, and joins of
lookups with the RSVP archive."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.operators import profiles as P
from rollcall.operators import rollups as R
from rollcall.plans.daily import DEFAULT_RUN_MS
from rollcall.session import fresh_dir
from rollcall.sinks import keyed
from rollcall.sources.tables import read_archive, read_event_bodies, read_profile_bodies


def group_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each group's profile: the first profile of its lookup response. Responses without one are
    written to the table ``profile_rejects`` in ``out_dir``, with the reason."""
    bodies = read_profile_bodies(spark, data_dir)
    out = out_dir or fresh_dir(spark, "group-profiles")
    keyed.write_table(P.lookup_rejects(bodies, bodies.limit(0)), f"{out}/profile_rejects")
    return P.profiles(bodies)


def group_event_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's first page of at most twenty events, in body order."""
    return P.event_pages(read_event_bodies(spark, data_dir))


def group_profiles_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.with_events(P.profiles(read_profile_bodies(spark, data_dir)), group_event_pages(spark, data_dir))


def profile_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup bodies that give no usable profile or event list, with the reason."""
    return P.lookup_rejects(read_profile_bodies(spark, data_dir), read_event_bodies(spark, data_dir))


def event_page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.page_stats(group_event_pages(spark, data_dir))


def group_profile_job(spark: SparkSession, data_dir: str,
                      ids: Iterable[int] | DataFrame | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Resolve requested groups to their profiles with the first page of events nested.

    ``ids`` is a list or a one-column DataFrame of group ids; by default every group with
    a landed profile body. Writes the profiles table and the quarantined bodies to
    ``out_dir`` and returns the profiles as written."""
    out = out_dir or fresh_dir(spark, "group-profiles")
    profile_bodies = read_profile_bodies(spark, data_dir)
    event_bodies = read_event_bodies(spark, data_dir)
    if ids is not None:
        wanted = ids if isinstance(ids, DataFrame) else spark.createDataFrame(
            [(int(i),) for i in ids], T.StructType([T.StructField("group_id", T.LongType())]))
        wanted = wanted.toDF("group_id")
        profile_bodies = profile_bodies.join(wanted, "group_id", "left_semi")
        event_bodies = event_bodies.join(wanted, "group_id", "left_semi")
    rows = P.with_events(P.profiles(profile_bodies), P.event_pages(event_bodies))
    keyed.write_table(rows, f"{out}/group_profiles")
    keyed.write_table(P.lookup_rejects(profile_bodies, event_bodies), f"{out}/profile_rejects")
    return spark.read.parquet(f"{out}/group_profiles")


def snapshot_with_profile(spark: SparkSession, data_dir: str,
                          run_ms: int = DEFAULT_RUN_MS) -> DataFrame:
    """The run's stored group snapshot with the group's profile members, rating and
    category; null when the group has no usable profile."""
    snapshot = R.group_snapshot_stored(R.today(read_archive(spark, data_dir), run_ms), run_ms)
    profile = P.profiles(read_profile_bodies(spark, data_dir)).select(
        "group_id", F.col("members").alias("profile_members"), "rating", "category_name")
    return snapshot.join(profile, "group_id", "left").select(
        *snapshot.columns, "profile_members", "rating", "category_name")


def events_missing_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events seen in archived RSVPs that their group's usable event lookup does not
    list anywhere in its results."""
    event_bodies = read_event_bodies(spark, data_dir)
    seen = read_archive(spark, data_dir).select(
        F.col("group.group_id").alias("group_id"), F.col("event.event_id").alias("event_id")
    ).distinct()
    looked_up = seen.join(P.usable_event_groups(event_bodies), "group_id", "left_semi")
    listed = P.listed_event_ids(event_bodies)
    return looked_up.join(listed, ["group_id", "event_id"], "left_anti")
