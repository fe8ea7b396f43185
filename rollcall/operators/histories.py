"""From when until when each description of a group held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.columns import strict_location
from rollcall.operators.archive import ARRIVAL_ORDER, arrival_order
from rollcall.session import stored

DESCRIPTION = ["group_name", "group_city", "group_country", "location", "group_topics"]
INPUT_COLUMNS = [*ARRIVAL_ORDER, "mtime", "group_id", "group_name", "group_city", "group_country",
                 "group_lat", "group_lon", "group_topics"]


def group_history(decoded: DataFrame) -> DataFrame:
    """``(group_id, description, valid_from, valid_to)`` for each unbroken run of rows, by ``mtime``, that
    describe a group in the same way. Of rows with one ``mtime`` the first to arrive counts. A run ends
    where the next one starts; the last has no end.

    A group may hold a large share of the feed, so its rows are cut into slices by time. Each slice keeps
    only the rows that change the description; only these meet again to drop changes that a slice just
    takes over from the one before.
    """
    described = decoded.withColumn("location", strict_location(F.col("group_lat"), F.col("group_lon")))
    versions = described.groupBy("group_id", "mtime").agg(
        F.min_by(F.struct(*DESCRIPTION), arrival_order()).alias("description"))
    # another run might cut elsewhere
    cut = stored(versions.repartitionByRange("group_id", "mtime").withColumn("slice", F.spark_partition_id()), "slices")
    changes = _changes(_changes(cut, "group_id", "slice"), "group_id")
    following = F.lead("mtime").over(Window.partitionBy("group_id").orderBy("mtime"))
    return changes.select("group_id", "description.*", F.col("mtime").alias("valid_from"), following.alias("valid_to"))


def _changes(versions: DataFrame, *within: str) -> DataFrame:
    """The rows whose description differs from that of the row before; the first row of each key, too."""
    before = F.lag("description").over(Window.partitionBy(*within).orderBy("mtime"))
    return (versions.withColumn("before", before)
            .where(~F.col("description").eqNullSafe(F.col("before"))).drop("before"))
