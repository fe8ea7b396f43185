"""Attendance on the tiles of a web map, for every zoom level."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The square of the web map ends at this latitude, north and south.
MAX_LATITUDE = 85.0511
MAX_ZOOM = 12


def _degrees(text: Column) -> Column:
    return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), text.cast("double"))


def attendance_map(rsvps: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """``(zoom, x, y, replies, headcount, groups)`` for each map tile with yes replies in the flat rows
    ``rsvps``. Replies to groups without a place on the map count nowhere.

    Replies are summed up by group and place first. Only these sums are spread over the zoom levels, so a
    large group doesn't make a hot tile.
    """
    lat, lon = _degrees(F.col("group_lat")), _degrees(F.col("group_lon"))
    places = (rsvps.where(F.col("response") == F.lit("yes")).groupBy("group_id", "group_lat", "group_lon")
              .agg(F.count(F.lit(1)).alias("replies"), F.sum(F.col("guests") + 1).alias("headcount"))
              .select("group_id", "replies", "headcount", lat.alias("lat"), lon.alias("lon"))
              .where((F.abs("lat") <= MAX_LATITUDE) & (F.col("lon") >= -180) & (F.col("lon") < 180)))
    r, tiles = F.radians("lat"), F.pow(F.lit(2.0), F.col("zoom"))
    x = (F.col("lon") + 180) / 360 * tiles
    y = (1 - F.log(F.tan(r) + 1 / F.cos(r)) / F.lit(math.pi)) / 2 * tiles
    spread = places.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    tiled = spread.select("zoom", F.floor(x).alias("x"), F.floor(y).alias("y"), "group_id", "replies", "headcount")
    # a row for each group of a tile, then one for the tile
    by_group = tiled.groupBy("zoom", "x", "y", "group_id").agg(F.sum("replies").alias("replies"), F.sum("headcount").alias("headcount"))
    return by_group.groupBy("zoom", "x", "y").agg(
        F.sum("replies").alias("replies"), F.sum("headcount").alias("headcount"), F.count("group_id").alias("groups"))
