"""Mixing sources to target weights.

A source's target, over its size, is how often each of its documents should be taken on average. The
whole part is taken for certain. The fractions are rounded by the pivotal method: of two documents,
one gives words to the other, at random but fairly, until one of them is taken or left for certain;
the other one goes on to meet the next. The words taken from a source so stay at its target, but for
the last document.

Parts of a source are rounded in parallel. Each leaves one document undecided at most, and these meet
in ever fewer groups until one is left for each source.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.session import shared_dir

#: Documents that one task rounds at a time.
PART_ROWS = 20_000


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """``sizes`` (``source``, ``weight``, ``source_size``) with each source's ``target``.

    The sources share ``share`` times all sizes by weight. No target exceeds ``most`` times its
    source's size, and what it would exceed it by goes to the others by weight.
    """
    everything = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = everything.rowsBetween(Window.unboundedPreceding, -1), everything.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    # one row for each source: if all before it are at their limits, the words left for each unit of weight
    left = F.lit(share) * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = sizes.withColumn("limit", F.lit(most) * F.col("source_size")).withColumn("level", left / F.sum("weight").over(after))
    return levels.withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(whole))).drop("limit", "level")


def _round_part(part: pd.DataFrame) -> pd.DataFrame:
    """Decide all documents of a part but one at most. ``chance`` is 0 or 1 for the decided ones."""
    part = part.sort_values(["draw", "doc_id"], ignore_index=True)
    chance, size, coin = part["chance"].to_numpy(copy=True), part["size"].to_numpy(np.float64), part["coin"].to_numpy()
    open_row = -1
    for row in np.flatnonzero((chance > 0) & (chance < 1)):
        if size[row] == 0:  # it has no words to give
            chance[row] = float(coin[row] < chance[row])
        elif open_row < 0:
            open_row = row
        else:
            a, b = open_row, row
            ratio = size[b] / size[a]
            rise, fall = min(1 - chance[a], chance[b] * ratio), min(chance[a], (1 - chance[b]) * ratio)
            step = rise if coin[row] * (rise + fall) < fall else -fall
            full = (1 - chance[a] <= chance[b] * ratio) if step > 0 else (chance[a] <= (1 - chance[b]) * ratio)
            if full:  # the open document is decided, and this one goes on
                chance[a], chance[b] = float(step > 0), min(1.0, max(0.0, chance[b] - step / ratio))
                open_row = b if 0 < chance[b] < 1 else -1
            else:
                chance[a], chance[b] = min(1.0, max(0.0, chance[a] + step)), float(step < 0)
                open_row = a if 0 < chance[a] < 1 else -1
    return part.assign(chance=chance)


def _random(seed: int, level: int) -> dict[str, Column]:
    """A document's random numbers from 0 to 1 on a level: ``draw`` tells whom it meets, ``coin`` who
    gives. One number for both would favour those that come late in the order."""
    return {use: F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(level), F.lit(use)), F.lit(1 << 52)) / F.lit(float(1 << 52)) for use in ("draw", "coin")}


def mix_sources(documents: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target`` and ``copies`` for every row of ``documents`` (``doc_id``, ``source``, ``size``).

    ``weights`` has a positive ``weight`` for each ``source``; a null source is a source like any
    other, and one without a weight is left out of the mix. Null sizes count as 0. The same input
    and ``seed`` give the same mix, in any partitioning.
    """
    shared_dir(documents.sparkSession)  # checkpoints need a folder
    sized = documents.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    named = weights.select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight"))
    sources = totals.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    sources = source_targets(sources, share, most).withColumnRenamed("source", "of").checkpoint()
    parts = sources.agg(F.max(F.ceil(F.col("rows") / PART_ROWS))).head()[0] or 1

    average = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sized.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", F.floor(average).cast("int").alias("certain"),
        (average - F.floor(average)).alias("chance"), *(c.alias(use) for use, c in _random(seed, 0).items()),
        F.pmod(F.xxhash64("doc_id", F.lit("part")), F.ceil(F.col("rows") / PART_ROWS)).cast("int").alias("part"))
    done, level = None, 0
    while True:
        rounded = rows.groupBy("source", "part").applyInPandas(_round_part, rows.schema).checkpoint()
        if parts == 1:
            break
        decided = rounded.where("chance IN (0, 1)")
        done = decided if done is None else done.unionByName(decided)
        level, parts = level + 1, -(-parts // PART_ROWS)
        rows = rounded.where("chance > 0 AND chance < 1").withColumns({"part": F.floor(F.col("part") / PART_ROWS).cast("int"), **_random(seed, level)})
    # each source has one open document at most
    last = rounded.withColumn("chance", (_random(seed, level + 1)["coin"] < F.col("chance")).cast("double"))
    mixed = last if done is None else done.unionByName(last)
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("certain") + F.col("chance")).cast("int").alias("copies"))
