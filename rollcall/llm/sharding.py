"""Shards of near equal size that keep linked documents together: balanced label propagation.

Every document starts in a random shard. Copies, documents of one group, then move to the shard where
most of their group is, as long as its quota lasts; those turned away ask for the next one. From there on
a group moves as a whole. If links between documents are given, groups and linked documents move on, round
by round, to the shard that most of their links lead to. Shards take in as much as they give away to each
other, and what they have room for. Documents without links fill the shards up at the end.

Groups that fill a good part of a shard can't be moved about. They are placed before all others, the
largest first, and one is split only if no shard has room for all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.session import shared_dir, stored

#: By what part of its size a shard may grow to keep a group whole. Groups up to this size are small.
SLACK = 0.01
#: Parts of a shard in which rows are numbered and sizes are summed in parallel.
PARTS = 1024
#: How often copies that a full shard turned away ask for another one, before they go where there is room.
REQUESTS = 3


def _draw(*salt: object) -> Column:
    """A random number from 0 to 1 for a document."""
    return F.pmod(F.xxhash64("doc_id", *map(F.lit, salt)), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _running(rows: DataFrame, amount: Column, within: list[str]) -> DataFrame:
    """``rows`` with ``before``: the sum of ``amount`` over the rows before each, in order of ``part``
    and then at random. Only the parts' sums meet in one place."""
    sums = rows.groupBy(*within, "part").agg(F.sum(amount).alias("sum"))
    earlier = Window.partitionBy(*within).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*within, "part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start"))
    if len(within) < 2:  # at most PARTS rows for each shard or split group
        sums = F.broadcast(sums)
    own = Window.partitionBy(*within, "part").orderBy(_draw("order"), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(sums, [*within, "part"]).withColumn("before", F.col("start") + F.coalesce(F.sum(amount).over(own), F.lit(0))).drop("start")


def _dealt(rows: DataFrame, rooms: list[float]) -> DataFrame:
    """``rows`` with ``shard``: dealt whole, at random, so that shards fill in proportion to ``rooms``."""
    place, scale = F.lit(len(rooms) - 1), (rows.agg(F.sum("size")).head()[0] or 0) / (sum(rooms) or 1)
    for shard in reversed(range(len(rooms) - 1)):
        place = F.when(F.col("before") + F.col("size") / 2 < sum(rooms[: shard + 1]) * scale, F.lit(shard)).otherwise(place)
    return _running(rows, F.col("size"), []).withColumn("shard", place).drop("before")


def _pieces(sizes: list[int], rooms: list[float], slack: float) -> tuple[list[list[tuple[int, float]]], list[float]]:
    """The shards that groups of falling ``sizes`` go to, each with the sum of the pieces up to its own,
    and the rooms that remain. Groups that fit nowhere are split last, into as large pieces as fit."""
    packed = []
    for choose in (max, min):  # the emptiest shard, or the fullest that will do: either may split less
        left, placed = list(rooms), []
        for size in sizes:
            fitting = [shard for shard, room in enumerate(left) if size <= room + slack]
            placed.append([(choose(fitting, key=left.__getitem__), float(size))] if fitting else [])
            if fitting:
                left[placed[-1][0][0]] -= size
        packed.append((sum(size for size, found in zip(sizes, placed) if not found), placed, left))
    _, placed, left = min(packed, key=lambda x: x[0])
    for size, found in zip(sizes, placed):
        done = size if found else 0.0
        while done < size:
            shard = max(range(len(left)), key=left.__getitem__)
            piece = size - done if size - done <= left[shard] + slack or left[shard] <= 0 else left[shard]
            done, left[shard] = min(size, done + piece), left[shard] - piece
            found.append((shard, float(done)))
    return placed, left


def _of_shard(values: list[float], shard: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), shard + 1)


def _gathered(groups: DataFrame, rooms: list[float]) -> DataFrame:
    """``groups`` with the ``shard`` where their members meet: one of those in ``starts``, the
    heaviest first, that still has room."""
    settled, rooms = [], list(rooms)
    for _ in range(REQUESTS):
        fitting = F.filter("starts", lambda s: _of_shard(rooms, s["shard"]) > F.col("size") / 2)
        asking = groups.withColumn("shard", F.get(fitting, F.lit(0))["shard"])
        queue = _running(asking.where("shard IS NOT NULL"), F.col("size"), ["shard"])
        queue = queue.withColumn("fits", F.col("before") + F.col("size") / 2 < _of_shard(rooms, F.col("shard"))).drop("before").checkpoint()
        settled.append(queue.where("fits").drop("fits", "starts"))
        for load in settled[-1].groupBy("shard").agg(F.sum("size").alias("size")).collect():
            rooms[load["shard"]] -= load["size"]
        groups = queue.where("NOT fits").drop("fits", "shard").unionByName(asking.where("shard IS NULL").drop("shard")).checkpoint()
        if groups.isEmpty():
            break
    placed = _dealt(groups.drop("starts"), [max(0.0, room) for room in rooms])
    for part in settled:
        placed = placed.unionByName(part)
    return placed


def _attracted(units: DataFrame, ties: DataFrame, rooms: list[float], slack: float, rounds: int) -> DataFrame:
    """``units`` after moving to the shards that most of their ``ties`` (``unit``, ``other``, ``weight``)
    lead to. Units whose ``fixed`` is true attract others but stay."""
    for turn in range(rounds):
        places = units.select(F.col("unit").alias("other"), "shard")
        votes = ties.join(places, "other").groupBy("unit", "shard").agg(F.sum("weight").alias("votes"))
        here = F.sum(F.when(F.col("shard") == F.col("was"), F.col("votes")).otherwise(0)).alias("here")
        best = F.max(F.struct("votes", F.xxhash64("unit", "shard"), "shard")).alias("best")
        free = units.where("NOT fixed").withColumnRenamed("shard", "was")
        asking = votes.join(free, "unit").groupBy("unit", "was", "size", "doc_id", "part").agg(here, best)
        # only half of them may move in a round, or linked units would keep changing places
        asking = asking.where((F.col("best.votes") > F.col("here")) & (_draw("turn", turn) < 0.5))
        asking = stored(asking.select("unit", "was", "size", "doc_id", "part", "best.shard"), "asking")

        loads = {r["shard"]: r["size"] for r in units.where("NOT fixed").groupBy("shard").agg(F.sum("size").alias("size")).collect()}
        room = _of_shard([max(0.0, r + slack - loads.get(shard, 0)) for shard, r in enumerate(rooms)], F.col("shard"))
        flows = asking.groupBy("was", "shard").agg(F.sum("size").alias("flow"))
        back = flows.select(F.col("was").alias("shard"), F.col("shard").alias("was"), F.col("flow").alias("back"))
        swapped = F.least("flow", F.coalesce("back", F.lit(0)))
        over = F.col("flow") - swapped
        all_over = F.sum(over).over(Window.partitionBy("shard"))  # a row for each pair of shards
        quota = swapped + F.when(all_over > 0, F.least(over, room * over / all_over)).otherwise(0)
        quotas = flows.join(back, ["was", "shard"], "left").select("was", "shard", quota.alias("quota"))
        moved = _running(asking, F.col("size"), ["was", "shard"]).join(quotas, ["was", "shard"])
        moved = stored(moved.where(F.col("before") + F.col("size") <= F.col("quota")).select("unit", F.col("shard").alias("into")), "moved")
        if moved.isEmpty():
            break
        units = stored(units.join(moved, "unit", "left").withColumn("shard", F.coalesce("into", "shard")).drop("into"), "units")
    return units


def shard_documents(documents: DataFrame, shards: int, links: DataFrame | None = None, rounds: int = 8) -> DataFrame:
    """``documents`` (``doc_id``, ``size``, ``group`` and any others) with ``shard``, from 0, and
    ``slot``, which numbers a shard's rows from 0 without gaps.

    Rows of equal ``group`` stay together; a null group links nothing. Null sizes count as 0. A group
    is split only if it is larger than the room of every shard. ``links`` (``src``, ``dst``) may name
    pairs of ``doc_id`` that should share a shard, in any direction; repeated links weigh more. As few
    as possible are cut in ``rounds`` rounds. Links with a null or unknown end, or from a document to itself,
    count for nothing, and a split group attracts nothing. Existing columns ``shard`` and ``slot`` are
    replaced. The same rows get the same shards in any partitioning.
    """
    spark = documents.sparkSession
    shared_dir(spark)  # checkpoints need a folder
    part = F.floor(_draw("part") * PARTS).cast("int")
    # other columns travel as one, so that their names don't matter
    others = [c for c in documents.columns if c not in ("doc_id", "size", "group", "shard", "slot")]
    rows = documents.select("doc_id", F.coalesce("size", F.lit(0)).cast("long").alias("size"), "group", F.struct(*others).alias("others"), part.alias("part"))
    linked = F.lit(False)
    if links is not None:
        both_ways = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
        links = stored(links.where("src <> dst").select(F.inline(both_ways)), "links")
        rows = rows.join(links.select(F.col("src").alias("doc_id"), F.lit(True).alias("linked")).distinct(), "doc_id", "left")
        linked = F.coalesce("linked", F.lit(False))
    # what moves as a whole: a group, or a linked document without one
    own = F.when(F.col("group").isNull() & linked, F.col("doc_id"))
    unit = F.when(F.col("group").isNotNull() | linked, F.struct("group", own.alias("own")))
    rows = rows.select("doc_id", "size", "group", "others", "part", unit.alias("unit"), linked.alias("linked")).checkpoint()
    full = (rows.agg(F.sum("size")).head()[0] or 0) / shards

    begun = rows.where("unit IS NOT NULL").groupBy("unit", F.floor(_draw("start") * shards).cast("int").alias("shard")).agg(
        F.count("*").alias("members"), F.sum("size").alias("size"), F.min("doc_id").alias("doc_id"), F.max("linked").alias("linked"))
    groups = begun.groupBy("unit").agg(
        F.sum("members").alias("members"), F.sum("size").alias("size"), F.min("doc_id").alias("doc_id"), F.max("linked").alias("linked"),
        F.sort_array(F.collect_list(F.struct("size", F.xxhash64("unit", "shard").alias("draw"), "shard")), asc=False).alias("starts"))  # at most one for each shard
    groups = groups.where("members > 1 OR linked").drop("members", "linked").withColumn("part", part).checkpoint()

    # at most shards / SLACK groups
    large = groups.where(F.col("size") > SLACK * full).orderBy(F.desc("size"), F.xxhash64("unit")).select("unit", "size").collect()
    pieces, rooms = _pieces([g["size"] for g in large], [full] * shards, SLACK * full)
    kind = T.StructType([groups.schema["unit"], *T.StructType.fromDDL("pieces array<struct<shard: int, upto: double>>")])
    placed = spark.createDataFrame([(g["unit"], found) for g, found in zip(large, pieces)], kind)
    small = _gathered(groups.where(F.col("size") <= SLACK * full), [max(0.0, room) for room in rooms]).checkpoint()
    if links is not None:
        fixed = groups.drop("starts").join(F.broadcast(placed), "unit").where("size(pieces) = 1")
        fixed = fixed.withColumn("shard", F.col("pieces")[0]["shard"]).drop("pieces").withColumn("fixed", F.lit(True))
        units = stored(small.withColumn("fixed", F.lit(False)).unionByName(fixed), "units")
        ends = rows.where("linked").select("doc_id", "unit")
        ties = links.join(ends.withColumnRenamed("doc_id", "src"), "src").join(ends.toDF("dst", "other"), "dst").where("unit <> other")
        ties = stored(ties.groupBy("unit", "other").agg(F.count("*").alias("weight")), "ties")
        small = _attracted(units, ties, rooms, SLACK * full, rounds).where("NOT fixed")
    for load in small.groupBy("shard").agg(F.sum("size").alias("size")).collect():
        rooms[load["shard"]] -= load["size"]

    tied = rows.where("unit IS NOT NULL").join(F.broadcast(placed), "unit", "left")
    whole = tied.where("size(pieces) = 1").withColumn("shard", F.col("pieces")[0]["shard"])
    split = _running(tied.where("size(pieces) > 1"), F.col("size"), ["unit"])
    split = split.withColumn("shard", F.expr("coalesce(get(filter(pieces, p -> p.upto > before + size / 2), 0), element_at(pieces, -1)).shard")).drop("before")
    single = tied.where("pieces IS NULL").join(small.select("unit", "shard"), "unit", "left").unionByName(rows.where("unit IS NULL"), allowMissingColumns=True)
    linked_rows = whole.unionByName(split).unionByName(single).drop("pieces", "unit", "linked").checkpoint()

    free = _dealt(linked_rows.where("shard IS NULL").drop("shard"), [max(0.0, room) for room in rooms])
    sharded = linked_rows.where("shard IS NOT NULL").unionByName(free).checkpoint()
    numbered = _running(sharded, F.lit(1), ["shard"]).withColumnRenamed("before", "slot")
    return numbered.select("doc_id", "size", "group", "others.*", "shard", "slot")
