"""Repairing the structure of chats at the least cost.

A sound chat has an optional system turn, then pairs of a user and an assistant turn. Turns may be
kept, given another role or deleted, and empty turns may be inserted; each edit has a price. Places
between turns and the role that came last form a lattice, edits are its arcs, and the cheapest repair
is a shortest path.

The path is found by auction. Every node bears a price, no higher than any arc's cost plus the price
at its end. A path grows along arcs that meet this bound exactly; where none does, the last node's
price rises to the bound and the path shrinks by that node. Once it has come through, the prices tell
which arcs are tight, and all cheapest repairs run along tight arcs. The alphabetically least of them
is chosen.

Long chats are handled from their end in blocks of turns, each with the next one's prices at its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.session import stored

RELABEL, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5

#: One letter for each turn: the initial of its role (x: another role), in capitals if the text breaks
#: off, or a digit in the same order if the turn must go.
SOUND, TRUNCATED, SPOILT = "suax", "SUAX", "1234"
_END = "."

#: What came last in the repaired chat: nothing, or a turn of that role.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)

BLOCK_TURNS = 16

#: An arc: the edit, its cost, whether it goes past the turn, and the state that it leads to.
Arc = tuple[str, int, int, int]


def _arcs(turn: str, state: int) -> list[Arc]:
    """The edits that are possible before or at a turn, in order of their names: D(elete), I(nsert),
    K(eep) and R(elabel). Where the edit gives a turn its role, its name is that role's letter, small
    for inserted turns and capital for others."""
    due, role = (ASSISTANT, "a") if state == USER else (USER, "u")
    insert = (role, INSERT, 0, due)
    if turn == _END:
        return [insert] + [("", 0, 1, state)] * (state in (NOTHING, ASSISTANT))
    arcs = [("D", DELETE, 1, state), insert]
    if turn in SPOILT:
        return arcs
    cost = KEEP_TRUNCATED if turn in TRUNCATED else 0
    if turn.lower() == "s" and state == NOTHING:
        arcs.append(("K", cost, 1, SYSTEM))
    if turn.lower() == role:
        return [*arcs, ("K", cost, 1, due)]
    return [*arcs, (role.upper(), cost + RELABEL, 1, due)]


_ARCS = {turn: [_arcs(turn, state) for state in range(4)] for turn in SOUND + TRUNCATED + SPOILT + _END}


def _auction(turns: str, after: list[int]) -> list[int]:
    """Prices of all nodes of a block, four for each turn and the four of ``after`` at the end. Those
    of the first four are the costs from there on."""
    goal = 4 * len(turns)
    prices = [min(after)] * goal + after
    for start in range(4):
        path = [start]
        while path[-1] < goal:
            node = path[-1]
            place = node >> 2
            bound, ahead = min((cost + prices[4 * (place + step) + to], 4 * (place + step) + to) for _, cost, step, to in _ARCS[turns[place]][node & 3])
            if prices[node] < bound:
                prices[node] = bound
                if len(path) > 1:
                    path.pop()
            else:
                path.append(ahead)
    return prices


def _trace(turns: str, prices: list[int], state: int) -> tuple[str, int]:
    """The alphabetically least edits along tight arcs through a block, and the state at its end."""
    path, edits, closed = [state], [""], set()
    while path[-1] < 4 * len(turns):
        node = path[-1]
        place = node >> 2
        for edit, cost, step, to in _ARCS[turns[place]][node & 3]:
            ahead = 4 * (place + step) + to
            if prices[node] == cost + prices[ahead] and ahead not in closed:
                path.append(ahead)
                edits.append(edit)
                break
        else:
            closed.add(path.pop())  # tight arcs may end where the auction did not raise prices
            edits.pop()
    return "".join(edits), path[-1] & 3


def cheapest_repair(turns: str) -> tuple[int, str]:
    """The least cost of repairing a chat, given by a letter for each turn, and the edits."""
    turns += _END
    starts, after, blocks = range(0, len(turns), BLOCK_TURNS), [0] * 4, []
    for start in reversed(starts):
        blocks.append(_auction(turns[start : start + BLOCK_TURNS], after))
        after = blocks[-1][:4]
    state, edits = NOTHING, []
    for start in starts:
        found, state = _trace(turns[start : start + BLOCK_TURNS], blocks.pop(), state)
        edits.append(found)
    return after[NOTHING], "".join(edits)


@F.arrow_udf(T.StructType([T.StructField("cost", T.LongType()), T.StructField("edits", T.StringType())]))
def _repair(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for chats in batches:
        found = [cheapest_repair(turns) for turns in chats.to_pylist()]
        yield pa.StructArray.from_arrays([pa.array([c for c, _ in found], pa.int64()), pa.array([e for _, e in found], pa.string())], names=["cost", "edits"])


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns (``conv_id``, ``turn``, ``role``, ``text``) in the order of their chats, each with its
    ``fault``, the first that holds: ``blank``, ``duplicate`` (the chat had this role and text before),
    ``truncated`` (its last character that is no white space is none of ``.!?``) or null.

    ``place`` grows along each chat, by one within a ``piece``: a long chat may have several. Turns of
    one number follow each other by role and text, those without one come first. Null roles and texts
    count as empty. Turns of no chat (null ``conv_id``) are left out.
    """
    filled = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    # sorted over all tasks, so that a long chat is cut into pieces; stored, as another run might cut elsewhere
    ordered = stored(filled.orderBy("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()), "turns")
    firsts = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    solid = F.rtrim(F.col("text"), F.lit("\t\n\x0b\x0c\r "))
    fault = (F.when(solid == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), "truncated"))
    # by place, which no two turns share, rather than by texts that many may have
    checked = ordered.select("place", "text", *(c for c in ordered.columns if c not in ("place", "text"))).join(firsts, "place", "left")
    return checked.select("conv_id", F.shiftright("place", 33).alias("piece"), "place", "turn", "role", "text", fault.alias("fault"))


def find_repairs(ordered: DataFrame) -> DataFrame:
    """For each chat of ``ordered_turns``: ``initials`` of its turns' roles (x: none of system, user and
    assistant), the ``cost`` of the cheapest repair and its ``edits``.

    Edits have a letter each: K(eep), D(elete), U and A for a turn that becomes the user's or the
    assistant's, u and a for empty turns that are inserted. ``audit`` has I for both of the latter and R
    for both of the former; of all cheapest repairs, it is the first in ASCII order.
    """
    role = F.instr(F.lit(SOUND[:3]), F.substring("role", 1, 1))
    role = F.when((role == 0) | (F.col("role") == ""), len(SOUND)).otherwise(role)
    letters = F.when(F.col("fault") == "truncated", TRUNCATED).when(F.col("fault").isNotNull(), SPOILT).otherwise(SOUND)
    letter = F.substring(letters, role, F.lit(1))
    # a letter for each turn is gathered, first by piece
    pieces = ordered.select("conv_id", "piece", "place", letter.alias("letter")).groupBy("conv_id", "piece").agg(F.expr("listagg(letter) WITHIN GROUP (ORDER BY place)").alias("letters"))
    chats = pieces.groupBy("conv_id").agg(F.expr("listagg(letters) WITHIN GROUP (ORDER BY piece)").alias("turns"))
    initials = F.translate("turns", TRUNCATED + SPOILT, SOUND * 2)
    repaired = chats.withColumn("repair", _repair("turns"))
    return repaired.select("conv_id", initials.alias("initials"), "repair.cost", "repair.edits", F.translate("repair.edits", "uaUA", "IIRR").alias("audit"))


def repaired_turns(ordered: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired chats: ``conv_id``, ``place`` and ``step``, which order them, ``turn``
    (null if inserted), ``role`` and ``text``."""
    pieces = ordered.groupBy("conv_id", "piece").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = ordered.join(pieces, ["conv_id", "piece"]).withColumn("number", F.col("place") - F.col("first") + F.col("before"))
    # each turn's own edit with the insertions before it, and after the last turn
    steps = repairs.select("conv_id", F.posexplode(F.regexp_extract_all("edits", F.lit("[ua]*[KDUA](?:[ua]+$)?"), F.lit(0))).alias("number", "steps"))
    edits = numbered.join(steps.withColumn("number", F.col("number").cast("long")), ["conv_id", "number"])
    edits = edits.select("*", F.posexplode(F.split("steps", "(?!^)(?!$)")).alias("step", "edit")).where("edit <> 'D'")
    added = F.col("edit").isin("u", "a")
    role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    return edits.select("conv_id", "place", "step", F.when(~added, F.col("turn")).alias("turn"), role.alias("role"), F.when(added, "").otherwise(F.col("text")).alias("text"))
