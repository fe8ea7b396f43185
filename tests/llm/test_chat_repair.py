"""Repairs of chats against an exhaustive search. The chats here are made up for the tests."""

from __future__ import annotations

import heapq
import random

from rollcall.llm import chat_repair

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}


def search(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, edits and result of the cheapest repair of (role, text, fault) rows, by trying all in
    order of cost and name."""
    ahead, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, place, last, out = heapq.heappop(ahead)
        if (place, last) in seen:
            continue
        seen.add((place, last))
        if place == len(turns) and last in ("", "a"):
            return cost, edits, list(out)
        due = "a" if last == "u" else "u"
        heapq.heappush(ahead, (cost + 5, edits + "I", place, due, (*out, (ROLES[due], ""))))
        if place == len(turns):
            continue
        role, text, fault = turns[place]
        heapq.heappush(ahead, (cost + 2, edits + "D", place + 1, last, out))
        if fault in ("blank", "duplicate"):
            continue
        cost += 5 * (fault == "truncated")
        if role[:1] == due or (role[:1] == "s" and last == ""):
            heapq.heappush(ahead, (cost, edits + "K", place + 1, role[0], (*out, (role, text))))
        heapq.heappush(ahead, (cost + 1, edits + "R", place + 1, due, (*out, (ROLES[due], text))))


def test_auction_finds_the_cheapest_and_least_edits():
    rng = random.Random(4)
    for _ in range(1500):
        letters = "".join(rng.choices("ssuuuaaaxSUAX1234", k=rng.randrange(50)))
        rows = [(ROLES["suax"[int(c) - 1]] if c.isdigit() else ROLES[c.lower()], "", "blank" if c.isdigit() else "truncated" if c.isupper() else None) for c in letters]
        cost, edits = chat_repair.cheapest_repair(letters)
        assert (cost, edits.translate(str.maketrans("uaUA", "IIRR"))) == search(rows)[:2], letters


def repaired(spark, rows):
    ordered = chat_repair.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string"))
    repairs = chat_repair.find_repairs(ordered)
    found = {r.conv_id: (r.cost, r.audit, []) for r in repairs.collect()}
    for r in sorted(chat_repair.repaired_turns(ordered, repairs).collect(), key=lambda r: (r.conv_id, r.place, r.step)):
        found[r.conv_id][2].append((r.role, r.text))
    return {r.place: r.fault for r in ordered.collect()}, found


def test_whole_repairs_of_odd_chats(spark):
    rng, rows, want = random.Random(5), [], {}
    texts = ["Yes.", "No!", "why?", "breaks off", " ", "", None, "Ends. \n", "é.", "…"]
    for conv in range(120):
        chat = [(rng.choice([None, *range(6)]), rng.choice([*ROLES.values(), None, "", "user"]), rng.choice(texts)) for _ in range(rng.randrange(1, 12))]
        rows += [(conv, *turn, "own") for turn in chat]
        filled = [(turn, role or "", text or "") for turn, role, text in chat]
        filled.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        seen, marked = set(), []
        for _, role, text in filled:
            solid = text.strip("\t\n\x0b\x0c\r ")
            marked.append((role, text, "blank" if not solid else "duplicate" if (role, text) in seen else None if solid[-1] in ".!?" else "truncated"))
            seen.add((role, text))
        want[conv] = search(marked)
    rows += [(None, 0, "user", "Of no chat.", "own")]
    rng.shuffle(rows)
    assert repaired(spark, rows)[1] == want


def test_long_chat_in_pieces(spark):
    """A chat that is sorted over several tasks is repaired as a whole."""
    rows = [(1, i, "user" if i % 2 else "assistant", f"Turn {i}.", None) for i in range(3000)]
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    try:
        places, found = repaired(spark, rows)
    finally:
        spark.conf.unset(merge)
    assert len({place >> 33 for place in places}) > 1
    assert found[1][:2] == (4, "D" + "K" * 2998 + "D") and found[1][2] == [(r[2], r[3]) for r in rows[1:-1]]


def test_no_turns(spark):
    assert repaired(spark, []) == ({}, {})
