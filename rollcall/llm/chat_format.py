"""Chat transcripts as training texts.

A template declares how turns are marked, which role may follow which, and which roles' texts count
for the loss. Roles are checked by a finite-state machine over the turns. Each conversation becomes
a list of text segments with a loss flag, which joined make up the formatted text. Control strings
inside texts are escaped, so that a text cannot end its own turn and the turns can be read back.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, and the state machine over roles. Both marks begin with ``<|``."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    #: The roles that may follow a role; ``""`` stands for the beginning.
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    #: The roles that a conversation may end with.
    last: tuple[str, ...] = ("assistant",)
    trained: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    """One backslash more wherever ``<``, any backslashes and ``|`` stand, which leaves no ``<|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``conv_id``, ``n_turns``, ``valid``, ``segments`` (``text``, ``loss``) and ``formatted`` of each
    conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns go by ``turn``, null first, and by role and text where it is the same; repeated rows are
    repeated turns. Null roles and texts are empty. A conversation whose roles break the order is
    formatted like any other, but not ``valid``. Rows without ``conv_id`` make up one conversation.
    """
    allowed = F.array(*(F.lit(f"{a}>{b}") for a, following in template.follows.items() for b in following))
    one = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("turns"))

    def step(state: Column, turn: Column) -> Column:
        """The role reached, or null for good once a role is out of order."""
        return F.when(F.array_contains(allowed, F.concat(state, F.lit(">"), turn["role"])), turn["role"])

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.start), turn["role"], F.lit("\n"))
        return F.array(segment(head, F.lit(False)), segment(escape(turn["text"]), turn["role"].isin(*template.trained)),
                       segment(F.lit(template.end), F.lit(False)))

    state = F.aggregate("turns", F.lit(""), step)
    chats = chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.coalesce(state.isin(*template.last), F.lit(False)).alias("valid"),
                         F.flatten(F.transform("turns", segments)).alias("segments"))
    return chats.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (``role``, ``text``) of a formatted text."""
    ends = F.split(formatted, rf"\Q{template.end}\E", -1)

    def turn(part: Column) -> Column:
        body = F.substring(part, F.lit(len(template.start) + 1), F.length(part))
        role = F.substring_index(body, "\n", 1)
        return F.struct(role.alias("role"), unescape(F.substring(body, F.length(role) + 2, F.length(body))).alias("text"))

    return F.transform(F.slice(ends, 1, F.size(ends) - 1), turn)
