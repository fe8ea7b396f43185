"""Secrets in texts: known patterns, and literals assigned to sensitive names.

Besides searching for patterns, the scan reads source code and configuration for names that are given
literals: assignments and mappings, setters (``setPassword("...")``) and tags (``<password>...</password>``).
Strings may hold escapes or run over several lines. A literal belongs to every name it reaches, also
through other names, wherever those are defined (``password = k`` and ``k = "..."``). It is reported if
what its most sensitive name is worth, times how random it looks, reaches a threshold. A quoted literal
whose name leaves no doubt need not look random: it is reported unless it is very short or a placeholder.
"""

from __future__ import annotations

import bisect
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of findings, in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: What may stand between an operator and a string, and strings: over several lines or within one.
_GAP = r"(?:[ \t\r\n]|/\*[^*]*\*/)*+"
_STRING = r"""(?:\"{3}(.*?)\"{3}|'{3}(.*?)'{3}|"((?:[^"\\\n]++|\\.)*+)"|'((?:[^'\\\n]++|\\.)*+)')"""
#: A name, an operator, perhaps after the name's type, and a string or another name.
_ASSIGNMENT = re.compile(
    rf"""(?<![\w.-])([A-Za-z_][\w.-]*+)["']?[ \t]*+(:=|=>|(?::[ \t]*+[A-Za-z_][\w.]*+[ \t]*+)?=(?!=)|:)(?:{_GAP}{_STRING}|[ \t]*+([^\s"',;(){{}}\[\]]+))""",
    re.ASCII | re.DOTALL)
_SETTER = re.compile(rf"(?<!\w)((?:set|with)_?[A-Za-z]\w*+)\({_GAP}{_STRING}", re.ASCII | re.DOTALL)
_TAG = re.compile(r"<([A-Za-z_][\w.-]*+)(?:\s[^<>]*+)?>([^<>]++)</\1>", re.ASCII)
_OTHER_NAME = 7  # the group of an assignment's value that is no string

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

#: What the parts of a name are worth; a name is worth the sum, 1 at most.
NAME_PARTS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 1.0,
    "credential": 1.0, "credentials": 1.0, "apikey": 1.0, "key": 0.5, "auth": 0.5, "private": 0.5,
    "access": 0.5, "api": 0.5, "signing": 0.5, "encryption": 0.5,
}
#: Last parts of names that tell something about a secret rather than hold it.
ABOUT = frozenset(
    "count counts length size limit min max hint question prompt label title text name names type kind format field column "
    "url uri endpoint path file dir policy rule rules regex pattern expiry expires ttl age date time error message header prefix".split()
)
#: Bits that a literal holds by its letters' frequencies, from which on it counts as random.
RANDOM_BITS = 40.0
LEAST_SCORE = 0.7
#: Characters from which on a quoted literal of a name that is worth 1 is reported.
LEAST_LENGTH = 6

#: Words that stand where a secret is to be filled in, alone or with those of ``NAME_PARTS``.
PLACEHOLDER_WORDS = frozenset(
    "your my the a an some here goes enter insert change changeme replace replaceme me this with example sample dummy "
    "placeholder todo none null nil undefined unknown empty redacted hidden required optional string user".split()
)
_VARIABLE = re.compile(r"<[A-Za-z _.-]*>|\$\{[^{}]*\}|\{?\{[A-Za-z _.]*\}\}?|\$\([^()]*\)|\$[A-Z_][A-Z0-9_]*|%\(\w*\)[sd]|%[A-Za-z_]+%", re.ASCII)


def _name_worth(name: str) -> float:
    parts = [part.lower() for part in _NAME_PART.findall(name)]
    return 0.0 if not parts or parts[-1] in ABOUT else min(1.0, sum(NAME_PARTS.get(part, 0.0) for part in parts))


def _randomness(literal: str) -> float:
    """From 0 to 1, by the literal's entropy; words of letters alone count half."""
    counts = Counter(literal).values()
    bits = -sum(n * math.log2(n / len(literal)) for n in counts)
    return min(1.0, bits / RANDOM_BITS) * (0.5 if literal.isalpha() else 1.0)


def _is_placeholder(literal: str) -> bool:
    """Whether a literal is a variable, one character again and again, or says what is to stand there."""
    words = re.split(r"[\W_]+", literal.lower())
    return len(set(literal)) == 1 or bool(_VARIABLE.fullmatch(literal)) or any(words) and all(not w or w in PLACEHOLDER_WORDS or w in NAME_PARTS for w in words)


def _in_prose(text: str, start: int) -> bool:
    """Whether a name before a colon follows other words, as in a sentence."""
    line = text[text.rfind("\n", 0, start) + 1 : start].rstrip("\t \"'")
    return bool(line) and line[-1] not in "{,([;-"


def _given_values(text: str) -> Iterator[tuple[str, tuple[int, int], bool]]:
    """Names in the order of their text, the spans of what they are given, and whether it is quoted."""
    found = [(m, m.lastindex, m.lastindex != _OTHER_NAME) for m in _ASSIGNMENT.finditer(text) if m[2] != ":" or not _in_prose(text, m.start())]
    if "(" in text:
        found += [(m, m.lastindex, True) for m in _SETTER.finditer(text)]
    if "</" in text:
        found += [(m, 2, True) for m in _TAG.finditer(text)]
    for match, group, quoted in sorted(found, key=lambda x: x[0].start()):
        yield match[1], match.span(group), quoted


def _assigned_literals(text: str) -> Iterator[tuple[int, int]]:
    """Where the literals stand that sensitive names are given."""
    given = list(_given_values(text))
    definitions: dict[str, list[int]] = {}
    for place, (name, _, _) in enumerate(given):
        definitions.setdefault(name, []).append(place)
    worth: dict[int, float] = {}
    for place, (name, _, _) in enumerate(given):
        value, seen = _name_worth(name), set()
        # follow other names to what they were last given before, or else are given first
        while value and place not in seen:
            seen.add(place)
            (start, end), quoted = given[place][1:]
            known = definitions.get(text[start:end]) if not quoted else None
            if known:
                before = bisect.bisect_left(known, place)
                place = known[max(0, before - 1)]
        worth[place] = max(worth.get(place, 0.0), value)
    for place, value in worth.items():
        (start, end), quoted = given[place][1:]
        if not value or start == end:
            continue
        literal = text[start:end]
        if value == 1 and quoted:
            reported = len(literal) >= LEAST_LENGTH and not _is_placeholder(literal)
        else:
            reported = value * _randomness(literal) >= LEAST_SCORE
        if reported:
            yield start, end


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each finding, in characters, by start and then in order of ``KINDS``."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text or "(" in text or "</" in text:
        found += [("literal", *span) for span in _assigned_literals(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def scan(documents: DataFrame, output: str = "secrets") -> DataFrame:
    """The documents with the secrets of their whole ``text`` in column ``output``, an array of
    structs ``kind``, ``start``, ``end`` (characters from 0, end exclusive).

    Null and empty texts have none. An existing column named ``output`` is replaced.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = (find_secrets(t.as_py() or "") for t in texts)
            yield pa.array([[dict(zip(("kind", "start", "end"), x)) for x in row] for row in found], kind)

    return documents.withColumn(output, secrets("text"))


def redact(documents: DataFrame, mark: str = "[redacted]") -> DataFrame:
    """The documents with ``mark`` in place of each secret in ``text``; secrets that touch or overlap
    share one. Texts without secrets, null and empty ones stay as they are."""

    @F.arrow_udf("string")
    def redacted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([None if t is None else _redacted(t, mark) for t in texts.to_pylist()], pa.string())

    return documents.withColumn("text", redacted("text"))


def _redacted(text: str, mark: str) -> str:
    parts, done = [], -1
    for _, start, end in find_secrets(text):
        if start > done:
            parts += [text[max(done, 0) : start], mark]
        done = max(done, end)
    return "".join([*parts, text[max(done, 0) :]])
