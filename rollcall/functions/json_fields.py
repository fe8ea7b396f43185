"""Reading fields of JSON text with their JSON types checked.

Text is parsed once into a ``VARIANT`` with ``try_parse_json`` (null when the text is not
valid JSON). Fields are then read by path: ``json_kind`` names the JSON type a field holds
(``BIGINT`` for any integer that fits 64 bits, ``STRING``, ``DECIMAL(p,s)`` or ``DOUBLE``
for other numbers, ``OBJECT<...>``, ``ARRAY<...>``, ``VOID`` for JSON null, SQL null when
absent). ``from_json`` cannot make that distinction: it coerces numbers to text and
returns partial rows on a type mismatch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON whitespace, as trimmed before checking that a text is a single object.
JSON_BLANKS = " \t\r\n"

INTEGER = "BIGINT"
TEXT = "STRING"
NULL = "VOID"


def parse(text: Column) -> Column:
    """The text as a VARIANT, or null when it is not one valid JSON value.

    The parser stops at the end of the first value, so the text is parsed inside another
    object: what follows it there is only found if nothing else follows the value.
    """
    def whole(outer: Column) -> Column:
        complete = F.variant_get(outer, "$.complete", "boolean") & F.variant_get(outer, "$.text[1]", "variant").isNull()
        return F.when(complete, F.variant_get(outer, "$.text[0]", "variant"))

    return F.get(F.transform(F.array(_wrapped(text)), whole), F.lit(0))


def parse_fields(text: Column, types: dict[str, str]) -> Column:
    """Fields of a text that is one valid JSON object, as a struct nested like their paths; null for
    any other text. ``types`` gives the SQL type of each path.

    All fields are read in one pass over the parsed text, without a VARIANT of the whole object. A field
    is null when it is absent or not castable, as with ``field``.
    """
    outer = F.try_variant_get(_wrapped(text), "$", f"struct<text:array<{_struct_type(types)}>,complete:boolean>")

    def whole(outer: Column) -> Column:
        return F.when(outer["complete"] & (F.size(outer["text"]) == 1), outer["text"][0])

    return F.get(F.transform(F.array(outer), whole), F.lit(0))


def _struct_type(types: dict[str, str]) -> str:
    inner: dict[str, dict[str, str]] = {}
    for path, sql_type in types.items():
        name, _, rest = path.removeprefix("$.").partition(".")
        inner.setdefault(name, {})[rest] = sql_type
    fields = [f"`{name}`:{below[''] if '' in below else _struct_type(below)}" for name, below in inner.items()]
    return f"struct<{','.join(fields)}>"


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit('{"text":['), text, F.lit('],"complete":true}')))


def _in_braces(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(JSON_BLANKS))
    return F.startswith(trimmed, F.lit("{")) & F.endswith(trimmed, F.lit("}"))


def is_single_object(text: Column, parsed: Column) -> Column:
    """True when the text parsed and is one JSON object with nothing after it."""
    return parsed.isNotNull() & _in_braces(text)


def is_one_object(text: Column) -> Column:
    """True when the text is one JSON object with nothing after it, from its tokens alone.

    A reader stops at the end of the value it was asked for, so the text is put where something must
    follow it: in a list and in an object. Whatever a text may hold after its first value fits one of
    them at most.
    """
    in_list = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    in_object = F.get_json_object(F.concat(F.lit('{"text":'), text, F.lit(',"end":0}')), "$.end") == "0"
    return F.coalesce(_in_braces(text) & in_list & in_object, F.lit(False))


def json_kind(parsed: Column, path: str) -> Column:
    """The JSON type held at ``path``; null when the path is absent."""
    return F.schema_of_variant(F.variant_get(parsed, path, "variant"))


def is_absent_or_null(kind: Column) -> Column:
    return kind.isNull() | (kind == F.lit(NULL))


def is_container(kind: Column) -> Column:
    return F.startswith(kind, F.lit("OBJECT")) | F.startswith(kind, F.lit("ARRAY"))


def field(parsed: Column, path: str, sql_type: str) -> Column:
    """The value at ``path`` cast to ``sql_type``; null when absent or not castable."""
    return F.try_variant_get(parsed, path, sql_type)


def text_field(text: Column, value: Column, path: str) -> Column:
    """The field at ``path`` as text, from its VARIANT ``value``. Scalars give their value; an object
    or array gives its compact JSON text with keys in written order (a VARIANT would sort them)."""
    return F.when(is_container(F.schema_of_variant(value)), F.get_json_object(text, path)).otherwise(
        field(value, "$", "string")
    )
