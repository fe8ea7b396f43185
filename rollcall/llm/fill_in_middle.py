"""Texts rearranged so that a model learns to fill in their middle.

A text is cut in two places into prefix, middle and suffix. The middle goes to the end, behind marks
that say which part is which, in the order prefix, suffix, middle or suffix, prefix, middle. Some
texts stay as they are.

The cuts fall between whole units: characters, words or lines. A wavelet matrix over the classes of
a text's bytes counts the units and finds where the chosen one ends, so texts are not decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.hashing import text_slices
from rollcall.llm.texts import free_name
from rollcall.llm.wavelet import UNITS, WaveletMatrix, byte_classes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@dataclass(frozen=True)
class Recipe:
    """How texts are rearranged: the units they are cut between, and the shares, in per cent, of texts
    that stay plain and of the others that begin with their suffix. ``seed`` changes all choices."""

    unit: str = "character"
    plain_percent: int = 10
    suffix_first_percent: int = 20
    seed: int = 1


def choices(seed: int, doc_id: Column) -> list[Column]:
    """Four numbers below 2**32 that ``seed`` and ``doc_id`` alone decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, start, 8), 16, 10).cast("long") for start in (1, 9, 17, 25)]


def _cuts(unit: str):
    """An Arrow function from texts and two numbers each to the number of their units, and to the
    characters of prefix and middle. The numbers count modulo the places where a text can be cut."""
    kinds, characters = UNITS[unit], UNITS["character"]

    def cut(texts: pa.Array, *numbers: np.ndarray) -> list[np.ndarray]:
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        starts = ends - sizes
        data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
        matrix = WaveletMatrix(byte_classes(data, starts))
        before = matrix.count(kinds, starts)
        units = matrix.count(kinds, ends) - before
        first, second = (n % (units + 1) for n in numbers)
        places = [matrix.last_with(kinds, before + n, starts, ends) for n in (np.minimum(first, second), np.maximum(first, second))]
        counted = [matrix.count(characters, p) for p in (starts, *places)]
        return [units, counted[1] - counted[0], counted[2] - counted[1]]

    @F.arrow_udf("units long, prefix long, middle long")
    def cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, *numbers in batches:
            numbers, done, found = [n.to_numpy(zero_copy_only=False) for n in numbers], 0, [[np.zeros(0, np.int64)] * 3]
            for part in text_slices(texts):
                found.append(cut(part, *(n[done : done + len(part)] for n in numbers)))
                done += len(part)
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)], names=["units", "prefix", "middle"])

    return cuts


def fill_in_middle(documents: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """``documents`` with what became of their ``text`` in column ``rearranged``: a struct of its
    number of ``units``, the ``form`` (``plain``, ``psm`` or ``spm``), the characters of ``prefix``
    and ``middle`` (null if plain) and the new ``text``.

    ``doc_id`` decides the cuts and the form, so reruns agree and rows that share an id and a text are
    treated alike; a null id counts as an empty one. Null texts count as empty. Empty texts, and those
    that hold one of the marks, stay plain. White space before the first word belongs to what precedes
    it. An existing column named ``rearranged`` is replaced.
    """
    drawn = choices(recipe.seed, F.col("doc_id"))
    text, cut = F.coalesce("text", F.lit("")), free_name(documents, "cut")
    cut_up = documents.withColumn(cut, _cuts(recipe.unit)(text, drawn[0], drawn[1]))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains(text, F.lit(mark))
    plain = (text == "") | marked | (drawn[2] % 100 >= 100 - recipe.plain_percent)
    form = F.when(plain, "plain").when(drawn[3] % 100 < recipe.suffix_first_percent, "spm").otherwise("psm")
    prefix, middle = F.col(cut)["prefix"].cast("int"), F.col(cut)["middle"].cast("int")
    parts = [F.substring(text, F.lit(1), prefix), F.substring(text, prefix + 1, middle), F.substring(text, prefix + middle + 1, F.length(text))]
    new = (F.when(form == "plain", text)
           .when(form == "psm", F.concat(F.lit(PREFIX), parts[0], F.lit(SUFFIX), parts[2], F.lit(MIDDLE), parts[1]))
           .otherwise(F.concat(F.lit(SUFFIX), parts[2], F.lit(PREFIX), parts[0], F.lit(MIDDLE), parts[1])))
    known = form != "plain"
    return cut_up.withColumn("rearranged", F.struct(
        F.col(cut)["units"].alias("units"), form.alias("form"), F.when(known, F.col(cut)["prefix"]).alias("prefix"),
        F.when(known, F.col(cut)["middle"]).alias("middle"), new.alias("text"))).drop(cut)


def restore(text: Column, form: Column) -> Column:
    """The original of a rearranged text. The parts hold no marks, so the first of each is the one
    that was put there."""
    first, second = F.when(form == "psm", SUFFIX).otherwise(PREFIX), F.length(F.lit(PREFIX))
    cut, last = F.instr(text, first), F.instr(text, F.lit(MIDDLE))
    one = F.substring(text, second + 1, cut - second - 1)
    two = F.substring(text, cut + second, last - cut - second)
    middle = F.substring(text, last + second, F.length(text))
    return F.when(form == "plain", text).when(form == "psm", F.concat(one, middle, two)).otherwise(F.concat(two, middle, one))
