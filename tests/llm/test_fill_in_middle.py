"""Rearranged texts against plain Python, and back to their originals."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from rollcall.llm.fill_in_middle import Recipe, fill_in_middle, restore
from rollcall.llm.wavelet import UNITS, WaveletMatrix, byte_classes

TEXTS = [None, "", " ", "x", "\n\n", "  two words ", "a\nb c\n\n d", "ÀÉ ß ＡＢ\n日本語 テスト 😀", "has <M> inside", "<S", "S>", ">" * 9, "a\0b", "wörd " * 3000]
SCHEMA = "doc_id long, text string, cut string, rearranged string"


def units(text: str, unit: str) -> list[int]:
    """Where each unit of a text begins."""
    if unit == "character":
        return list(range(len(text)))
    if unit == "word":
        return [m.start() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    return [m.start() for m in re.finditer(r"^.", text, re.M | re.S) if m.start() == 0 or text[m.start() - 1] == "\n"]


@pytest.mark.parametrize("unit", UNITS)
def test_cuts_match_plain_python(spark, unit):
    recipe = Recipe(unit=unit, plain_percent=10, suffix_first_percent=50)
    rows = [(i, t, "own", "own") for i, t in enumerate(TEXTS * 12)] + [(None, "no id", "own", "own"), (3, "x y", "own", "own")]
    made = fill_in_middle(spark.createDataFrame(rows, SCHEMA), recipe)
    assert made.columns == ["doc_id", "text", "cut", "rearranged"]
    forms = set()
    for r in made.select("*", restore(made.rearranged.text, made.rearranged.form).alias("back")).collect():
        text, new = r.text or "", r.rearranged
        digest = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        one, two, plain, form = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
        starts = units(text, unit)
        ends = [*starts, len(text)]
        low, high = sorted(ends[n % (len(starts) + 1)] for n in (one, two))
        prefix, middle, suffix = text[:low], text[low:high], text[high:]
        want = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}
        name = "plain" if not text or re.search("<[PSM]>", text) or plain % 100 >= 90 else "spm" if form % 100 < 50 else "psm"
        assert (new.form, new.text, new.units, r.back, r.cut) == (name, want[name], len(starts), text, "own")
        assert (new.prefix, new.middle) == ((None, None) if name == "plain" else (low, high - low))
        forms.add(name)
    assert forms == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ranks_count_every_class():
    data = np.frombuffer("ab  c\n é\n\nzz 日 ".encode() * 40, np.uint8)
    classes = byte_classes(data, np.array([0]))
    matrix, places = WaveletMatrix(classes), np.arange(len(data) + 1)
    for kind in range(5):
        assert matrix.rank(kind, places).tolist() == [0, *np.cumsum(classes == kind).tolist()]
