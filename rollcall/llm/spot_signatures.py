"""Fingerprints of documents by spot signatures.

Prose is full of common words, while menus, headers and junk are not. A signature is the chain of
content words that follows a common word, so it is taken where there is prose. A fingerprint is the
set of a text's signatures. Where only similar sets matter, they are put into classes by their length, and
only sets of the same or neighbouring classes are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from has he in is it its of on or that the they this to was were will with "
    "als am auf aus bei das dem den der des die ein eine er es für im ist mit nicht sich sie und von war wie zu "
    "au aux avec ce dans de des du elle en est et il la le les ne pas pour que qui sur un une "
    "al como con del el ella los las no para pero por se su una y"
).split()
CHAIN = 2

_MARK = "\u0001"


def signatures(text: Column) -> Column:
    """The sorted hashes of a text's distinct spot signatures.

    Case and punctuation don't matter. A text without signatures (null, short, or without common
    words) has one, the hash of all its words.
    """
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    # one match for each common word: repeated groups would take stack for each repetition
    marked = F.regexp_replace(words, rf"(?<= )(?:{'|'.join(dict.fromkeys(ANCHORS))}) ", _MARK)
    chains = F.regexp_extract_all(marked, F.lit(f"{_MARK}(?=({f' {_MARK}*'.join([f'[^ {_MARK}]+'] * CHAIN)}))"), F.lit(1))
    hashes = F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.xxhash64(F.translate(c, _MARK, "")))))
    return F.when(F.size(hashes) > 0, hashes).otherwise(F.array(F.xxhash64(F.trim(words))))


def fingerprint(found: Column) -> Column:
    """A set of signatures as text."""
    return F.array_join(F.transform(found, F.hex), "")


def length_class(found: Column, least: float) -> Column:
    """Sets whose classes are two or more apart have a Jaccard similarity below ``least``."""
    return F.floor(F.log(F.size(found)) / math.log(1 / least))


def likeness(one: Column, other: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two sets of signatures. With ``least``, sets that are less alike count as
    0, and those whose lengths say so are not compared."""
    shared = F.size(F.array_intersect(one, other))
    jaccard = shared / (F.size(one) + F.size(other) - shared)
    if not least:
        return jaccard
    near = F.abs(length_class(one, least) - length_class(other, least)) <= 1
    return F.when(near, F.when(jaccard >= least, jaccard).otherwise(0.0)).otherwise(0.0)
