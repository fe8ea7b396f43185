"""One common name for all spellings of a topic."""

from __future__ import annotations

import re
from collections.abc import Iterator
from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Characters with the Unicode property White_Space.
_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def folded(name: str) -> str:
    """Equal for names that differ only in case, blanks or Unicode composition."""
    return _BLANKS.sub(" ", normalize("NFD", normalize("NFD", name).casefold())).strip(" ")


@F.arrow_udf(StringType())
def _folded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for names in batches:
        yield pa.array([None if name is None else folded(name) for name in names.to_pylist()], pa.string())


def common_names(mentions: DataFrame) -> DataFrame:
    """``(topic_name, common_name, mentions)`` for each distinct name in ``mentions``: the common
    name is the topic's most mentioned spelling, the least by code point among equals."""
    # names are folded after counting, once each
    return name_counted(mentions.groupBy("topic_name").agg(F.count(F.lit(1)).alias("mentions")))


def name_counted(counts: DataFrame) -> DataFrame:
    """``common_names`` of names whose ``mentions`` are counted already."""
    spellings = Window.partitionBy("topic")
    best = F.min(F.struct(-F.col("mentions"), "topic_name")).over(spellings)
    return (counts.withColumn("topic", _folded("topic_name"))
            .select("topic_name", best["topic_name"].alias("common_name"), "mentions"))
