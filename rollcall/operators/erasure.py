"""Removing members from the landed feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_members(parsed: DataFrame, member_ids: Sequence[int]) -> DataFrame:
    """``parse_feed`` rows that may be kept when the members ``member_ids`` are erased.

    A decoded row goes if its member is one of them. What can't be decoded may still name a member, so a
    rejected row goes if one of the ids stands anywhere in its text, not as part of a longer number.
    """
    if not member_ids:
        return parsed
    numbers = F.regexp_extract_all("value", F.lit("([0-9]+)"), F.lit(1))
    named = F.exists(numbers, lambda number: number.isin(*(str(abs(member)) for member in member_ids)))
    listed = F.col("member_id").isin(*member_ids)
    gone = F.when(F.col("reason").isNull(), listed).otherwise(named)
    return parsed.where(~F.coalesce(gone, F.lit(False)))
