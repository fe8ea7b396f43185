"""Running sums along the rows of a key that may hold a large share of the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.session import stored


def running_sums(rows: DataFrame, key: str, order: list[str], sums: dict[str, Column]) -> DataFrame:
    """``rows`` with a column for each of ``sums``: its total over the rows of the same ``key`` up to this
    one by ``order``, rows that are equal in it included.

    A window over ``key`` alone would send all its rows to one task. Rows are cut into slices by ``key``
    and ``order`` instead; sums run within a slice, and each slice starts with the totals of those before.
    """
    cut = rows.repartitionByRange(key, *order).withColumn("slice", F.spark_partition_id())
    cut = stored(cut, "slices")  # another run might cut elsewhere
    totals = cut.groupBy(key, "slice").agg(*(F.sum(value).alias(name) for name, value in sums.items()))
    earlier = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(key, "slice", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"carried_{name}") for name in sums))
    so_far = Window.partitionBy(key, "slice").orderBy(*order)
    carried = carried.withColumnsRenamed({key: "sliced_key", "slice": "sliced"})
    own = F.col(key).eqNullSafe(F.col("sliced_key")) & (F.col("slice") == F.col("sliced"))
    summed = cut.join(carried, own).withColumns(
        {name: F.sum(value).over(so_far) + F.col(f"carried_{name}") for name, value in sums.items()})
    return summed.select(*rows.columns, *sums)
