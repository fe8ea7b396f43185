"""Keyed tables: replayed batches replace themselves, compaction folds any prefix of the
batches without changing what readers see, and compacting again changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T
from rollcall.sinks import keyed

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])


def total_per_key(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"), F.max(keyed.BATCH_COLUMN).alias(
        keyed.BATCH_COLUMN))


def resolved(spark, root):
    return sorted((r.k, r.n) for r in
                  keyed.read_resolved(spark, root, SCHEMA, total_per_key).collect())


def test_partial_compaction_folds_with_later_batches(spark, scratch_dir):
    root = f"{scratch_dir}/counts"
    batches = [[("a", 1), ("b", 2)], [("a", 3)], [("c", 4), ("a", 5)], [("b", 6)]]
    for i, rows in enumerate(batches[:3]):
        keyed.land_batch(spark.createDataFrame(rows, SCHEMA), root, i)
    # A first attempt at batch 1 lands other rows; its replay below replaces them.
    keyed.land_batch(spark.createDataFrame([("a", 100)], SCHEMA), root, 1)
    keyed.land_batch(spark.createDataFrame(batches[1], SCHEMA), root, 1)
    want = [("a", 9), ("b", 2), ("c", 4)]
    assert resolved(spark, root) == want
    assert keyed.compact(spark, root, SCHEMA, total_per_key, upto=1) == 1
    assert resolved(spark, root) == want
    keyed.land_batch(spark.createDataFrame(batches[3], SCHEMA), root, 3)
    assert resolved(spark, root) == [("a", 9), ("b", 8), ("c", 4)]
    assert keyed.compact(spark, root, SCHEMA, total_per_key) == 3
    assert keyed.compact(spark, root, SCHEMA, total_per_key) == 3
    assert resolved(spark, root) == [("a", 9), ("b", 8), ("c", 4)]
    assert keyed.read_batches(spark, root, SCHEMA).count() == 6


def test_readers_do_not_list_batches_below_the_base(spark, scratch_dir, monkeypatch):
    """Old batches may even be unreadable: only newer ones are looked at, also within their segment."""
    monkeypatch.setattr(keyed, "SEGMENT_BATCHES", 3)
    root = f"{scratch_dir}/counts"
    for i in range(8):
        keyed.land_batch(spark.createDataFrame([("a", 10**i)], SCHEMA), root, i)
    assert keyed.compact(spark, root, SCHEMA, total_per_key, upto=4) == 4
    for i in range(5):
        spark.createDataFrame([("not", "parquet")]).write.mode("overwrite").csv(
            f"{root}/segment={i // 3}/batch_id={i}")
    assert resolved(spark, root) == [("a", 11_111_111)]
    assert keyed.compact(spark, root, SCHEMA, total_per_key) == 7
    assert resolved(spark, root) == [("a", 11_111_111)]


def test_landing_many_batches_uses_as_many_tasks_as_a_shuffle(spark, scratch_dir):
    rows = spark.range(400).selectExpr("id", f"id % 200 AS {keyed.BATCH_COLUMN}")
    for _ in range(2):  # landing them again replaces them
        keyed.land_partitioned(rows, f"{scratch_dir}/landed")
    landed = spark.read.parquet(f"{scratch_dir}/landed")
    assert landed.count() == 400
    tasks = {f.split("/part-")[1].split("-")[0] for f in landed.inputFiles()}
    assert len(landed.inputFiles()) == 200 and len(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions"))
