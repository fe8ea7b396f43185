"""Keyed tables on plain Parquet: batches land in their own partitions, keys are resolved
when read, and compaction folds landed batches into a new base.

Plain Parquet has no ``MERGE``. Rewriting a whole table per micro-batch would make every
batch cost as much as the table, so each batch is written once to ``batch_id=<n>`` and
overwritten if the batch is replayed (which makes the write idempotent).

Each table has a *fold*: a function from rows of several batches to one row per key that
is associative, so folding a folded base together with newer batches gives the same
result as folding every batch (the latest version of an RSVP, the latest batch's row of a
key, sums and minima of counters). Readers fold the newest compacted base with the
batches landed after it. ``compact`` writes a new base to ``_compacted/upto=<n>`` and
leaves the batch partitions in place.

A stream lands thousands of batches a day. They lie in segments of ``SEGMENT_BATCHES``, and
readers that have a base list only what is newer: old batches cost nothing, however many.
A batch's number alone decides its segment, so a replay finds the folder it replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"
SEGMENT_COLUMN = "segment"
SEGMENT_BATCHES = 1000
COMPACTED_DIR = "_compacted"
UPTO_COLUMN = "upto"
LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

Fold = Callable[[DataFrame], DataFrame]


def _segment(batch_id: int) -> int:
    return batch_id // SEGMENT_BATCHES


def land_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one batch to its own partition, replacing it if it was written before. Returns the
    partition's folder."""
    path = f"{root}/{SEGMENT_COLUMN}={_segment(batch_id)}/{BATCH_COLUMN}={int(batch_id)}"
    df.write.mode("overwrite").parquet(path)
    return path


def land_partitioned(df: DataFrame, root: str, batch_col: str = BATCH_COLUMN) -> None:
    """Write rows that carry their batch number, one partition per batch. Rewriting a
    batch replaces only that batch's partition.

    Rows are hash-partitioned by batch first, so each batch is written by one task as one
    file and all slots write at once (without a fixed count, adaptive execution would merge
    the small shuffle partitions into a few writers). There are as many parts as in any
    shuffle, as each is sorted by batch and should fit its task's memory.

    Each task moves its own files to the staging folder when it ends. By default the driver
    moves those of all tasks one by one, and then the partitions to their place."""
    spark = df.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    segment = F.floor(F.col(batch_col) / F.lit(SEGMENT_BATCHES)).cast("bigint")
    (df.withColumn(SEGMENT_COLUMN, segment).repartition(parts, batch_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
     .partitionBy(SEGMENT_COLUMN, batch_col).parquet(root))


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])


def _read_partitioned(spark: SparkSession, root: str, paths: list[str], schema: T.StructType) -> DataFrame:
    """Partitions of a folder, listed with one task per slot rather than one per folder. The
    files are indexed when the frame is created, so the setting is restored right after."""
    previous = spark.conf.get(LISTING_PARALLELISM, None)
    spark.conf.set(LISTING_PARALLELISM, str(spark.sparkContext.defaultParallelism))
    try:
        return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*schema.names)
    finally:
        if previous is None:
            spark.conf.unset(LISTING_PARALLELISM)
        else:
            spark.conf.set(LISTING_PARALLELISM, previous)


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every landed batch, with its ``batch_id``; compacted bases are not included."""
    return _read_partitioned(spark, root, [root], _with_batch(schema))


def _numbers(spark: SparkSession, path: str, column: str, written: bool = False) -> list[int]:
    """The numbers ``n`` of the folders ``<column>=<n>`` in a folder, in order; with ``written``, only
    of those whose write was finished."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    names = [n for n in names if n.startswith(f"{column}=")]
    if written:
        names = [n for n in names if files.exists(hadoop.Path(f"{path}/{n}/_SUCCESS"))]
    return sorted(int(n.split("=")[1]) for n in names)


def has_batches(spark: SparkSession, root: str) -> bool:
    return bool(_numbers(spark, root, SEGMENT_COLUMN))


def newest_base(spark: SparkSession, root: str) -> int | None:
    """The batch up to which the newest compacted base folds, or None without one."""
    return max(_numbers(spark, f"{root}/{COMPACTED_DIR}", UPTO_COLUMN, written=True), default=None)


def _paths_after(spark: SparkSession, root: str, upto: int) -> list[str]:
    """The folders of the batches after ``upto``: single ones in its own segment, later segments whole."""
    first = _segment(upto)
    own = f"{root}/{SEGMENT_COLUMN}={first}"
    batches = [f"{own}/{BATCH_COLUMN}={n}" for n in _numbers(spark, own, BATCH_COLUMN) if n > upto]
    return batches + [f"{root}/{SEGMENT_COLUMN}={n}" for n in _numbers(spark, root, SEGMENT_COLUMN) if n > first]


def _base(spark: SparkSession, root: str, schema: T.StructType, upto: int) -> DataFrame:
    return spark.read.schema(_with_batch(schema)).parquet(
        f"{root}/{COMPACTED_DIR}/{UPTO_COLUMN}={upto}")


def _unfolded(spark: SparkSession, root: str, schema: T.StructType, upto: int | None) -> DataFrame:
    """The rows of the base that folds up to ``upto`` and of the batches after it."""
    if upto is None:
        return read_batches(spark, root, schema)
    base, paths = _base(spark, root, schema, upto), _paths_after(spark, root, upto)
    return base.unionByName(_read_partitioned(spark, root, paths, _with_batch(schema))) if paths else base


def read_rows(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows that ``read_resolved`` folds, for readers that add them up in another way."""
    return _unfolded(spark, root, schema, newest_base(spark, root))


def read_resolved(spark: SparkSession, root: str, schema: T.StructType, fold: Fold) -> DataFrame:
    """One row per key: the newest compacted base folded with the batches after it.
    ``schema`` excludes ``batch_id``; the fold sees that column and must keep it."""
    return fold(read_rows(spark, root, schema))


def compact(spark: SparkSession, root: str, schema: T.StructType, fold: Fold,
            upto: int | None = None) -> int:
    """Fold the newest base and the batches up to ``upto`` (default: every landed batch)
    into a new base at ``_compacted/upto=<n>``; returns ``n``. Batches and older bases
    stay readable, and compacting the same batches again writes the same base."""
    newest = newest_base(spark, root)
    if upto is None:
        # a base's own batches need not be listed to know the last one
        segments = _numbers(spark, root, SEGMENT_COLUMN)
        landed = _numbers(spark, f"{root}/{SEGMENT_COLUMN}={segments[-1]}", BATCH_COLUMN) if segments else []
        if not landed:
            raise ValueError(f"no batches landed under {root}")
        upto = landed[-1]
    if newest is not None and newest >= upto:
        earlier = [n for n in _numbers(spark, f"{root}/{COMPACTED_DIR}", UPTO_COLUMN, written=True) if n < upto]
        newest = max(earlier, default=None)
    rows = _unfolded(spark, root, schema, newest).where(F.col(BATCH_COLUMN) <= F.lit(upto))
    target = f"{root}/{COMPACTED_DIR}/{UPTO_COLUMN}={int(upto)}"
    fold(rows).write.mode("overwrite").parquet(target)
    return int(upto)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a resolved table. With ``partition_by``, rewriting replaces only the
    partitions present in ``df`` and keeps the others."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
    writer.parquet(path)


def write_partition(df: DataFrame, path: str, column: str, value: int) -> None:
    """Replace the one partition of a table in which ``column`` is ``value``, also when ``df``
    has no rows. All rows of ``df`` must have that value."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
