"""Streaming jobs over the landed feed or the message topic: decoding with quarantine, the
archive upsert, attendance per micro-batch, trending windows and the trend counters they
add up to.

Exactly-once without a transactional sink. Every micro-batch is written with
``foreachBatch`` to its own partition of each output, replacing the partition if the batch
runs again after a failure, and the query checkpoint records which batches committed.
Readers resolve keys across batches (``sinks.keyed``), so a replayed batch or a restart
never counts anything twice.

No output depends on the order in which messages are read, as a topic gives none. The
archive keeps the version that landed last. For the trends, a micro-batch lands its counts
of mentions per 10 seconds. They add up to the sliding windows when these are read, so a
mention is held once rather than in each of its 30 windows, and one that is read late
still counts. A window shows once its end has passed, that is when the stream has seen an
arrival at or after it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rollcall import schemas
from rollcall.functions.columns import blank_if_null, epoch_ms, floor_to
from rollcall.operators import archive as A
from rollcall.operators import attendance as AT
from rollcall.operators import decode as D
from rollcall.operators import trending as TR
from rollcall.sinks import keyed
from rollcall.sources.tables import read_feed_stream

LIVE_TRIGGER = {"processingTime": "5 seconds"}
CATCH_UP_TRIGGER = {"availableNow": True}

DECODED_DIR = "decoded"
REJECTS_DIR = "rejects"
ARCHIVE_DIR = "rsvps"
ATTENDANCE_DIR = "attendance_by_country"
TOPIC_COUNTS_DIR = "topic_counts"
MTIME_COUNTS_DIR = "mtime_topic_counts"
CHECKPOINTS_DIR = "_checkpoints"

REJECT_SCHEMA = T.StructType(list(schemas.FEED.fields) + [T.StructField("reason", T.StringType())])
TOPIC_COUNTS = T.StructType([
    T.StructField("topic_name", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("location", T.StringType()), T.StructField("bucket", T.LongType()),
    T.StructField("n", T.LongType()), T.StructField("latest", T.LongType())])
MTIME_COUNTS = T.StructType([
    T.StructField("topic_name", T.StringType()), T.StructField("bucket", T.LongType()),
    T.StructField("n", T.LongType()), T.StructField("latest", T.LongType())])


class FeedSource(Protocol):
    """Where raw messages come from: a stream of ``(seq, arrival_ts, value)``."""

    def read(self, spark: SparkSession) -> DataFrame: ...


@dataclass(frozen=True)
class StreamSource:
    """Where the landed feed is watched, and how many files a micro-batch may take."""
    path: str
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return read_feed_stream(spark, self.path, self.max_files_per_trigger)


def _start(df: DataFrame, name: str, root: str, handler, trigger: dict) -> StreamingQuery:
    return (df.writeStream
            .option("checkpointLocation", f"{root}/{CHECKPOINTS_DIR}/{name}")
            .foreachBatch(handler).trigger(**trigger).start())


# ---- what a micro-batch lands --------------------------------------------------------------

@dataclass(frozen=True)
class Output:
    """A keyed table that a stream keeps current: the schema of its batches, the rows that a
    micro-batch of parsed messages lands, the fold that resolves the batches, and the decoded
    columns that the rows are made of (None: all)."""
    schema: T.StructType
    rows: Callable[[DataFrame], DataFrame]
    fold: keyed.Fold
    inputs: Sequence[str] | None = None


def _sums(keys: list[str]) -> keyed.Fold:
    """The fold of counts: they add up per ``keys``, and the greatest ``latest`` stays."""
    return lambda rows: rows.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.max("latest").alias("latest"),
        F.max(keyed.BATCH_COLUMN).alias(keyed.BATCH_COLUMN))


def _mtime_counts(parsed: DataFrame) -> DataFrame:
    """Mentions per topic and 10 seconds of modification time."""
    mentions = D.decoded(parsed).select("mtime", F.explode("group_topics").alias("t"))
    return (mentions.groupBy(blank_if_null(F.col("t.topic_name")).alias("topic_name"),
                             floor_to(F.col("mtime"), TR.SLIDE_MS).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n"), F.max("mtime").alias("latest")))


OUTPUTS = {
    # rows of these two are unique by seq, so all stay
    DECODED_DIR: Output(schemas.DECODED, D.decoded, lambda rows: rows),
    REJECTS_DIR: Output(REJECT_SCHEMA, D.rejects, lambda rows: rows, ()),
    ARCHIVE_DIR: Output(schemas.DECODED, D.decoded, A.latest_decoded),
    ATTENDANCE_DIR: Output(schemas.ATTENDANCE, lambda parsed: AT.attendance(D.decoded(parsed)),
                           lambda rows: AT.keep_one_per_key(rows, batch_col=keyed.BATCH_COLUMN),
                           AT.INPUT_COLUMNS),
    TOPIC_COUNTS_DIR: Output(TOPIC_COUNTS, TR.place_counts,
                             _sums(["topic_name", "country", "location", "bucket"]),
                             ("group_topics", "group_country", "group_lat", "group_lon")),
    MTIME_COUNTS_DIR: Output(MTIME_COUNTS, _mtime_counts, _sums(["topic_name", "bucket"]),
                             ("mtime", "group_topics")),
}


def _core_handler(root: str, outputs: tuple[str, ...], parsed_input: bool = False):
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = batch
        if not parsed_input:
            inputs = [OUTPUTS[o].inputs for o in outputs]
            wanted = None if None in inputs else [c for columns in inputs for c in columns]
            parsed = D.parse_feed(batch, wanted)
            if len(outputs) > 1:  # written, so that each message is parsed once for all outputs
                path = keyed.land_batch(parsed, f"{root}/{PARSED_BATCHES_DIR}", batch_id)
                parsed = batch.sparkSession.read.schema(parsed.schema).parquet(path)
        for out in outputs:
            keyed.land_batch(OUTPUTS[out].rows(parsed), f"{root}/{out}", batch_id)
    return handle


def start_core_stream(spark: SparkSession, source: FeedSource, root: str,
                      outputs: tuple[str, ...], trigger: dict = LIVE_TRIGGER,
                      name: str = "core") -> StreamingQuery:
    """Decode each micro-batch and land the chosen outputs."""
    return _start(source.read(spark), name, root, _core_handler(root, outputs), trigger)


# ---- what readers see ----------------------------------------------------------------------

def _resolved(spark: SparkSession, root: str, out: str) -> DataFrame:
    return keyed.read_resolved(spark, f"{root}/{out}", OUTPUTS[out].schema, OUTPUTS[out].fold)


def read_decoded(spark: SparkSession, root: str) -> DataFrame:
    return _resolved(spark, root, DECODED_DIR).select(*schemas.DECODED_COLUMNS)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _resolved(spark, root, REJECTS_DIR).select("seq", "arrival_ts", "value", "reason")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive: per rsvp_id the version landed last, whatever the batch split."""
    return _resolved(spark, root, ARCHIVE_DIR).select(*schemas.RSVP_FLAT_COLUMNS)


def read_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Stored attendance: per key the row of the latest batch, then the greatest
    ``(location, response)``."""
    return _resolved(spark, root, ATTENDANCE_DIR).select(*AT.ATTENDANCE_COLUMNS)


def read_windows(spark: SparkSession, root: str, with_place: bool) -> DataFrame:
    """Every trending window that ended by the greatest arrival, globally or per place."""
    # windows add the batches' counts up themselves
    counts = keyed.read_rows(spark, f"{root}/{TOPIC_COUNTS_DIR}", TOPIC_COUNTS)
    newest = counts.agg(F.max("latest")).first()[0]
    return TR.windows_from_counts(counts, with_place).where(F.col("date") <= F.lit(newest))


def read_global_counters(spark: SparkSession, root: str) -> DataFrame:
    """Global trend counters: every closed window added once."""
    return TR.global_totals(read_windows(spark, root, False))


def read_country_counters(spark: SparkSession, root: str) -> DataFrame:
    return TR.country_totals(read_windows(spark, root, True))


def read_mtime_windows(spark: SparkSession, root: str, delay: str,
                       threshold: int = TR.THRESHOLD) -> DataFrame:
    """Trending windows on modification time that ended ``delay`` or longer before the newest
    mention, with all mentions landed so far."""
    counts = _resolved(spark, root, MTIME_COUNTS_DIR)
    newest = F.timestamp_millis(F.max("latest"))
    closed = counts.agg(epoch_ms(newest - F.expr(f"INTERVAL '{delay}'"))).first()[0]
    return (TR.spread_buckets(counts, ["topic_name"])
            .where((F.col("date") <= F.lit(closed)) & (F.col("counter") > F.lit(threshold)))
            .select("topic_name", "counter", "date"))


def compact_outputs(spark: SparkSession, root: str) -> dict[str, int]:
    """Fold every landed batch of each output under ``root`` into a new compacted base,
    so readers touch one base plus the batches landed since."""
    return {out: keyed.compact(spark, f"{root}/{out}", output.schema, output.fold)
            for out, output in OUTPUTS.items() if keyed.has_batches(spark, f"{root}/{out}")}


# ---- the whole streaming job ---------------------------------------------------------------

PARSED_DIR = "parsed"
PARSED_BATCHES_DIR = "parsed_batches"
PARSED_SCHEMA = T.StructType(list(schemas.DECODED.fields) + [
    T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())])
LIVE_OUTPUTS = (REJECTS_DIR, ARCHIVE_DIR, ATTENDANCE_DIR, TOPIC_COUNTS_DIR)


def start_parse_stream(spark: SparkSession, source: FeedSource, root: str,
                       trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Parse each landed message once and append the rows, decoded or with their reject
    reason, to ``<root>/parsed`` through Spark's exactly-once file sink. The raw text
    is kept only on rejected rows."""
    parsed = D.parse_feed(source.read(spark)).withColumn(
        "value", F.when(F.col("reason").isNotNull(), F.col("value")))
    return (parsed.select(*[f.name for f in PARSED_SCHEMA.fields]).writeStream
            .format("parquet").option("path", f"{root}/{PARSED_DIR}")
            .option("checkpointLocation", f"{root}/{CHECKPOINTS_DIR}/{PARSED_DIR}")
            .trigger(**trigger).start())


def read_parsed_stream(spark: SparkSession, root: str) -> DataFrame:
    """The parsed rows as a stream; only files the sink committed are read."""
    return spark.readStream.schema(PARSED_SCHEMA).parquet(f"{root}/{PARSED_DIR}")


def start_streaming_job(spark: SparkSession, source: FeedSource, root: str,
                        trigger: dict = LIVE_TRIGGER) -> list[StreamingQuery]:
    """The live job. One query parses each message once; the other reads the parsed rows and
    lands the archive, the rejects, attendance and the counts that trends are made of. Both
    checkpoint below ``root`` and resume from there after a restart.

    With a catch-up trigger the parse query finishes first, so the other sees all of its
    output; live, both run side by side, the reader one batch behind."""
    parse = start_parse_stream(spark, source, root, trigger)
    if trigger.get("availableNow"):
        parse.awaitTermination()
    parsed = _when_written(parse, lambda: read_parsed_stream(spark, root))
    return [parse, _start(parsed, "core", root, _core_handler(root, LIVE_OUTPUTS, True), trigger)]


def _when_written(writer: StreamingQuery, open_output, poll_seconds: int = 5) -> DataFrame:
    """Open a stream over another query's output folder once that folder exists: a
    file sink creates it with its first batch. Fails if the writer stops first."""
    while True:
        try:
            return open_output()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            if not writer.isActive:
                failure = writer.exception()
                if failure is not None:
                    raise failure
                raise
            writer.awaitTermination(poll_seconds)


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
