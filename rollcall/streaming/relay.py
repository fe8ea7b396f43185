"""The ingest relay and the message topic: raw feed text to unkeyed topic records, and
records back to the feed.

Records carry no key, so the versions of one RSVP may land in any topic partition, and
offsets say nothing about which came last. Each record therefore bears its landing sequence
and instant as headers, and readers order versions by them. Each message is relayed by
exactly one shard: ``pmod(rsvp_id, shards)``, read from the text without decoding the whole
message.

A topic lives in Kafka (the ``spark-sql-kafka`` package must be on the classpath) or,
without brokers, in a Parquet folder whose rows look like those of Spark's Kafka source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rollcall.operators import decode as D

RSVP_TOPIC = "TOPIC_RSVPS"
SHARDS = 2
RECORD_COLUMNS = ["seq", "topic", "key", "value", "shard"]

SEQ_HEADER, ARRIVAL_HEADER, SHARD_HEADER = "seq", "arrival_us", "shard"
KAFKA_ROW = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])))])


def topic_records(feed: DataFrame, topic: str = RSVP_TOPIC, shards: int = SHARDS) -> DataFrame:
    """``(seq, topic, key, value, shard)`` and ``arrival_ts`` for every message that carries an
    RSVP id: the text unchanged and no key. Works on batch and streaming frames."""
    return D.with_rsvp_id(feed).select(
        "seq", F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"),
        "value", D.shard_of(F.col("rsvp_id"), shards).alias("shard"), "arrival_ts")


def as_kafka_rows(records: DataFrame) -> DataFrame:
    """Records in the Kafka sink's shape: null key, UTF-8 value bytes, target topic, and what
    the topic itself would lose as headers."""
    told = {SEQ_HEADER: F.col("seq"), ARRIVAL_HEADER: F.unix_micros("arrival_ts"), SHARD_HEADER: F.col("shard")}
    headers = F.array(*(F.struct(F.lit(name).alias("key"), F.encode(c.cast("string"), "UTF-8").alias("value"))
                        for name, c in told.items()))
    return records.select(F.col("key").cast("binary").alias("key"),
                          F.encode(F.col("value"), "UTF-8").alias("value"), "topic", headers.alias("headers"))


def _header(name: str) -> Column:
    """A numeric header of a Kafka row; null when absent."""
    found = F.get(F.filter("headers", lambda h: h["key"] == name), F.lit(0))["value"]
    return F.decode(found, "UTF-8").cast("bigint")


def messages_from_kafka_rows(rows: DataFrame) -> DataFrame:
    """Message text from Kafka source rows: the value bytes read as UTF-8; the key and
    the other record metadata are dropped."""
    return rows.select(F.decode(F.col("value"), "UTF-8").alias("value"))


def feed_from_kafka_rows(rows: DataFrame) -> DataFrame:
    """The feed ``(seq, arrival_ts, value)`` as it landed, from the relay's records."""
    return rows.select(_header(SEQ_HEADER).alias("seq"), F.timestamp_micros(_header(ARRIVAL_HEADER)).alias("arrival_ts"),
                       F.decode(F.col("value"), "UTF-8").alias("value"))


def records_from_kafka_rows(rows: DataFrame) -> DataFrame:
    """The relay's records, ``RECORD_COLUMNS``, from what it published."""
    return rows.select(_header(SEQ_HEADER).alias("seq"), "topic", F.decode("key", "UTF-8").alias("key"),
                       F.decode("value", "UTF-8").alias("value"), _header(SHARD_HEADER).cast("int").alias("shard"))


@dataclass(frozen=True)
class Topic:
    """A message topic: in Kafka if ``brokers`` are given, otherwise in ``folder``."""
    brokers: str | None = None
    folder: str | None = None
    name: str = RSVP_TOPIC
    max_files_per_trigger: int | None = None

    def __post_init__(self) -> None:
        if not self.brokers and not self.folder:
            raise ValueError("either brokers or a folder is needed")

    def read(self, spark: SparkSession) -> DataFrame:
        """The topic as a stream of the feed's messages, in any order."""
        if self.brokers:
            rows = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", self.brokers)
                    .option("subscribe", self.name).option("startingOffsets", "earliest")
                    .option("includeHeaders", "true").load())
            return feed_from_kafka_rows(rows)
        reader = spark.readStream.schema(KAFKA_ROW)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return feed_from_kafka_rows(reader.parquet(self.folder))

    def records(self, spark: SparkSession) -> DataFrame:
        """The relay's records published so far."""
        if self.brokers:
            rows = (spark.read.format("kafka").option("kafka.bootstrap.servers", self.brokers)
                    .option("subscribe", self.name).option("includeHeaders", "true").load())
        else:
            rows = spark.read.schema(KAFKA_ROW).parquet(self.folder)
        return records_from_kafka_rows(rows)

    def publish(self, records: DataFrame) -> None:
        """Add a batch of records to the topic."""
        rows = as_kafka_rows(records)
        if self.brokers:
            rows.write.format("kafka").option("kafka.bootstrap.servers", self.brokers).save()
        else:
            rows.write.mode("append").parquet(self.folder)

    def start_relay(self, records: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Publish a stream of records. The checkpoint makes a restart resume after the last
        committed batch; a folder never shows a batch twice, Kafka may after a failure."""
        writer = as_kafka_rows(records).writeStream.option("checkpointLocation", checkpoint)
        if self.brokers:
            writer = writer.format("kafka").option("kafka.bootstrap.servers", self.brokers)
        else:
            writer = writer.format("parquet").option("path", self.folder)
        return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()
