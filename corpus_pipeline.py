"""A training corpus from raw documents: toxic documents go, near-duplicates go but for one of each
group, secrets are redacted, sources are mixed to their weights, and the texts become token ids.

Each stage takes ``(spark, docs, data_dir)``. What it returns is written and read again as the next
stage's ``docs``. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import near_duplicates, secrets, sentence_pieces, source_mix, toxicity
from rollcall.llm.queries import piece_model, ranked_weights
from rollcall.llm.texts import free_name, word_count
from rollcall.session import fresh_dir, stored, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that a model trained on the ``labels`` table finds more likely clean than toxic."""
    model = toxicity.train(docs, spark.read.parquet(table_path(data_dir, "labels")))
    score = free_name(docs, "toxicity")
    return toxicity.score(docs, model, score).where(F.col(score) < 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row, the one of least ``doc_id``, of each group that shares most of its five-word shingles.
    Documents without words are no one's duplicates. Ids may be null or repeated."""
    key = free_name(docs, "row_key")
    # numbered in order of doc_id, and stored, as another run might number equal rows otherwise
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    rows = stored(ordered.withColumn(key, F.monotonically_increasing_id()), "numbered")
    found = near_duplicates.near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"), words=5, percent=80)
    return rows.join(found.where("NOT kept").select(F.col("doc_id").alias(key)), key, "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` counted again."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as a mix of one and a half times their words takes them, which may be
    twice or not at all."""
    key, copies = free_name(docs, "row_key"), free_name(docs, "copies")
    # rows are mixed, not ids, which may be null or repeated; stored, as another run might number them otherwise
    rows = stored(docs.withColumn(key, F.monotonically_increasing_id()), "numbered")
    sized = rows.select(F.col(key).alias("doc_id"), "source", word_count().alias("size"))
    mixed = source_mix.mix_sources(sized, ranked_weights(sized), share=1.5, most=2.0)
    taken = mixed.where("copies > 0").select(F.col("doc_id").alias(key), F.col("copies").alias(copies))
    return rows.join(taken, key).withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``source``, ``n_tokens`` and the SentencePiece ``ids`` of each text, end id included."""
    encoded = sentence_pieces.encode(docs.select("doc_id", "source", "text"), piece_model())
    return encoded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing what each returns to the shared folder."""
    docs, out = spark.read.parquet(table_path(data_dir, "documents")), fresh_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{out}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
