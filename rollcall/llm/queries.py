"""Jobs over the tables of a data folder: each runs an operator on a whole table and returns its
full result, texts and ids as digests that are easy to compare between runs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm import near_duplicates as near
from rollcall.llm import fill_in_middle, licences, near_vectors, neighbours, secrets, sentence_pieces, sharding, source_mix, toxicity
from rollcall.llm.texts import word_count
from rollcall.session import table_path

PIECE_MODEL = "piece_bpe_32k.model"
#: Weights of the sources in order of their names, again and again.
SOURCE_WEIGHTS = (5, 2, 1)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def piece_model(tokenizer_dir: str | None = None) -> str:
    """The path of the SentencePiece model in a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def ranked_weights(documents: DataFrame) -> DataFrame:
    """``source`` and ``weight``: ``SOURCE_WEIGHTS`` dealt to the sources by name, null last."""
    names = documents.select("source").distinct()  # one row for each source goes to one task
    place = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(SOURCE_WEIGHTS)))
    return names.select("source", F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (place + 1).cast("int")).alias("weight"))


def source_mix_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    mixed = source_mix.mix_sources(documents, ranked_weights(documents), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def piece_ids_of_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of each document, and what they decode to."""
    model = piece_model(tokenizer_dir)
    encoded = sentence_pieces.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), model).drop("text")
    decoded = sentence_pieces.decode(encoded, model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share 85 per cent of their three-word shingles, with the one to keep of each group."""
    return near.near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=85)


def _fold(doc_id: str = "doc_id") -> Column:
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5))


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels; the rest is held out."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(documents, _table(spark, data_dir, "labels").where(_fold() != 0))
    scored = toxicity.score(documents, model, "score")
    return scored.select("doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _of_kind(kind: str) -> Column:
    return F.filter("secrets", lambda found: found["kind"] == kind)


def _listed(findings: Column) -> Column:
    """Findings as kind:start:end, joined by commas."""
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets: counts of the known patterns, and all findings."""
    found = secrets.scan(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    patterns = F.filter("secrets", lambda found: found["kind"] != "literal")
    return found.select("doc_id", *(F.size(_of_kind(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(_listed(patterns), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), 10)


def licences_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licences.find_licences(_table(spark, data_dir, "documents"))


def shards_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents in eight shards of near equal bytes, with equal texts together."""
    text = F.coalesce("text", F.lit(""))
    documents = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.struct(F.xxhash64("text").alias("hash"), F.crc32(text.cast("binary")).alias("crc"), F.octet_length("text").alias("bytes"))).alias("group"))
    sharded = sharding.shard_documents(documents, 8)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents as examples for filling in a text's middle, and what can be restored from them."""
    made = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "rearranged.*")
    return made.select("doc_id", F.col("units").alias("n"), "form", F.col("prefix").alias("prefix_chars"), F.col("middle").alias("middle_chars"),
                       F.sha2("text", 256).alias("output_sha256"), F.sha2(fill_in_middle.restore(F.col("text"), F.col("form")), 256).alias("restored_sha256"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, whatever their labels."""
    return near_vectors.near_vectors(_table(spark, data_dir, "embeddings"), 0.9)
