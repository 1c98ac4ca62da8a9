"""Queries over a folder of corpus tables, each a thin use of one operator."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratarates.llm import codec, direct_codes, filter_audit, fingerprints, language, near_text, near_vectors, neighbours, packing, passages, quality, resampling, sharding
from stratarates.llm.tables import source
from stratarates.llm.tokens import TABLE_SIZE, tokenizer_text
from stratarates.plans.workspace import shared_folder

N_SHARDS = 24
END_ID = 2
GOOD_SCORE = 0.3


def tokenizer(name: str) -> str:
    """A vocabulary file from the folder that TOKENIZER_DIR names."""
    return tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _remainder(parts: int) -> Column:
    """Splits documents into learning and held-out parts by their id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(-1))


def language_model(docs: DataFrame) -> language.LanguageFilter:
    """Languages learned from the documents that are not held out."""
    return language.learn_languages(docs.where(_remainder(3) != 1))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every text."""
    docs = source(spark, source_dir, "documents")
    found = language.language_column("text", language_model(docs)).alias("found")
    return docs.select("doc_id", (_remainder(3) == 1).alias("held_out"), found).select("doc_id", "held_out", "found.*")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Quality learned from the labelled documents that are not held out."""
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    texts = docs.where(_remainder(5) != 0).select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return quality.learn_quality(texts.join(known, "doc_id"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every text, and whether it is good enough to keep."""
    docs = source(spark, source_dir, "documents")
    score = quality.quality_column("text", quality_model(docs, source(spark, source_dir, "labels")))
    scored = docs.select("doc_id", (_remainder(5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    docs = source(spark, source_dir, "documents")
    packed = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), END_ID, keep_ids=False, table_size=TABLE_SIZE)
    return packed.drop("ids")


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every text: its number of tokens and both digests."""
    digest = codec.round_trip_digest("text", tokenizer("byte_bpe_50k.json")).alias("d")
    return source(spark, source_dir, "documents").select("doc_id", digest).select("doc_id", "d.*")


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document's tokens to files, and list what the files hold."""
    path = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    direct_codes.write_token_files(source(spark, source_dir, "documents"), path, tokenizer("byte_bpe_50k.json"), END_ID)
    return direct_codes.token_checksums(spark, path)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard and slot, and its shard once another is added."""
    return sharding.shard_documents(source(spark, source_dir, "documents"), N_SHARDS)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every text and of its edited copy, with their likeness."""
    return fingerprints.compare_with_edits(source(spark, source_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-copies among all texts, and the one of each to keep."""
    return near_text.near_duplicates(source(spark, source_dir, "documents"))


def repeated_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long passages that texts repeat from earlier ones."""
    return passages.repeated_passages(source(spark, source_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups among all embeddings, and the one of each to keep."""
    return near_vectors.near_duplicate_vectors(source(spark, source_dir, "embeddings"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove in each of their 120 orders, per source."""
    return filter_audit.audit_text_filters(source(spark, source_dir, "documents"), source(spark, source_dir, "labels"))


def target_resample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents drawn by how much they resemble the benchmark texts."""
    return resampling.resample(source(spark, source_dir, "documents"), source(spark, source_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest embeddings of every one whose vec_id is divisible by 50."""
    vectors = source(spark, source_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
