"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, source_dir) and
returns the documents it keeps, with their columns; the last returns packed
pieces.  ``run`` applies them to the table of documents and writes what each stage
returns, so a lost executor never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stratarates.llm import language, near_text, packing, passages, quality, queries
from stratarates.llm.tables import source, stored

LEAST_LANGUAGE_SCORE = 0.3


def keep_known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts without letters and those that resemble no known language.

    All labelled documents teach the languages.  Where they teach none, every
    text that has a letter is kept.
    """
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.language_column("text", model)
    known = (F.col("_found.lang_pred") != language.UNKNOWN) & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE)
    return docs.withColumn("_found", found).where(known).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts whose lines are mostly junk."""
    model = queries.quality_model(docs, source(spark, source_dir, "labels"))
    return docs.where(quality.quality_column("text", model) >= queries.GOOD_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every group of near copies.

    Of rows that repeat a doc_id one stays, and of rows without a doc_id one
    for each text.
    """
    copies = near_text.near_duplicates(docs, percent=80).where(~F.col("kept")).select("doc_id").distinct()
    same = W.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).orderBy("text")
    rest = docs.join(copies, "doc_id", "left_anti").withColumn("_place", F.row_number().over(same))
    return rest.where(F.col("_place") == 1).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut long passages out of all documents but the first that has them."""
    return passages.without_passages(docs, passages.repeated_passages(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences of 4096 tokens."""
    return packing.pack_documents(docs, queries.tokenizer("word_bpe_49k.json"), queries.END_ID)


STAGES = [
    ("language", keep_known_language),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = source(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir))
    return docs
