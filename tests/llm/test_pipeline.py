"""The corpus pipeline on whole tables, with odd rows added."""

import corpus_pipeline
from pyspark.sql import functions as F

from stratarates.llm.tables import stored


def test_every_stage_keeps_columns_and_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = docs.limit(4).withColumn("text", F.lit(None).cast("string")).union(docs.limit(3)).union(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long")))
    docs, before = docs.union(odd).withColumn("band", F.lit("x")), None
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, folder))
        if name != "packing":
            assert docs.columns == before.columns
            assert 0.5 * before.count() < docs.count() <= before.count()
    assert docs.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 4096


def test_stages_accept_an_empty_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_unlabelled_documents_pass_the_language_stage(spark):
    rows = [(1, "A clean text without a label."), (2, "Ещё один текст."), (3, "12 !? 34"), (4, None)]
    docs = spark.createDataFrame([(*row, None) for row in rows], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_language(spark, docs, "").collect()} == {1, 2}


def test_a_language_with_one_short_document_passes_the_language_stage(spark):
    rows = [(i, f"the house number {i} and the garden of the house", "en") for i in range(50)]
    docs = spark.createDataFrame([*rows, (50, "Ещё один", "ru"), (51, "12 !?", "ru")], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_language(spark, docs, "").collect()} == set(range(51))
