"""Sharding, fingerprints, language and quality."""

import hashlib
import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratarates.llm import fingerprints, quality, queries, sharding


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, f"text {i}.\nAnother line, made up." * (i % 5)) for i in range(200)]
    rows += [(7, "again"), (7, "again"), (None, "no id"), (None, None), (300, None), (301, "é" * 5000 + "."), (302, "one. two\nthree")]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS shard", "1 AS size").repartition(5)


def test_shards_are_gapless_and_grow_by_one(odd_docs):
    got = sharding.shard_documents(odd_docs, 6).toPandas()
    assert len(got) == odd_docs.count()
    for shard, own in got.groupby("shard"):
        assert 0 <= shard < 6 and sorted(own["slot"]) == list(range(len(own)))
    moved = got[got["shard"] != got["grown_shard"]]
    assert 0 < len(moved) < len(got) / 3 and set(moved["grown_shard"]) == {6}


def test_jump_shards_are_even():
    counts = np.bincount(sharding.jump_shards(np.arange(100_000) * 7919, 24), minlength=24)
    assert counts.min() > 0.9 * 100_000 / 24 and counts.max() < 1.1 * 100_000 / 24


def test_fingerprints_ignore_paragraph_order_and_add_up(spark):
    texts = [("ab", "One two, three.\nFour five"), ("ba", "Four five\nOne two, three."), ("a", "One two, three."), ("b", "Four five"), ("c", "One two, three!\nFour five")]
    rows = fingerprints.paragraph_vectors(spark.createDataFrame(texts, "id string, text string"), ["id"]).collect()
    lanes = {r.id: {lane >> 32: lane & 0xFFFFFFFF for lane in r.lanes} for r in rows}
    total = {k: (lanes["a"].get(k, 0) + lanes["b"].get(k, 0)) % 2**32 for k in lanes["a"] | lanes["b"]}
    assert lanes["ab"] == lanes["ba"] == {k: v for k, v in total.items() if v} and lanes["ab"] != lanes["c"]


def test_likeness_follows_the_share_of_common_phrases(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(4000)]
    cases = []
    for n in (9, 60, 600, 6000):
        for gap in (" ", ", ", "\n"):
            own, other = (gap.join(" ".join(rng.choices(words, k=6)) for _ in range(n // 6 + 1)) for _ in "ab")
            cut = len(own) // 3
            cases.append((own, own[: len(own) - cut] + other[:cut], other))
    own = ", ".join(" ".join(rng.choices(words, k=4)) for _ in range(200))
    cases.append((own, own[: len(own) * 2 // 3] + "the same clause. " * 150, " ".join(rng.choices(words, k=900))))
    wide = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(300)) for _ in "ab"]  # no spaces at all
    cases.append((wide[0], wide[0][:200] + wide[1][:100], wide[1]))
    rows = [(i, k, t) for i, texts in enumerate(cases) for k, t in enumerate(texts)]
    sums = fingerprints.paragraph_vectors(spark.createDataFrame(rows, "i int, k int, text string"), ["i", "k"])
    side = [F.max(F.when(F.col("k") == k, F.col("lanes"))).alias(f"v{k}") for k in range(3)]
    pairs = sums.groupBy("i").agg(*side).select("i", *(fingerprints.likeness(F.col("v0"), F.col(f"v{k}")) for k in range(3)))
    for i, same, edited, unrelated in pairs.collect():
        assert same == 1 and unrelated < 0.25 and 0.4 < edited < 0.95, (i, edited, unrelated)


def test_edited_texts_follow_the_descending_order(odd_docs):
    docs = odd_docs.where("doc_id <> 7 AND doc_id IS NOT NULL")
    texts = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(got) == len(texts)
    for (doc_id, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert got[doc_id].n_chars == len(text)
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[doc_id].near_edited == 1) >= (text == edited)
    assert fingerprints.compare_with_edits(odd_docs).count() == odd_docs.count()
    assert fingerprints.compare_with_edits(odd_docs.limit(0)).count() == 0


def test_chain_marginals_match_all_labellings():
    lines = quality.line_features(pa.array(["ab cd\nEF!! GH\nxy", "x", "", None, "a | b\nc c c c\nhello there\nFOO"]))
    model = quality.QualityModel(np.random.default_rng(1).normal(size=lines.features.shape[1]), 0.8)
    good, agree = quality.marginals(lines, model)
    for lo, hi in itertools.pairwise(lines.bounds):
        lean, total, ones, same = lines.features[lo:hi] @ model.weights, 0.0, np.zeros(hi - lo), np.zeros(hi - lo)
        for labels in itertools.product((0, 1), repeat=hi - lo):
            weight = np.exp(lean @ labels + model.agree * sum(p == q for p, q in itertools.pairwise(labels)))
            total, ones = total + weight, ones + weight * np.array(labels)
            same[1:] += weight * np.equal(labels[1:], labels[:-1])
        assert np.allclose(ones / total, good[lo:hi]) and np.allclose(same / total, agree[lo:hi])


def test_quality_and_language_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    scored = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert all(zlib.crc32(str(d).encode()) % 5 == 0 for d in scored["doc_id"])
    assert (scored["predicted"] == scored["quality"]).mean() > 0.95
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, folder).where("held_out").join(langs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_language_and_quality_of_odd_texts(spark, data_root):
    from stratarates.llm import language

    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    model = language.learn_languages(docs)
    assert language.identify(None, model) == language.identify("12 !? \n", model) == ("und", 0.0)
    assert language.learn_languages(docs.limit(0)).languages == []
    untaught = quality.learn_quality(docs.limit(0).withColumn("quality", F.lit(1)))
    assert np.allclose(quality.score_texts(pa.array(["", None, "x" * 3_000_000]), untaught), 0.5)


def test_rare_and_many_languages_are_learned(spark):
    from stratarates.llm import language

    rnd = random.Random(4)  # made-up languages, each with words of its own
    words = {f"l{i:02}": ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)] for i in range(70)}
    rows = [(" ".join(rnd.choices(own, k=40)), lang) for lang, own in words.items() for _ in range(2000 if lang == "l00" else 4)]
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"), max_docs=20)
    assert model.languages == sorted(words)
    assert all(language.identify(" ".join(own), model)[0] == lang for lang, own in words.items())


def test_copies_of_a_text_teach_quality_once(spark, monkeypatch):
    rows = [("the same line", 0)] * 300 + [("the same line", 1)] * 100 + [(f"line number {i}", 1) for i in range(100)]
    monkeypatch.setattr(quality, "fit", lambda lines, label: sorted(label))
    assert quality.learn_quality(spark.createDataFrame(rows, "text string, quality int")) == [0.25] + [1.0] * 100
