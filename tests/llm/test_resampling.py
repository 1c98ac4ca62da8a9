"""Importance resampling against plain Python, and its parts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa

from stratarates.llm.resampling import feature_buckets, least_reaching, resample, with_ranks

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text):
    lowered = re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode())
    words = WORD.findall(lowered)
    return words, words + [a + b" " + b for a, b in zip(words, words[1:])]


def _brute_force(docs, target, percent, least):
    known = {}
    corpus, wanted = Counter(), Counter()
    for counts, texts in ((corpus, [t for _, t in docs]), (wanted, target)):
        for text in texts:
            counts.update(zlib.crc32(f) % 10000 for f in _features(text)[1])
    all_s, all_t = corpus.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (all_s + 10000) / ((corpus[b] + 1) * (all_t + 10000)))) for b in range(10000)]
    for doc_id, text in docs:
        words, found = _features(text)
        weight = sum(gain[zlib.crc32(f) % 10000] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        known[doc_id] = [len(found), weight, score, None, len(words) >= least]
    able = sorted((-row[2], doc_id) for doc_id, row in known.items() if row[4])
    for rank, (_, doc_id) in enumerate(able[: len(able) * percent // 100], 1):
        known[doc_id][3] = rank
    return {doc_id: tuple(row[:4]) for doc_id, row in known.items()}


def _texts(rng, n):
    words = ["Alpha", "beta", "GAMMA7", "delta-epsilon", "été", "naïve", "日本語", "x", "b" * 90, "c_d", "İz", "µ", "42"]
    return [" ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 5, 19, 20, 21, 60]))) for _ in range(n)]


def test_equals_plain_python(spark):
    rng = random.Random(4)
    texts = _texts(rng, 300) + [None, "", "é" * 70 + " " + "long" * 9000] + ["copied text " * 20] * 200
    docs = list(zip(rng.sample(range(10**12), len(texts)), texts))
    target = _texts(rng, 20) + [None]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id LONG, text STRING, score INT").repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in resample(table, spark.createDataFrame([(t,) for t in target], "text STRING")).collect()}
    assert got == _brute_force(docs, target, 25, 20)


def test_features_of_pairs_across_rows_do_not_mix():
    rows, buckets, words = feature_buckets(pa.array(["a b", None, "A", "b"]))
    expected = [zlib.crc32(f) % 10000 for f in (b"a", b"b", b"a", b"b", b"a b")]
    assert buckets.tolist() == expected and rows.tolist() == [0, 0, 2, 3, 0] and words.tolist() == [2, 0, 1, 1]


def test_least_reaching(spark):
    values = [-(2**62), -5, 0, 0, 0, 7, 2**62]
    df = spark.createDataFrame([(v,) for v in values], "v LONG")
    assert [least_reaching(df, "v", n) for n in range(1, 8)] == sorted(values)
    assert least_reaching(df, "v", 8) is None and least_reaching(df.limit(0), "v", 1) is None


def test_ranks_have_no_gaps(spark):
    df = spark.range(1000).selectExpr("id", "id % 3 AS k")
    rows = with_ranks(df, [df.k.desc(), df.id.asc()]).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 1001))
    assert [(r.k, r.id) for r in rows] == sorted(((i % 3, i) for i in range(1000)), key=lambda p: (-p[0], p[1]))


def test_odd_rows_and_empty_tables(spark):
    long = "one two three " * 10
    docs = spark.createDataFrame([(None, long), (1, long), (2, long), (3, long), (4, long)], "doc_id LONG, text STRING")
    nothing = docs.limit(0)
    drawn = resample(docs, nothing).collect()
    assert sorted(r["rank"] for r in drawn if r["rank"]) == [1]
    assert [r for r in drawn if r.doc_id is None][0].score is None
    assert resample(nothing, docs).count() == 0
