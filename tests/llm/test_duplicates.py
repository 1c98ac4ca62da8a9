"""Near-duplicates, passages and vectors against brute force on small rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratarates.llm import near_text, near_vectors, passages
from stratarates.llm.components import components
from stratarates.llm.spread import join_spread


def _reachable(nodes, links):
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def _shingles(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lower.translate({c: " " for c in range(9, 14)}).split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def vocabulary():
    rnd = random.Random(7)
    return ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 7))) for _ in range(3000)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (41, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = _reachable({n for link in links for n in link}, links)
    assert got == {n: c for n, c in want.items() if n != c}


def test_a_common_key_is_joined_by_many_tasks(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    rows = spark.range(6000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    table = spark.range(0, 6000, 2).selectExpr("id AS key", "id * 7 AS value")
    counts = rows.groupBy("key").agg(F.count("*").alias("n"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = join_spread(rows, table, "key", "id", counts).withColumn("task", F.spark_partition_id()).toPandas()
        none = join_spread(rows.limit(0), table, "key", "id", counts.limit(0)).count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    want = rows.join(table, "key").select("id", "key", "value").toPandas()
    assert sorted(joined[["id", "key", "value"]].itertuples(index=False)) == sorted(want.itertuples(index=False))
    assert joined["task"].value_counts().max() < 2 * len(want) / joined["task"].nunique() and none == 0


@pytest.mark.parametrize("block", [near_text.BLOCK, 3])
def test_near_duplicates_match_all_pairs(spark, vocabulary, monkeypatch, block):
    monkeypatch.setattr(near_text, "BLOCK", block)  # small blocks cut every bucket
    rnd, rows = random.Random(5), []
    for group in range(12):
        base = rnd.choices(vocabulary, k=rnd.randint(60, 200))
        for _ in range(rnd.randint(1, 12)):
            text = list(base)
            for _ in range(rnd.randint(0, 5)):
                text[rnd.randrange(len(text))] = rnd.choice(vocabulary)
            rows.append((len(rows), " ".join(text)))
    rows += [(900, None), (901, " \n"), (902, "Two words"), (903, "two\twords"), (904, "two"), (None, "two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS component_id", "0 AS band")
    got = near_text.near_duplicates(docs).collect()
    known = {i: _shingles(t) for i, t in rows if i is not None}
    links = [(a, b) for a in known for b in known if a < b and known[a] and 100 * len(known[a] & known[b]) >= 85 * len(known[a] | known[b])]
    want = _reachable(known, links)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert all(r.n_shingles == len(known[r.doc_id]) and r.kept == (want[r.doc_id] == r.doc_id) for r in got if r.doc_id is not None)
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]


def test_passages_survive_shifts_and_clean_texts_stay(spark, vocabulary):
    rnd, rows = random.Random(2), []
    clean = [(i, " ".join(rnd.choices(vocabulary, k=150))) for i in range(60)]
    for i in range(30):  # a passage of 60 words in two unrelated texts
        shared = rnd.choices(vocabulary, k=60)
        for j in (0, 1):
            before, after = (rnd.choices(vocabulary, k=rnd.randint(0, 80)) for _ in range(2))
            rows.append((100 + 2 * i + j, " ".join(before + shared + after)))
    odd = [(500, None), (501, ""), (None, clean[0][1])]
    docs = spark.createDataFrame(clean + rows + odd, "doc_id long, text string").selectExpr("*", "1L AS n_chars", "'x' AS word")
    found = passages.repeated_passages(docs)
    got = found.collect()
    assert {r.doc_id for r in got} == {101 + 2 * i for i in range(30)}
    assert all(r.source_ids == [r.doc_id - 1] for r in got)
    cut = {r.doc_id: r for r in passages.without_passages(docs, found).collect()}
    texts = dict(clean + rows)
    for r in got:
        words = texts[r.doc_id].split(" ")
        rest = words[: r.first_word] + words[r.first_word + r.n_words :]
        assert cut[r.doc_id].text.split() == rest and cut[r.doc_id].n_chars == len(cut[r.doc_id].text)
    assert all(cut[i].text == t for i, t in clean)


def test_vectors_match_all_pairs(spark, monkeypatch):
    rng, rows = np.random.default_rng(3), []
    for _ in range(6):
        centre = rng.normal(size=24)
        for _ in range(int(rng.integers(1, 30))):
            rows.append((len(rows), (centre + rng.normal(size=24) * 0.12).tolist()))
    rows += [(200, rows[0][1]), (201, [2 * x for x in rows[0][1]])]
    valid = dict(rows)
    rows += [(300, None), (301, [0.0] * 24), (302, [float("nan")] * 24), (303, [None] + [1.0] * 23), (304, []), (305, [1.0])]
    monkeypatch.setattr(near_vectors, "BLOCK", 8)  # cuts the groups into several blocks
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS label", "2 AS bucket")
    got = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(frame).collect()}
    ids, x = list(valid), np.array(list(valid.values()))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    links = [(ids[i], ids[j]) for i, j in zip(*np.nonzero(near)) if i < j]
    assert len(links) > 50
    assert {i: got[i].component_id for i in ids} == _reachable(ids, links)
    assert [got[i].n_links for i in ids] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(300, 306))


def test_familiar_phrases_in_a_new_order_are_no_passage(spark, vocabulary):
    rng = random.Random(8)
    phrases = [[rng.choice(vocabulary) for _ in range(14)] for _ in range(12)]
    fill = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    texts = [(i, " ".join(fill(30) + phrase + fill(30))) for i, phrase in enumerate(phrases)]
    mixed = " ".join(w for phrase in rng.sample(phrases, 12) for w in phrase)
    docs = spark.createDataFrame([*texts, (100, mixed), (101, mixed), (102, texts[3][1] + " " + texts[3][1])], "doc_id long, text string")
    found = {(r.doc_id, r.first_word): r.n_words for r in passages.repeated_passages(docs).collect()}
    assert {doc for doc, _ in found} == {101, 102} and found[101, 0] == 12 * 14
    assert sum(n for (doc, _), n in found.items() if doc == 102) >= 110


def test_texts_are_cut_once(spark):
    docs = spark.createDataFrame([(1, "a b c d", 7)], "doc_id long, text string, n_chars long")
    spans = spark.createDataFrame([(1, 1, 2)], "doc_id long, first_word long, n_words long")
    result = passages.without_passages(docs, spans)
    assert [tuple(r) for r in result.collect()] == [(1, "a d", 3)]
    assert result._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
