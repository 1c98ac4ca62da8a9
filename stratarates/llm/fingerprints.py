"""Document fingerprints that add up: a homomorphic hash of paragraphs.

Every paragraph is hashed to a wide vector of 32-bit lanes, and a document's
fingerprint is the sum of its paragraphs' vectors, each lane modulo 2^32.  Equal
texts have equal fingerprints whatever the order of their paragraphs, and a
paragraph can be added or taken out by adding or subtracting its vector.

A vector has two kinds of lanes.  ``DIGEST_LANES`` lanes hold hashes of the whole
paragraph and decide equality.  ``COUNTERS`` lanes sketch its phrases, which are
runs of up to three words between punctuation marks: a phrase's hash picks one
counter and moves it up or down by one.  Documents that share phrases have counters that lean the
same way, so the share of agreeing signs estimates the share of common phrases.  A
phrase that is repeated many times moves its own counter only.

All of it is DataFrame functions.  Only lanes that are not zero are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

DIGEST_LANES = 8
COUNTERS = 1024
# Up to three words of a phrase.  Text without spaces is cut after every 12 characters.
PHRASE = r"((?:[^\s\p{P}\p{S}]{1,12}\s*){1,3})"
_LOW = 0xFFFFFFFF


def _lane(number: Column, value: Column) -> Column:
    return F.struct(number.cast("int").alias("lane"), value.cast("long").alias("value"))


def paragraph_vectors(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Sum the vectors of every text's paragraphs, per distinct value of keys.

    Returns the keys and ``lanes``, an ascending array of longs: the number of a
    lane in the upper half of each and its value in the lower one.  A null text
    counts as empty; an empty text is one empty paragraph.
    """
    paragraph = F.explode(F.split(F.coalesce(F.col(text), F.lit("")), "\n"))
    lines = texts.select(*keys, paragraph.alias("_line"))
    hashes = [F.xxhash64(F.lit(seed), "_line") for seed in range(DIGEST_LANES // 2)]
    halves = [half for h in hashes for half in (h.bitwiseAND(_LOW), F.shiftrightunsigned(h, 32))]
    digest = F.array(*(_lane(F.lit(i), half) for i, half in enumerate(halves)))
    phrases = F.transform(F.regexp_extract_all(F.lower("_line"), F.lit(PHRASE), F.lit(1)), lambda p: F.xxhash64(F.rtrim(p)))
    moves = F.transform(phrases, lambda h: _lane(DIGEST_LANES + F.pmod(h, F.lit(COUNTERS)), F.shiftrightunsigned(h, 63) * 2 - 1))
    sums = lines.select(*keys, F.inline(F.concat(digest, moves))).groupBy(*keys, "lane").agg(F.sum("value").bitwiseAND(_LOW).alias("value"))
    packed = F.when((F.col("value") != 0) | (F.col("lane") == 0), F.shiftleft(F.col("lane").cast("long"), 32).bitwiseOR(F.col("value")))
    return sums.groupBy(*keys).agg(F.array_sort(F.collect_list(packed)).alias("lanes"))


def fingerprint_text(lanes: Column) -> Column:
    """The lanes as a hexadecimal string: number and value in 8 digits each."""
    return F.array_join(F.transform(lanes, lambda lane: F.lpad(F.hex(lane), 16, "0")), "")


def _leanings(lanes: Column) -> Column:
    """Of every counter twice its number, plus one where it is negative."""
    counters = F.filter(lanes, lambda lane: lane >= DIGEST_LANES << 32)
    return F.transform(counters, lambda lane: F.shiftright(lane, 31))


def likeness(a: Column, b: Column) -> Column:
    """From 0 (nothing in common) to 1 (equal fingerprints)."""
    x, y = _leanings(a), _leanings(b)
    opposite = F.transform(y, lambda lean: lean.bitwiseXOR(F.lit(1).cast("long")))
    common = F.size(F.array_intersect(x, y)) - F.size(F.array_intersect(x, opposite))
    share = F.try_divide(common.cast("double"), F.sqrt(F.size(x).cast("double") * F.size(y)))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.coalesce(share, F.lit(0.0))))


def _descending_blocks(docs: DataFrame, n_blocks: int) -> DataFrame:
    """Cut the descending order of doc_id into blocks of about equal size.

    Adds ``_block`` and ``_guest``.  The first document of every block also
    stands, as a guest, at the end of the block before it, and the very first
    one at the end of the last block, so each document's successor is in its
    own block.  Only the block bounds, one number each, pass the driver.
    """
    shares = [i / n_blocks for i in range(1, n_blocks)] or [0.5]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 10 * n_blocks)).first()[0] or []
    bounds = sorted(set(bounds), reverse=True)
    edges = F.array(*map(F.lit, bounds)).cast("array<bigint>")
    block = F.when(F.col("doc_id").isNull(), len(bounds)).otherwise(F.size(F.filter(edges, lambda b: b > F.col("doc_id"))))
    placed = docs.withColumn("_block", block)
    firsts = sorted(placed.groupBy("_block").agg(F.max("doc_id").alias("first")).collect(), key=lambda r: r["_block"])
    if not firsts:
        return placed.withColumn("_guest", F.lit(False))
    before = {r["first"]: firsts[i - 1]["_block"] for i, r in enumerate(firsts) if r["first"] is not None}
    host = F.create_map(*(F.lit(x).cast(t) for first, b in before.items() for x, t in ((first, "bigint"), (b, "int"))))
    guest = host[F.col("doc_id")] if before else F.lit(None).cast("int")
    places = F.filter(F.array(F.struct(block.alias("b"), F.lit(False).alias("g")), F.struct(guest.alias("b"), F.lit(True).alias("g"))), lambda p: p["b"].isNotNull())
    return docs.withColumn("_place", F.explode(places)).select(*docs.columns, F.col("_place.b").alias("_block"), F.col("_place.g").alias("_guest"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited copy of it, and compare both.

    The edited copy replaces the last third of a text's characters by as many
    from the start of the next document in descending order of doc_id; after
    the last document comes the first.  Texts move through one shuffle, into
    blocks of neighbouring ids; everything after it stays in the block.  A null
    text counts as empty, null ids come last, and rows that repeat a doc_id
    follow each other.
    """
    n_blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    blocks = _descending_blocks(texts, n_blocks)
    order = W.partitionBy("_block").orderBy("_guest", F.col("doc_id").desc_nulls_last(), "text")
    rows = blocks.select(
        "_block",
        "_guest",
        F.row_number().over(order).alias("_row"),
        "doc_id",
        "text",
        F.coalesce(F.lead("text").over(order), F.lit("")).alias("_next"),
    ).withColumn("n_chars", F.char_length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.left("text", (F.col("n_chars") - cut).cast("int")), F.left("_next", cut))
    both = rows.select(
        "_block", "_guest", "_row", "doc_id", "n_chars", "text", F.when(~F.col("_guest"), edited).alias("_edited")
    ).select(
        "_block", "_guest", "_row", "doc_id", "n_chars",
        F.unhex(F.sha2(F.coalesce("_edited", F.lit("")), 256)).alias("edited_sha256"),
        F.posexplode(F.array("text", "_edited")).alias("_kind", "text"),
    )
    keys = ["_block", "_row", "_kind", "_guest", "doc_id", "n_chars", "edited_sha256"]
    sums = paragraph_vectors(both, keys)
    follow = W.partitionBy("_block").orderBy("_row", "_kind")
    compared = sums.select(
        *keys, "lanes", F.lead("lanes", 1).over(follow).alias("_edited"), F.lead("lanes", 2).over(follow).alias("_next")
    ).where((F.col("_kind") == 0) & ~F.col("_guest"))
    return compared.select(
        "doc_id",
        "n_chars",
        F.lower(F.hex("edited_sha256")).alias("edited_sha256"),
        fingerprint_text(F.col("lanes")).alias("fingerprint"),
        fingerprint_text(F.col("_edited")).alias("edited_fingerprint"),
        likeness(F.col("lanes"), F.col("_edited")).alias("near_edited"),
        likeness(F.col("lanes"), F.coalesce("_next", "lanes")).alias("near_next"),
    )
