"""Near-duplicate documents by circulant MinHash and exact verification.

The first permutation places every shingle of five words on a ring.  A second
one, shifted by one place for each coordinate, ranks the ring, and a
coordinate of the signature is the lowest rank among a text's shingles.  Two
permutations thus give all coordinates, and the ranks that one shingle needs
lie side by side in memory.

Bands of coordinates put similar texts into common buckets.  Candidates whose
sizes or signatures already rule the similarity out are let go; the others are
verified on their full sets of shingles.  A bucket's members are first
compared with one pivot.  Members that are then still in different components
are compared block by block, and only links that join components leave a block,
so large groups of near copies never become all their pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratarates.llm.components import components
from stratarates.llm.spread import join_spread
from stratarates.llm.tables import stored
from stratarates.llm.words import mix, shingles, small_batches

WORDS = 5
BANDS, ROWS = 24, 6  # at similarity 0.85 a pair misses all bands once in 80,000
BLOCK = 1024  # members of a bucket that one task compares with as many others
_RING_LOG2 = 22
_ring: list[np.ndarray] = []


def _rank_windows() -> np.ndarray:
    """For every place of the ring, its ranks under all shifted permutations."""
    if not _ring:
        ranks = np.random.default_rng(5).permutation(1 << _RING_LOG2).astype(np.uint32)
        _ring.append(np.lib.stride_tricks.sliding_window_view(np.concatenate((ranks, ranks[: BANDS * ROWS])), BANDS * ROWS))
    return _ring[0]


def signature(own: np.ndarray) -> np.ndarray:
    """Lowest rank of a set of shingle hashes under every shift."""
    windows, least = _rank_windows(), np.full(BANDS * ROWS, 0xFFFFFFFF, dtype=np.uint32)
    places = mix(own ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(64 - _RING_LOG2)
    for at in range(0, len(places), 4096):
        np.minimum(least, windows[places[at : at + 4096]].min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of a signature."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def sketch(least: np.ndarray) -> np.ndarray:
    """The two lowest bits of every coordinate, packed into 64-bit numbers."""
    bits = np.packbits(np.concatenate((least & 1, least >> 1 & 1)).astype(np.uint8))
    return np.pad(bits, (0, -len(bits) % 8)).view(np.int64)


def _most_unequal_bits(percent: int) -> int:
    """How many bits of two sketches may differ: six deviations above the mean
    at the least similarity, which one such pair in 100 million exceeds."""
    similar, n = percent / 100, BANDS * ROWS
    mean = n * (1 - similar)
    return int(mean + 6 * (mean / 2 + mean * similar) ** 0.5)


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether the sizes and sketches of two texts allow the similarity."""
    sizes = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    unequal = [F.bit_count(F.col(f"{x}.sketch")[i].bitwiseXOR(F.col(f"{y}.sketch")[i])) for i in range(-(-2 * BANDS * ROWS // 64))]
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (sum(unequal[1:], unequal[0]) <= _most_unequal_bits(percent))


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in small_batches(batches):
        sets = shingles(pa.array(batch["text"], pa.string()), WORDS)
        least = [signature(own) if len(own) else None for own in sets]
        yield pd.DataFrame(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(own) for own in sets],
                "content": [hashlib.blake2b(own.tobytes(), digest_size=16).digest() for own in sets],
                "bands": [None if own is None else band_keys(own) for own in least],
                "sketch": [None if own is None else sketch(own) for own in least],
            }
        )


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The stored pairs (a, b) whose sets of shingles are similar enough.

    One text may be ``a`` in most of the pairs, never ``b``.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            left, right = (shingles(pa.array(batch[side], pa.string()), WORDS) for side in ("text_a", "text_b"))
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)])
            union = np.array([len(x) + len(y) for x, y in zip(left, right)]) - common
            yield batch.loc[100 * common >= percent * union, ["a", "b"]]

    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    partners = stored(pairs.groupBy("a").agg(F.count("*").alias("n")))
    return join_spread(pairs, a, "a", "b", partners).join(b, "b").select("a", "b", "text_a", "text_b").mapInPandas(compare, "a long, b long")


def _links_across(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the components ``own`` of each band's members.

    A band's members are dealt into blocks, and every pair of blocks is a cell
    that compares its texts in place.  Only links that join two components
    leave a cell, so there are fewer of them than members.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = shingles(pa.array(group["text"], pa.string()), WORDS)
        cells, blocks, owners = (group[name].to_numpy() for name in ("cell", "block", "own"))
        order = np.argsort(cells, kind="stable")
        found = []
        for at in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
            at = at[[len(sets[i]) > 0 for i in at]]
            if len(at) < 2:
                continue
            sizes = np.array([len(sets[i]) for i in at])
            begins = np.concatenate(([0], np.cumsum(sizes)))
            codes, place = np.unique(np.concatenate([sets[i] for i in at]), return_inverse=True)
            own, block = owners[at].copy(), blocks[at]
            one_block = block.min() == block.max()
            for i in range(len(at)):
                other = (own != own[i]) & (one_block | (block != block[i]))
                if not other.any():
                    continue
                held = np.zeros(len(codes), dtype=bool)
                held[place[begins[i] : begins[i + 1]]] = True
                common = np.add.reduceat(held[place], begins[:-1], dtype=np.int64)
                linked = other & (100 * common >= percent * (sizes + sizes[i] - common))
                for joined in np.unique(own[linked]):
                    found.append((own[i], joined))
                    own[own == joined] = own[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    sizes = members.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = members.join(sizes, "band").withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cell = F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other"))
    dealt = stored(dealt.select(F.col("doc").alias("doc_id"), "own", "block", cell.alias("cell")))
    n_groups = max(1, dealt.count() // BLOCK)
    work = dealt.join(texts, "doc_id").withColumn("_group", F.pmod("cell", F.lit(n_groups)))
    return work.groupBy("_group").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose sets of shingles overlap by ``percent`` or more.

    Shingles are sequences of five words, A-Z taken as a-z; a shorter text is
    one shingle.  Returns per row doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links) and kept (whether that is the document itself).
    Texts that are null or without words link with nothing.  Rows that repeat a
    doc_id are one document with the links of all its texts.  Rows without a
    doc_id stay alone: their component_id is null and they are kept.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    columns = "doc_id string, n_shingles long, content binary, bands array<long>, sketch array<long>"
    signed = rows.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(_signatures, columns)
    signed = stored(signed.withColumn("doc_id", F.col("doc_id").cast("long")))
    linkable = signed.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    # Equal sets are one member of a bucket: the smallest id stands for them all.
    member = F.min(F.struct(F.col("doc_id").alias("doc"), "n_shingles", "sketch", "bands")).alias("m")
    members = stored(linkable.groupBy("content").agg(member).select("m.*"))
    profiles = members.select("doc", "n_shingles", "sketch")
    placed = members.select("doc", F.explode("bands").alias("band"))
    pivots = placed.groupBy("band").agg(F.min("doc").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    pivot = profiles.select(F.col("doc").alias("pivot"), F.struct("n_shingles", "sketch").alias("at_pivot"))
    pivots = stored(pivots.join(pivot, "pivot"))
    met = join_spread(placed, pivots.drop("n"), "band", "doc", pivots.select("band", "n"))
    met = stored(met.join(profiles, "doc"))
    x, y = met.alias("x"), met.alias("y")
    partner = (F.col("x.band") == F.col("y.band")) & (F.col("x.doc") != F.col("y.doc")) & _may_link("x", "y", percent)
    needed = stored(x.join(y, partner, "left_semi").select(F.col("doc").alias("doc_id")).distinct())
    texts = stored(rows.join(needed, "doc_id", "left_semi"))

    pairs = x.where(F.col("pivot") != F.col("doc")).where(_may_link("x", "at_pivot", percent))
    tried = stored(pairs.select(F.col("pivot").alias("a"), F.col("doc").alias("b")).distinct())
    links = stored(_verified(tried, texts, percent))
    found = components(links)

    # Members whom their pivot did not bring together: compare across components.
    owned = met.join(found, F.col("doc") == F.col("node"), "left")
    owned = owned.select("band", "doc", "n_shingles", "sketch", F.coalesce("component", "doc").alias("own"))
    split = owned.groupBy("band").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low < high").select("band")
    apart = stored(owned.join(split, "band"))
    x, y = apart.alias("x"), apart.alias("y")
    across = (F.col("x.band") == F.col("y.band")) & (F.col("x.own") != F.col("y.own"))
    likely = stored(x.join(y, across & _may_link("x", "y", percent), "left_semi").select("band", "doc", "own"))
    more = stored(_links_across(likely, texts, percent))
    if more.take(1):
        found = components(links.union(more))

    classes = linkable.groupBy("content").agg(F.min("doc_id").alias("first"))
    classes = classes.join(found, F.col("first") == F.col("node"), "left")
    classes = classes.select("content", F.coalesce("component", "first").alias("_class"))
    grouped = linkable.join(classes, "content").groupBy("doc_id").agg(F.min("_class").alias("component_id"))
    result = signed.select("doc_id", "n_shingles").join(grouped, "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
