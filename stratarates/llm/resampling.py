"""Importance resampling towards a target distribution of texts.

Words and pairs of words are hashed into buckets.  A bucket's gain says how much
more common it is in the target texts than in the corpus, and a document's weight
is the mean gain of its features.  Adding random noise of the Gumbel
distribution to the weights and taking the highest sums draws documents without
replacement, each in proportion to its importance.

The lowest score drawn is found by bisection: repeated exact counts over the
stored scores narrow it down, first among scores and then among the doc_ids tied
at the last one.  Only the drawn rows are then sorted, in ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratarates.llm.tables import stored
from stratarates.llm.words import small_batches, split_words, text_bytes

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
CUTS = 32  # thresholds that one counting job tries
LONG_WORD = 64  # longer words are hashed one at a time
# Words are runs of digits, letters a-z (A-Z after lower-casing) and all bytes above 127.
_GAPS = np.ones(256, dtype=bool)
_GAPS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# What each byte value does to a CRC-32 register: crc32 of one byte is this but for constants.
_STEP = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], dtype=np.uint32)
_STEP ^= _STEP[0]


def _run(register: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 registers after reading a range of bytes each."""
    register, at, eight = register.copy(), start.copy(), np.uint32(8)
    long = end - start > LONG_WORD
    for i in np.flatnonzero(long):
        register[i] = crc32(data[start[i] : end[i]].tobytes(), int(~register[i])) ^ 0xFFFFFFFF
    left = np.flatnonzero(~long & (end > start))
    while len(left):
        own = register[left]
        register[left] = _STEP[(own ^ data[at[left]]) & np.uint32(255)] ^ (own >> eight)
        at[left] += 1
        left = left[at[left] < end[left]]
    return register


def feature_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number and bucket of every feature, and each row's number of words.

    Features are all words, and all pairs of neighbouring words joined by a space.
    """
    words = split_words(texts, gaps=_GAPS)
    data = _LOWER[text_bytes(texts)[0]]
    fresh = np.full(len(words.row), 0xFFFFFFFF, dtype=np.uint32)
    single = _run(fresh, data, words.start, words.end)
    space = np.uint32(32)
    joined = _STEP[(single[:-1] ^ space) & np.uint32(255)] ^ (single[:-1] >> np.uint32(8))
    paired = np.flatnonzero(words.row[1:] == words.row[:-1])
    double = _run(joined[paired], data, words.start[paired + 1], words.end[paired + 1])
    rows = np.concatenate((words.row, words.row[paired]))
    return rows, ~np.concatenate((single, double)) % np.uint32(buckets), np.bincount(words.row, minlength=len(texts))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features all texts have in each bucket.

    A task adds up its own texts, so at most ``buckets`` numbers leave it, and
    as many reach the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in small_batches(batches):
            _, found, _ = feature_buckets(pa.array(batch["text"], pa.string()), buckets)
            total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    counts = np.zeros(buckets, dtype=np.int64)
    for row in texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target,
    rounded down; every bucket counts as seen once more than it was."""
    n = len(corpus)
    odds = ((target + 1.0) * (corpus.sum() + n)) / ((corpus + 1.0) * (target.sum() + n))
    return np.floor(1000 * np.log(odds)).astype(np.int64)


def weigh_texts(text: str, gains: np.ndarray) -> Column:
    """A struct of a text's number of words, of features and its mean gain."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        parts = []
        for batch in small_batches([texts.to_frame("text")]):
            rows, found, n_words = feature_buckets(pa.array(batch["text"], pa.string()), len(gains))
            n_features = np.maximum(2 * n_words - 1, 0)
            order = np.bincount(rows, weights=gains[found], minlength=len(batch)).astype(np.int64)
            parts.append(pd.DataFrame({"n_words": n_words, "n_features": n_features, "weight": order // np.maximum(n_features, 1)}))
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"n_words": [], "n_features": [], "weight": []}, dtype=np.int64)

    return weigh(text)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """1000 times a Gumbel number that seed and doc_id alone decide, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def least_reaching(values: DataFrame, column: str, n: int) -> int | None:
    """The smallest value v of a column of longs with at least n rows of v or less.

    Every job counts the rows up to some thresholds between the bounds, and
    the next one looks between two of them.  None if there are fewer rows.
    """
    low, high, rows = values.agg(F.min(column), F.max(column), F.count(column)).first()
    if n > rows or not rows:
        return None
    while low < high:
        cuts = sorted({low + (high - low) * i // CUTS for i in range(CUTS)})
        counts = values.agg(*(F.count_if(F.col(column) <= cut) for cut in cuts)).first()
        enough = [cut for cut, count in zip(cuts, counts) if count >= n]
        short = [cut for cut, count in zip(cuts, counts) if count < n]
        low, high = (short[-1] + 1 if short else low), (enough[0] if enough else high)
    return low


def with_ranks(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Number rows from 1 in a total order, sorted in ranges of about equal size."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()
    placed = stored(ranges.withColumn("_part", F.shiftright(place, 33)).withColumn("_at", place.bitwiseAND((1 << 33) - 1)))
    sizes = sorted(map(tuple, placed.groupBy("_part").count().collect()))  # one row per range
    before, starts = 1, []
    for part, size in sizes:
        starts.append((part, before))
        before += size
    starts = rows.sparkSession.createDataFrame(starts, "_part long, _start long")
    return placed.join(F.broadcast(starts), "_part").withColumn("rank", F.col("_start") + F.col("_at")).drop("_part", "_at", "_start")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED
) -> DataFrame:
    """Draw ``percent`` of the documents, likelier ones in the target first.

    Returns per row doc_id, n_features, weight, score and rank.  Documents of
    fewer than ``least_words`` words are scored but not drawn; the rank of an undrawn one
    is null.  Equal scores go to the smaller doc_id.  Null texts have no features
    and weight 0.  Rows without a doc_id have no score and are not drawn; rows that
    repeat the last drawn doc_id and score are drawn together.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), weigh_texts("text", gains).alias("w")).select("doc_id", "w.*")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
    result = ["doc_id", "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("long").alias("rank")
    able = scored.where((F.col("n_words") >= least_words) & F.col("score").isNotNull()).select("doc_id", (-F.col("score")).alias("cost"))
    n = able.count() * percent // 100
    cost = least_reaching(able, "cost", n) if n else None
    if cost is None:
        return scored.select(*result, undrawn)
    tied = able.where(F.col("cost") == cost)
    last = least_reaching(tied, "doc_id", n - able.where(F.col("cost") < cost).count())
    above = (F.col("score") > -cost) | ((F.col("score") == -cost) & (F.col("doc_id") <= last))
    drawn = F.coalesce((F.col("n_words") >= least_words) & above, F.lit(False))
    ranked = with_ranks(scored.where(drawn).select(*result), [F.col("score").desc(), F.col("doc_id").asc()])
    return ranked.select(*result, "rank").union(scored.where(~drawn).select(*result, undrawn))
