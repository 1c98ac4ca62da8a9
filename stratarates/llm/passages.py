"""Repeated passages, found by content-defined chunking.

A gear hash rolls over a text's words: it shifts by a quarter of its width and
adds the next word's code, so it depends on the last four words only.  A chunk
ends where the hash is lower than at its neighbours, which makes chunks of five
words or more whose borders move along with the text when something is
inserted before them.  Chunks are deduplicated by digest, and so are pairs of
neighbouring chunks.  A run of repeated chunks whose pairs are repeated as well is a
repeated passage once it is long enough; familiar phrases in a new order are not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stratarates.llm.tables import stored
from stratarates.llm.words import mix, row_bounds, small_batches, split_words

REACH = 4  # a chunk border has the lowest hash within this many words
LEAST_WORDS = 20


def chunk_ends(codes: np.ndarray) -> np.ndarray:
    """Where the chunks of one text end, from the hashes of its words."""
    n, gear = len(codes), codes.copy()
    for back in range(1, 4):
        gear[back:] += codes[: max(n - back, 0)] << np.uint64(16 * back)
    if n <= 2 * REACH:
        return np.array([n] if n else [], dtype=np.int64)
    around = np.lib.stride_tricks.sliding_window_view(gear, 2 * REACH + 1)
    here = gear[REACH : n - REACH]
    low = (here == around.min(axis=1)) & (here < around[:, :REACH].min(axis=1))
    return np.append(np.flatnonzero(low) + REACH, n)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in small_batches(batches):
        words = split_words(pa.array(batch["text"], pa.string()))
        bounds = row_bounds(words.row, len(batch))
        rows = []
        for doc_id, a, b in zip(batch["doc_id"], bounds[:-1].tolist(), bounds[1:].tolist()):
            if a == b:
                continue
            ends = chunk_ends(words.hash[a:b])
            begins = np.concatenate(([0], ends[:-1]))
            place = np.arange(b - a) - np.repeat(begins, ends - begins)
            digest = np.add.reduceat(mix(words.hash[a:b] + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), begins)
            before = np.concatenate((digest[:1], digest[:-1]))
            pair = mix(before * np.uint64(0xD1342543DE82EF95) + digest)
            rows.append((np.full(len(ends), doc_id), begins, ends - begins, digest.view(np.int64), pair.view(np.int64)))
        if rows:
            parts = [np.concatenate(part) for part in zip(*rows)]
            yield pd.DataFrame(dict(zip(("doc_id", "word", "n_words", "digest", "pair"), parts)))


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of at least ``least_words`` words that occurred before, in a text of a
    smaller doc_id or earlier in the same text.

    Returns doc_id, first_word and n_words of every repeat, counted in words of
    the text, and ``source_ids``, the documents that first had its chunks.  The
    first occurrence, by doc_id and place, is not a repeat.  Null and empty
    texts have no passages; rows without a doc_id are left out.  Rows that repeat
    a doc_id count as one document, whose texts do not repeat each other.
    """
    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    chunks = stored(rows.mapInPandas(_chunks, "doc_id long, word long, n_words long, digest long, pair long"))
    firsts = (
        chunks.groupBy("digest").agg(F.min(F.struct("doc_id", "word")).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "first")
    )
    place = F.struct("doc_id", "word")
    known = chunks.join(firsts, "digest")
    pairs = known.groupBy("pair").agg(F.min(place).alias("first_pair"))
    again = known.where(place != F.col("first")).join(pairs, "pair")
    by_place = W.partitionBy("doc_id").orderBy("word")
    follows = F.lag(F.col("word") + F.col("n_words")).over(by_place) == F.col("word")
    fresh = ~F.coalesce(follows & (place != F.col("first_pair")), F.lit(False))
    runs = again.withColumn("fresh", fresh.cast("long")).withColumn("run", F.sum("fresh").over(by_place))
    passages = runs.groupBy("doc_id", "run").agg(
        F.min("word").alias("first_word"), F.sum("n_words").alias("n_words"), F.collect_set("first.doc_id").alias("source_ids")
    )
    return passages.where(F.col("n_words") >= least_words).select("doc_id", "first_word", "n_words", "source_ids")


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Cut repeated passages out of the texts.

    Keeps every column and sets ``n_chars`` where there is one.  A document of
    which nothing remains is dropped; one without passages is left as it is.
    """
    cuts = passages.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("first_word", "n_words")).alias("_cuts"))

    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = texts.copy()
        for i, own in enumerate(spans):
            if own is not None and texts.iloc[i]:
                words = split_words(pa.array([texts.iloc[i]], pa.string()))
                data, parts, at = texts.iloc[i].encode(), [], 0
                for span in sorted((s["first_word"], s["n_words"]) for s in own):
                    parts.append(data[at : words.start[span[0]]])
                    after = span[0] + span[1]
                    at = words.start[after] if after < len(words.start) else len(data)
                out.iloc[i] = b"".join([*parts, data[at:]]).decode()
        return out

    # Filter and length below read the result.  Were it deterministic, Spark would cut once for each of them.
    cut = F.pandas_udf(cut, "string").asNondeterministic()
    joined = docs.join(cuts, F.col("doc_id") == F.col("_doc"), "left")
    text = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(cut("text", "_cuts"))
    joined = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("_cuts").isNull(), F.col("n_chars")).otherwise(F.char_length("text")))
    return joined.where(F.col("_cuts").isNull() | (F.trim("text") != "")).select(*docs.columns)
