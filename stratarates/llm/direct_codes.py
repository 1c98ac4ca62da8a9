"""Token files with random access: directly addressable codes.

An id is cut into chunks of 8 bits.  Level 0 holds the lowest chunk of every
id.  A bitmap marks the ids that go on, and level 1 holds the next chunk of
just those, and so on.  The rank directory counts the marks before every 64th
id, so the chunk of any id at the next level is found by one lookup and one
population count.  No block is ever decoded to read a single token.

A level is stored as its number of ids (64-bit), the chunks, the bitmap padded
to whole 64-bit words, and the directory (one 32-bit count per word).  All
numbers are little-endian.  A level without marks is the last.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stratarates.llm.tokens import worker_encoder

SEGMENT_TOKENS = 1 << 20
SEGMENT = "part int, first long, n_tokens long, doc_ids array<long>, ends array<long>, codes binary"


def encode_ids(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned 32-bit ids."""
    ids, out = ids.astype(np.uint32), []
    while True:
        more = ids > 255
        words = np.zeros(-(-len(ids) // 64), dtype="<u8")
        bits = np.packbits(more, bitorder="little")
        words.view(np.uint8)[: len(bits)] = bits
        ranks = np.cumsum(np.bitwise_count(words), dtype="<u4") - np.bitwise_count(words)
        out += [np.array([len(ids)], "<u8").tobytes(), ids.astype(np.uint8).tobytes(), words.tobytes(), ranks.astype("<u4").tobytes()]
        if not more.any():
            return b"".join(out)
        ids = ids[more] >> np.uint32(8)


class DirectCodes:
    """Reads ids at any positions of one encoded sequence."""

    def __init__(self, data: bytes):
        self.levels, at = [], 0
        while at < len(data):
            n = int(np.frombuffer(data, "<u8", 1, at)[0])
            n_words = -(-n // 64)
            chunks = np.frombuffer(data, np.uint8, n, at + 8)
            words = np.frombuffer(data, "<u8", n_words, at + 8 + n)
            ranks = np.frombuffer(data, "<u4", n_words, at + 8 + n + 8 * n_words)
            self.levels.append((chunks, words, ranks))
            at += 8 + n + 12 * n_words

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def take(self, positions: np.ndarray) -> np.ndarray:
        """The ids at the given positions."""
        ids = np.zeros(len(positions), dtype="<u4")
        open_ = np.arange(len(positions))
        for level, (chunks, words, ranks) in enumerate(self.levels):
            ids[open_] |= chunks[positions].astype(np.uint32) << np.uint32(8 * level)
            if level + 1 == len(self.levels):
                break
            word, bit = words[positions >> 6], (positions & 63).astype(np.uint64)
            marked = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            positions = (ranks[positions >> 6] + below)[marked].astype(np.int64)
            open_ = open_[marked]
        return ids


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode texts in ascending order of doc_id and write them under ``path``.

    Every document's ids are followed by ``end_id``.  Documents are dealt to
    tasks by ranges of doc_id; a task writes segments of about a million
    tokens, each with its documents' ids and ends.  ``part`` is the range and
    ``first`` the number of tokens before the segment in that range.  The
    container is Parquet, so the files can lie in any store that Spark writes
    to and a lost task leaves nothing behind.  A null text counts as empty,
    null ids come first, and rows that repeat a doc_id follow each other.
    """

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = worker_encoder(tokenizer_json), end_id.to_bytes(4, "little")
        part, first = TaskContext.get().partitionId(), 0
        doc_ids, ends, ids, n = [], [], [], 0

        def segment() -> pd.DataFrame:
            codes = encode_ids(np.frombuffer(b"".join(ids), "<u4"))
            row = part, first, n, doc_ids, ends, codes
            return pd.DataFrame([row], columns=["part", "first", "n_tokens", "doc_ids", "ends", "codes"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                ids.append(encode(text) + end)
                n += len(ids[-1]) // 4
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                ends.append(n)
                if n >= SEGMENT_TOKENS:
                    yield segment()
                    first += n
                    doc_ids, ends, ids, n = [], [], [], 0
        if doc_ids:
            yield segment()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", F.col("doc_id").cast("long").alias("_order"))
    dealt = texts.repartitionByRange(parts, "_order").sortWithinPartitions("_order", "text").drop("_order")
    dealt.mapInPandas(segments, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: doc_id, start, and its ids as binary.

    ``start`` counts the tokens of all documents before it.  The bases of the
    parts come from a table with one row per part.
    """

    return _documents(spark, path, "ids binary", lambda ids: (ids.tobytes(),))


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_token_files``, with the number and checksum of the ids."""
    return _documents(spark, path, "n_tokens long, ids_crc32 long", lambda ids: (len(ids), zlib.crc32(ids.tobytes())))


def _documents(spark: SparkSession, path: str, columns: str, values) -> DataFrame:
    names = [c.split()[0] for c in columns.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for base, doc_ids, ends, codes in zip(batch["base"], batch["doc_ids"], batch["ends"], batch["codes"]):
                reader, rows, start = DirectCodes(codes), [], 0
                tokens = reader.take(np.arange(len(reader)))
                for doc_id, end in zip(doc_ids, ends.tolist()):
                    rows.append((doc_id, base + start, *values(tokens[start:end])))
                    start = end
                out = pd.DataFrame(rows, columns=["doc_id", "start", *names])
                out["doc_id"] = pd.array([None if pd.isna(d) else int(d) for d in doc_ids], dtype="Int64")
                yield out

    files = spark.read.schema(SEGMENT).parquet(path)
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    bases = parts.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # There is one base per task that wrote files.
    placed = files.join(F.broadcast(bases), "part").select((F.col("_before") + F.col("first")).alias("base"), "doc_ids", "ends", "codes")
    return placed.mapInPandas(read, f"doc_id long, start long, {columns}")
