"""Stable shards: jump consistent hashing without a ring table.

A row's key alone decides its shard.  Adding a shard moves only the rows that
the new shard takes, about one in n + 1.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def jump_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard, from 0 to n_shards - 1, of every 64-bit key.

    Each key jumps forward through shard numbers, by steps that its own random
    sequence sets, and stays where the next jump would leave the range.
    """
    keys = keys.astype(np.uint64)
    shard = np.zeros(len(keys), dtype=np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = 2.0**31 / ((keys[moving] >> np.uint64(33)).astype(np.float64) + 1)
        target = ((shard[moving] + 1) * step).astype(np.int64)
        inside = target < n_shards
        moving = moving[inside]
        shard[moving] = target[inside]
    return shard


def shard_of(key: Column | str, n_shards: int) -> Column:
    """Shard number of a key of any type that Spark can hash.

    A null key counts as one more value, so all rows with a null key share a
    shard.
    """

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_shards(keys.to_numpy(), n_shards).astype(np.int32))

    return jump(F.xxhash64(key))


def with_slots(df: DataFrame, shard: str, order: list[str], slot: str = "slot", parts: int | None = None) -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    A shard may hold far more rows than one task can sort, so it is dealt into
    parts by a hash of the ordering columns.  Rows are numbered within a part
    and the sizes of the parts before it are added; that table has one row per
    shard and part.  Equal rows get different slots.
    """
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_part", F.pmod(F.hash(*order), F.lit(parts)))
    sizes = dealt.groupBy(F.col(shard).alias("_shard"), F.col("_part").alias("_p")).agg(F.count("*").alias("_rows"))
    before = W.partitionBy("_shard").orderBy("_p").rowsBetween(W.unboundedPreceding, -1)
    sizes = sizes.select("_shard", "_p", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(W.partitionBy(shard, "_part").orderBy(*order)) - 1
    numbered = dealt.withColumn("_place", place)
    same = F.col(shard).eqNullSafe(F.col("_shard")) & (F.col("_part") == F.col("_p"))
    columns = [F.col(c) for c in df.columns]
    return numbered.join(sizes, same).select(*columns, (F.col("_place") + F.col("_before")).alias(slot))


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """Place documents by doc_id: shard, slot in it, and the shard after growth.

    ``grown_shard`` is the place once one more shard exists: the same shard or
    the new one.  ``size`` is the text's UTF-8 bytes plus 8 for the id; a null
    text has no bytes and the checksum of an empty one.  Rows that repeat a
    doc_id go to the same shard, in slots of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of("doc_id", n_shards).alias("shard"),
        shard_of("doc_id", n_shards + 1).alias("grown_shard"),
    )
    slots = with_slots(placed, "shard", ["doc_id", "text_crc32", "size"])
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write whole documents as Parquet, one folder ``shard=N`` for each shard."""
    docs.withColumn("shard", shard_of(key, n_shards)).write.partitionBy("shard").parquet(path)
