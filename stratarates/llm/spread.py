"""Joins whose common keys are spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 1000


def join_spread(rows: DataFrame, table: DataFrame, key: str, by: str, counts: DataFrame) -> DataFrame:
    """Join many rows with the few that ``table`` has for each key.

    ``counts`` holds each key and n, how many rows have it; it is read twice, so it
    should be stored.  A key with more than 1 / SHARES of all rows is dealt into parts
    by the hash of the column ``by``, and every part gets its own copy of what the
    table has.  Fewer than SHARES keys are that common, whatever the size of the tables,
    so their list can be broadcast.
    """
    total = counts.agg(F.sum("n")).first()[0] or 1
    parts = F.least("n", F.ceil(F.col("n") * SHARES / total))
    common = F.broadcast(counts.where(F.col("n") * SHARES > total).select(key, parts.alias("_parts")))
    last = F.coalesce("_parts", F.lit(1)) - 1
    dealt = rows.join(common, key, "left").withColumn("_part", F.pmod(F.xxhash64(by), last + 1))
    copies = table.join(common, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return dealt.drop("_parts").join(copies.drop("_parts"), [key, "_part"]).drop("_part")
