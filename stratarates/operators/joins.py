"""Joins to dimension tables, and the keys they rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(fact: DataFrame, dim: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Join ``fact`` to dimension ``dim`` on equal ``on`` columns.

    Spark ships ``dim`` whole to every executor when its size in bytes is below
    ``spark.sql.autoBroadcastJoinThreshold``, and shuffles both sides otherwise.
    NULL keys never match.
    """
    return fact.join(dim, on=on, how=how)


def assert_unique(df: DataFrame, key: list[str]) -> None:
    """Fail when two rows share ``key``."""
    if df.groupBy(*key).count().filter(F.col("count") > 1).limit(1).count():
        raise ValueError(f"key {key} is not unique")
