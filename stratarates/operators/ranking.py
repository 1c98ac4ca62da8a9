"""Ranks of regions on small per-group result tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import Window as W


def average_rank(value: str, by: list[str]) -> Column:
    """Ascending rank of ``value`` within ``by``, ties given the mean of their
    positions; NULL values get NULL and do not take a position."""
    ordered = W.partitionBy(*by).orderBy(F.col(value).asc_nulls_last())
    peers = W.partitionBy(*by, value)
    r = F.rank().over(ordered) + (F.count(F.lit(1)).over(peers) - 1) / 2.0
    return F.when(F.col(value).isNotNull(), r.cast("double"))


def relative_to_max(value: str, by: list[str], scale: float, clamp: bool) -> Column:
    """``value / max(value) * scale`` within ``by``; NULL when the max is 0.
    With ``clamp`` a negative value gives 0."""
    top = F.max(value).over(W.partitionBy(*by))
    rel = F.try_divide(F.col(value), top) * F.lit(scale)
    out = F.when(top == 0, F.lit(None).cast("double"))
    if clamp:
        out = out.when(F.col(value) < 0, F.lit(0.0))
    return out.otherwise(rel)
