"""Reconciling parts with reported totals.

Death exports report an all-ages total and a sex total beside their parts,
and the two disagree.  ``rescale_to_total`` scales the parts of each group so
they sum to its reported total; ``split_total_by_sex`` then shares each age's
total between the sexes in proportion.  Both are window arithmetic over one
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W


def rescale_to_total(df: DataFrame, group: list[str], value: str = "deaths", total_flag: str = "is_total") -> DataFrame:
    """Scale the part rows of each group to the group's total row.

    A part becomes part * total / sum(parts); NULL when that sum is 0, when the
    total is missing or NULL, or when any part is NULL.  Total rows are dropped.
    """
    w = W.partitionBy(*group)
    part = ~F.col(total_flag)
    v = F.col(value).cast("double")
    total = F.max(F.when(F.col(total_flag), v)).over(w)
    n_parts = F.count(F.when(part, 1)).over(w)
    n_known = F.count(F.when(part, v)).over(w)
    parts = F.when(n_parts == n_known, F.sum(F.when(part, v)).over(w))
    scaled = F.try_divide(v * total, parts)
    return (
        df.select(*[c for c in df.columns if c != value], scaled.alias(value))
        .filter(part)
        .drop(total_flag)
    )


def split_total_by_sex(df: DataFrame, group: list[str], value: str = "deaths", sex: str = "sex") -> DataFrame:
    """Share each group's ``total`` row between ``male`` and ``female`` in
    proportion to their values; both get 0 when male + female is 0.  The
    total row is kept as it is."""
    w = W.partitionBy(*group)
    v = F.col(value).cast("double")
    male = F.max(F.when(F.col(sex) == "male", v)).over(w)
    female = F.max(F.when(F.col(sex) == "female", v)).over(w)
    total = F.max(F.when(F.col(sex) == "total", v)).over(w)
    both = male + female
    share = F.when(both == 0, F.lit(0.0)).otherwise(total * v / both)
    out = F.when(F.col(sex).isin("male", "female"), share).otherwise(v)
    return df.select(*[c for c in df.columns if c != value], out.alias(value))
