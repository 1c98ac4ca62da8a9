"""Sharing out counts whose sex, age or area is unknown.

Within each group, the count of the unknown member U is shared among the
known members in proportion to their counts: a known value v becomes
v + v / K * U, with K the sum of known values.  If K is 0 the known values
stay and U is lost; if any value of the group is NULL, all outputs are NULL.
Unknown rows are dropped.  The kernel is window arithmetic, so it runs as
generated code with no Python per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W


def _totals(known: Column, v: Column) -> tuple[Column, Column, Column]:
    """Sum of known values, sum of unknown ones, number of NULLs."""
    return F.sum(F.when(known, v)), F.sum(F.when(~known, v)), F.count_if(v.isNull())


def _shared(v: Column, k: Column, u: Column, nulls: Column) -> Column:
    spread = F.when(k == 0, v).otherwise(v + v / k * F.coalesce(u, F.lit(0.0)))
    return F.when(nulls == 0, spread)


def share_unknown(
    df: DataFrame, group: list[str], member: str, unknown: str, value: str = "value"
) -> DataFrame:
    """Share ``value`` of rows with ``member == unknown`` among the other rows
    of each ``group``, then drop the unknown rows."""
    w = W.partitionBy(*group)
    known = F.col(member) != F.lit(unknown)
    k, u, nulls = (total.over(w) for total in _totals(known, F.col(value).cast("double")))
    shared = _shared(F.col(value).cast("double"), k, u, nulls)
    return (
        df.select(*[c for c in df.columns if c != value], shared.alias(value), known.alias("_known"))
        .filter("_known")
        .select(*df.columns)
    )


def share_unknown_by_totals(
    df: DataFrame, group: list[str], member: str, unknown: str, value: str = "value"
) -> DataFrame:
    """Like ``share_unknown``, for groups too large for one task: their totals
    are summed in parts and joined back to the rows."""
    known = F.col(member) != F.lit(unknown)
    v = F.col(value).cast("double")
    k, u, nulls = _totals(known, v)
    totals = df.groupBy(*(F.col(c).alias(f"_{c}") for c in group)).agg(k.alias("_k"), u.alias("_u"), nulls.alias("_nulls"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    joined = df.where(known).join(totals, same)
    shared = _shared(v, F.col("_k"), F.col("_u"), F.col("_nulls")).alias(value)
    return joined.select(*(shared if c == value else F.col(c) for c in df.columns))
