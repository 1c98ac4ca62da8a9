"""Direct standardization of stratified rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

# Output column -> weight column of the two standard populations.
STANDARDS = {"national": "w_national", "reference": "w_reference"}


def standardized(df: DataFrame, by: list[str], rate: str = "rate", prefix: str = "st_") -> DataFrame:
    """Sum of rate x weight over the strata of each ``by`` group, for both
    standards (NULL products are skipped)."""
    return df.groupBy(*by).agg(
        *[F.sum(F.col(rate) * F.col(w)).alias(f"{prefix}{name}") for name, w in STANDARDS.items()]
    )


def standardized_within(df: DataFrame, by: list[str], rate: str = "rate") -> DataFrame:
    """Weights renormalized within each group: sum(rate x w) / sum(w)."""
    return df.groupBy(*by).agg(
        *[
            F.try_divide(F.sum(F.col(rate) * F.col(w)), F.sum(w)).alias(f"st_{name}")
            for name, w in STANDARDS.items()
        ]
    )


def running_total(df: DataFrame, col: str, by: list[str], order: str, out: str) -> DataFrame:
    """Running sum of ``col`` in ``order`` within ``by``, the row included;
    NULL values are skipped."""
    w = W.partitionBy(*by).orderBy(order).rowsBetween(W.unboundedPreceding, W.currentRow)
    return df.withColumn(out, F.sum(col).over(w))
