"""Period life tables from death rates by age band."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stratarates.functions.numeric import ratio


def life_table(rates: DataFrame, by: list[str], hazard: str, width: int, top: int, age: str = "age") -> DataFrame:
    """Remaining life expectancy at the start of every age band.

    ``rates`` holds one row per group and band of ``width`` years; ``hazard`` is
    the band's constant yearly death rate and the band ``top`` is open.  Adds
    ``survivors``, the share of newborns alive at the start of the band, and
    ``expectancy``, the years they can still expect.  A group that lacks a
    band or a rate, or in which nobody dies in the open band, gets NULL for
    all its expectancies.

    A group has ``top / width + 1`` rows, so its windows are small.
    """
    group = W.partitionBy(*by)
    younger = group.orderBy(age).rowsBetween(W.unboundedPreceding, -1)
    older = group.orderBy(age).rowsBetween(W.currentRow, W.unboundedFollowing)
    m = F.col(hazard)
    survivors = F.exp(-width * F.coalesce(F.sum(m).over(younger), F.lit(0.0)))
    within = F.when(m == 0, F.lit(float(width))).otherwise(F.try_divide(-F.expm1(-width * m), m))
    lived = F.col("survivors") * F.when(F.col(age) == top, ratio(F.lit(1.0), m)).otherwise(within)
    full = F.count("_lived").over(group) == top // width + 1
    return (
        rates.withColumn("survivors", survivors)
        .withColumn("_lived", lived)
        .withColumn("expectancy", F.when(full, ratio(F.sum("_lived").over(older), "survivors")))
        .drop("_lived")
    )
