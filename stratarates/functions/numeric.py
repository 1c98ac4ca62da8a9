"""Null-aware arithmetic and aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c: Column | str) -> Column:
    """Sum that is NULL as soon as one contributing value is NULL, unlike
    ``F.sum``, which skips NULLs."""
    x = _col(c)
    return F.when(F.count(x) == F.count(F.lit(1)), F.sum(x))


def strict_mean(c: Column | str) -> Column:
    """Mean that is NULL as soon as one contributing value is NULL."""
    x = _col(c)
    return F.when(F.count(x) == F.count(F.lit(1)), F.avg(x))


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as DOUBLE; NULL when either side is NULL or ``den`` is 0,
    never NaN or infinity."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def age_band(age: Column | str, width: int, top: int) -> Column:
    """Lower bound of the ``width``-year band holding ``age``, top-coded at
    ``top``.  NULL stays NULL."""
    a = _col(age)
    band = a - F.pmod(a, F.lit(width))
    return F.when(band > top, F.lit(top)).otherwise(band).cast("int")
