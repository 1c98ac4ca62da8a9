"""Pearson correlation as a built-in aggregate expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: str, y: str, complete: bool = False) -> Column:
    """Pearson r over rows where both ``x`` and ``y`` are non-NULL.

    NULL, never an error or NaN, when fewer than two pairs remain or a
    variance is 0.  With ``complete`` the result is NULL as soon as either
    column holds a NULL in the group.
    """
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    if complete:
        n = F.count(F.lit(1))
        r = F.when((F.count(x) == n) & (F.count(y) == n), r)
    return r
