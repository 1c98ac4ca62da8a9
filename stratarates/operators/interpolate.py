"""Values between dated ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def interpolated(points: Column, day: Column) -> Column:
    """The value on ``day`` of the straight lines through ``points``.

    ``points`` is an array of structs (date, value) in order of date.  Points whose
    value is NULL are skipped, so their neighbours bridge them.  Before the
    first known point and after the last, its value holds; without a known
    point the result is NULL.
    """
    known = F.filter(points, lambda p: p["value"].isNotNull())
    before = F.try_element_at(F.filter(known, lambda p: p["date"] <= day), F.lit(-1))
    after = F.try_element_at(F.filter(known, lambda p: p["date"] > day), F.lit(1))
    start, end = before["value"].cast("double"), after["value"].cast("double")
    share = F.datediff(day, before["date"]) / F.datediff(after["date"], before["date"])
    return F.coalesce(start + (end - start) * share, start, end)
