"""ISO-8601 calendar expressions.

All of them stay inside Spark's built-in expressions, so they compile into
whole-stage code and work with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_monday(day: Column | str) -> Column:
    """Monday of the ISO week holding ``day`` (a DATE)."""
    return F.trunc(_col(day), "week")


def iso_year(day: Column | str) -> Column:
    """ISO week-numbering year: the year of the week's Thursday."""
    return F.year(F.date_add(week_monday(day), 3)).cast("int")


def iso_week(day: Column | str) -> Column:
    """ISO week number, 1 to 53."""
    return F.weekofyear(_col(day)).cast("int")


def monday_of_iso_week(year: Column | str, week: Column | str) -> Column:
    """Monday of ISO week ``week`` of ISO year ``year``.

    Week 1 is the week holding 4 January, so its Monday is 4 January minus
    that day's offset from Monday.
    """
    jan4 = F.make_date(_col(year), F.lit(1), F.lit(4))
    week1 = F.date_sub(jan4, F.weekday(jan4))
    return F.date_add(week1, (_col(week) - 1) * 7)


def parse_week_label(label: Column | str, sep: str) -> tuple[Column, Column]:
    """Split labels such as ``2020SM02`` (sep ``SM``) or ``2019W52`` (sep ``W``)
    into integer ISO year and week; malformed text gives NULL."""
    c = _col(label)
    year = F.split_part(c, F.lit(sep), F.lit(1)).try_cast("int")
    week = F.split_part(c, F.lit(sep), F.lit(2)).try_cast("int")
    return year, week


def assign_period(date: Column | str, breaks: list, labels: list[str]) -> Column:
    """Label of the interval [breaks[i], breaks[i+1]) holding ``date``;
    NULL outside all intervals."""
    d = _col(date)
    out = None
    for lo, hi, label in zip(breaks[:-1], breaks[1:], labels):
        cond = (d >= F.lit(lo)) & (d < F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out
