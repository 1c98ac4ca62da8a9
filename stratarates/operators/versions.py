"""Versioned daily counts: validity rules and latest-version selection.

A reporting unit may publish the same (unit, area, sex, age group, day) cell
several times: exact re-sends, revisions with other counts, late rows.  The
current table keeps, per key, the version with the greatest ``published_at``.
When several rows share that time, copies count once and each count is the
largest non-NULL value among them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratarates.functions.periods import week_monday

KEY = ["unit_id", "area", "sex", "age_group", "day"]
COUNTS = ["num_cases", "num_hosp", "num_icu", "num_deaths"]

# Sex codes of the daily counts: male, female, unknown.
SEX_CODES = ["H", "M", "NC"]
# Age-group labels of the daily counts, the last one meaning unknown.
AGE_GROUPS = ["0-9", "10-19", "20-29", "30-39", "40-49", "50-59", "60-69", "70-79", "80+", "NC"]

CURRENT_COLUMNS = KEY + COUNTS + ["published_at", "versions"]

# Sex and age group of a valid row as one small number, which makes the rows that
# are shuffled and held in memory a third smaller.
STRATUM_KEY = ["unit_id", "area", "stratum", "day"]
# Rows among which one task chooses versions.  It holds them in memory, in several tables
# that take up to 1 kB a row together; what doesn't fit is spilled to disk.
ROWS_PER_TASK = 500_000


def rejection_reason(df: DataFrame) -> Column:
    """First failed rule of a daily row, or NULL for a valid row.

    Rules, in order: null_area, bad_sex, bad_age, negative_count.  Codes are
    compared exactly; a NULL count is valid.
    """
    negative = F.lit(False)
    for c in COUNTS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    return (
        F.when(F.col("area").isNull(), F.lit("null_area"))
        .when(~F.coalesce(F.col("sex").isin(SEX_CODES), F.lit(False)), F.lit("bad_sex"))
        .when(~F.coalesce(F.col("age_group").isin(AGE_GROUPS), F.lit(False)), F.lit("bad_age"))
        .when(negative, F.lit("negative_count"))
    )


def split_valid(daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with a ``reason`` column)."""
    tagged = daily.withColumn("reason", rejection_reason(daily))
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    rejected = tagged.filter(F.col("reason").isNotNull())
    return valid, rejected


def collapse_versions(valid: DataFrame) -> DataFrame:
    """One row per (key, published_at): copies and same-time rows merged by
    taking each count's largest non-NULL value.

    The aggregate combines rows map-side before its shuffle, so a group of
    exact re-sends, however large, leaves each map task as a single row and
    never lands whole in one reduce task.
    """
    return valid.groupBy(*KEY, "published_at").agg(*[F.max(c).alias(c) for c in COUNTS])


def _codes(labels: list[str]) -> Column:
    return F.array(*[F.lit(label) for label in labels])


def with_stratum(valid: DataFrame) -> DataFrame:
    """Valid rows with ``stratum`` in place of ``sex`` and ``age_group``."""
    sex = F.array_position(_codes(SEX_CODES), F.col("sex")) - 1
    age = F.array_position(_codes(AGE_GROUPS), F.col("age_group")) - 1
    return valid.withColumn("stratum", (age * len(SEX_CODES) + sex).cast("int")).drop("sex", "age_group")


def without_stratum(df: DataFrame) -> DataFrame:
    """``stratum`` written as ``sex`` and ``age_group`` again."""
    n = len(SEX_CODES)
    return df.withColumns({
        "sex": F.get(_codes(SEX_CODES), F.pmod("stratum", F.lit(n))),
        "age_group": F.get(_codes(AGE_GROUPS), F.floor(F.col("stratum") / n).cast("int")),
    }).drop("stratum")


def collapse_strata(valid: DataFrame, *also: str) -> DataFrame:
    """``collapse_versions`` for rows with a ``stratum``; columns ``also``, which
    follow from the key, are kept."""
    return valid.groupBy(*STRATUM_KEY, *also, "published_at").agg(*[F.max(c).alias(c) for c in COUNTS])


def dealt(rows: DataFrame, keys: list[str], count: int, each: int) -> DataFrame:
    """``rows``, ``count`` in all, with equal ``keys`` in one task and about ``each`` in
    every task, so that more rows make more tasks and not larger ones."""
    tasks = math.ceil(count / each)
    return rows.repartition(tasks, *keys) if tasks > 1 else rows.repartition(*keys)


def dealt_by_week(rows: DataFrame, count: int = 0) -> DataFrame:
    """Rows with a ``stratum``, every area's week and stratum in one task.

    That fits versions and copies of a key as well as sums over a week: neither
    shuffles the rows again.  Floods of copies must be combined before.  ``count``
    is the number of rows, if known: without it, Spark's settings size the tasks.
    """
    dated = rows.withColumn("week_start", week_monday("day"))
    return dealt(dated, ["area", "stratum", "week_start"], count, ROWS_PER_TASK)


def latest_by_week(dealt: DataFrame) -> DataFrame:
    """Latest counts per key, from one row per key and publication time."""
    return dealt.groupBy(*STRATUM_KEY, "week_start").agg(*[F.max_by(c, "published_at").alias(c) for c in COUNTS])


def key_versions(valid: DataFrame) -> DataFrame:
    """Per key: the latest version's counts and time, the number of distinct
    publication times, and the first version's time and case count.

    After ``collapse_versions`` each (key, published_at) is unique, so
    ``max_by``/``min_by`` on the publication time pick whole versions; their
    buffers are fixed-width, which keeps the aggregate hash-based and lets it
    combine a key's versions map-side too, so a key revised many times does
    not concentrate in one task either.
    """
    versions = collapse_versions(valid)
    pub = F.col("published_at")
    return versions.groupBy(*KEY).agg(
        *[F.max_by(c, pub).alias(c) for c in COUNTS],
        F.max(pub).alias("published_at"),
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.min(pub).alias("first_published"),
        F.min_by("num_cases", pub).alias("first_num_cases"),
    )


def current_rows(valid: DataFrame) -> DataFrame:
    """The current table: latest version per key with its version count."""
    return key_versions(valid).select(*CURRENT_COLUMNS)
