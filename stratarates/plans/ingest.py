"""Ingestion of published daily counts and the monitoring jobs built on it.

``ingest_daily_counts`` validates the raw rows, sends invalid rows to a
quarantine table with a reason, and keeps the latest version of every
(unit, area, sex, age group, day) key.  The result is written once per
session to the workspace; the rollups, monitoring reports and the
surveillance chain read it from there.  Re-running on the same input writes
a fresh folder with the same content, so a stopped run is simply restarted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from stratarates.functions.periods import iso_week, iso_year
from stratarates.operators.joins import lookup_join
from stratarates.operators.versions import (
    CURRENT_COLUMNS,
    KEY,
    current_rows,
    key_versions,
    split_valid,
    with_stratum,
)
from stratarates.plans.workspace import Workspace
from stratarates.sources.tables import read_source
from stratarates.streaming.published import merge_published

# Where daily counts come from: rows published and revised by reporting units,
# or the finished export of all units together.
PUBLISHED, EXPORT = "daily_counts", "daily_export"
# Counted days more than this many days before the table's last day mark an
# area as stale.
STALE_DAYS = 14
# A first publication more than this many days after the counted day is late.
LATE_DAYS = 7
# Quantiles reported by reporting_lag_quantiles.
LAG_QUANTILES = [0.5, 0.9, 0.99]
# HyperLogLog sketch size (log2 of buckets) for distinct reporting units:
# about 1.6 % standard error, and exact for small counts.
UNIT_SKETCH_LG_K = 12


def _daily(ws: Workspace) -> DataFrame:
    return read_source(ws.spark, ws.source_dir, "daily_counts")


def key_table(ws: Workspace) -> DataFrame:
    """Per key: latest version, version count, first publication (stored)."""

    def build() -> DataFrame:
        valid, _ = split_valid(_daily(ws))
        return key_versions(valid)

    return ws.table("key_versions", build)


def quarantine_table(ws: Workspace) -> DataFrame:
    """Rejected daily rows with their reason (stored)."""

    def build() -> DataFrame:
        _, rejected = split_valid(_daily(ws))
        return rejected

    return ws.table("quarantine", build)


def current_table(ws: Workspace) -> DataFrame:
    return key_table(ws).select(*CURRENT_COLUMNS)


def ingest_daily_counts(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Current daily counts: the latest valid version of every key.

    With ``folder``, published rows are kept there across sessions, rejected ones
    beside them, and only files that it has not seen yet are read and merged.
    Without it, the table lasts as long as the session.
    """
    if folder:
        return current_rows(merge_published(spark, source_dir, folder)[0])
    ws = Workspace.of(spark, source_dir)
    quarantine_table(ws)
    return current_table(ws)


def quarantine_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected rows per publication day and reason; copies each count."""
    ws = Workspace.of(spark, source_dir)
    return (
        quarantine_table(ws)
        .groupBy(F.to_date("published_at").alias("published_day"), "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def daily_counts_as_of(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = dt.datetime(2021, 1, 15)
) -> DataFrame:
    """The current table as it stood at publication time ``as_of``: only rows
    published at or before it are considered."""
    daily = read_source(spark, source_dir, "daily_counts")
    known = daily.filter(F.col("published_at") <= F.lit(as_of))
    valid, _ = split_valid(known)
    return current_rows(valid)


def revision_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """How revisions changed published case counts, per area and ISO week."""
    keys = key_table(Workspace.of(spark, source_dir))
    return (
        keys.groupBy("area", iso_year("day").alias("iso_year"), iso_week("day").alias("iso_week"))
        .agg(
            F.count(F.when(F.col("versions") > 1, 1)).alias("revised_keys"),
            F.sum("first_num_cases").alias("first_cases"),
            F.sum("num_cases").alias("current_cases"),
        )
        .withColumn("net_change", F.col("current_cases") - F.col("first_cases"))
    )


def _lags(keys: DataFrame) -> DataFrame:
    """Whole days from the counted day to the key's first publication."""
    return keys.select(
        "area", F.datediff(F.to_date("first_published"), F.col("day")).cast("int").alias("lag")
    )


def reporting_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publication delay per area: count, mean, lower median, max, late share.

    Lags are whole days, so the job first builds a (area, lag) histogram with
    map-side combining; the median is then read from the cumulative histogram,
    never from the raw lags of an area gathered in one place.
    """
    hist = _lags(key_table(Workspace.of(spark, source_dir))).groupBy("area", "lag").agg(
        F.count(F.lit(1)).alias("n")
    )
    by_area = W.partitionBy("area")
    cum = hist.select(
        "area",
        "lag",
        "n",
        F.sum("n").over(by_area.orderBy("lag").rowsBetween(W.unboundedPreceding, 0)).alias("cum"),
        F.sum("n").over(by_area).alias("keys"),
    )
    return cum.groupBy("area").agg(
        F.max("keys").alias("keys"),
        (F.sum(F.col("lag") * F.col("n")) / F.max("keys")).cast("double").alias("mean_lag"),
        F.min(F.when(F.col("cum") * 2 >= F.col("keys"), F.col("lag"))).cast("int").alias("median_lag"),
        F.max("lag").cast("int").alias("max_lag"),
        (F.sum(F.when(F.col("lag") > LATE_DAYS, F.col("n")).otherwise(0)) / F.max("keys"))
        .cast("double")
        .alias("late_share"),
    )


def reporting_lag_quantiles(
    spark: SparkSession, source_dir: str, quantiles: list[float] | None = None
) -> DataFrame:
    """Publication-delay quantiles per region.

    The quantile is read from a (region, lag) histogram: the smallest lag whose
    cumulative count reaches ceil(q * keys).  That is exact, and its cost is
    bounded by the number of distinct lags, not by the number of keys.
    """
    from stratarates.plans.codes import crosswalk_table

    ws = Workspace.of(spark, source_dir)
    qs = quantiles or LAG_QUANTILES
    area_hist = _lags(key_table(ws)).groupBy("area", "lag").agg(F.count(F.lit(1)).alias("n"))
    xw = crosswalk_table(ws).select(F.col("area_code").alias("area"), "region_code")
    hist = (
        lookup_join(area_hist, xw, ["area"])
        .groupBy("region_code", "lag")
        .agg(F.sum("n").alias("n"))
    )
    by_region = W.partitionBy("region_code")
    cum = hist.select(
        "region_code",
        "lag",
        F.sum("n").over(by_region.orderBy("lag").rowsBetween(W.unboundedPreceding, 0)).alias("cum"),
        F.sum("n").over(by_region).alias("keys"),
    ).withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in qs])))
    return cum.groupBy("region_code", "q").agg(
        F.min(F.when(F.col("cum") >= F.ceil(F.col("q") * F.col("keys")), F.col("lag")))
        .cast("int")
        .alias("lag_q"),
        F.max("keys").alias("keys"),
    )


def data_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest counted day and publication per area, and whether it went stale."""
    ws = Workspace.of(spark, source_dir)

    def build() -> DataFrame:
        # The latest publication of an area is that of its keys' latest versions, so no
        # counts are needed.  A unit's keys of a day differ in their stratum only: they
        # travel as one row, with a bit for every stratum that was published.
        valid, _ = split_valid(_daily(ws))
        days = with_stratum(valid).groupBy("unit_id", "area", "day").agg(
            F.bit_or(F.expr("shiftleft(1L, stratum)")).alias("strata"),
            F.max("published_at").alias("published_at"),
        )
        units = days.groupBy("area", "unit_id").agg(
            F.max("day").alias("last_day"),
            F.max("published_at").alias("last_published"),
            F.sum(F.bit_count("strata")).alias("rows_current"),
        )
        return units.groupBy("area").agg(
            F.max("last_day").alias("last_day"),
            F.max("last_published").alias("last_published"),
            F.count("unit_id").alias("units"),
            F.sum("rows_current").alias("rows_current"),
        )

    # The whole table's last day may be that of an invalid row.
    last_day_overall = _daily(ws).select(F.max("day")).scalar()
    return ws.table("area_freshness", build).withColumn(
        "stale", F.datediff(last_day_overall, F.col("last_day")) > STALE_DAYS
    )


def active_units_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct reporting units per region and ISO week.

    Units are counted with mergeable HyperLogLog sketches: one sketch per area
    and week (map-side combined), joined to regions, then unioned per region,
    so no task ever holds a region's unit ids.
    """
    from stratarates.plans.codes import crosswalk_table

    ws = Workspace.of(spark, source_dir)
    valid, _ = split_valid(_daily(ws))
    per_area = valid.groupBy(
        "area", iso_year("day").alias("iso_year"), iso_week("day").alias("iso_week")
    ).agg(
        F.hll_sketch_agg("unit_id", UNIT_SKETCH_LG_K).alias("sketch"),
        F.count(F.lit(1)).alias("rows"),
    )
    xw = crosswalk_table(ws).select(F.col("area_code").alias("area"), "region_code")
    return (
        lookup_join(per_area, xw, ["area"])
        .groupBy("region_code", "iso_year", "iso_week")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("units_approx"),
            F.sum("rows").alias("rows"),
        )
    )


__all__ = [
    "KEY",
    "active_units_approx",
    "current_table",
    "daily_counts_as_of",
    "data_freshness",
    "ingest_daily_counts",
    "key_table",
    "quarantine_report",
    "reporting_lag_profile",
    "reporting_lag_quantiles",
    "revision_summary",
]
