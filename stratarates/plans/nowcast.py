"""Estimated final counts of recent days, from past publication delays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratarates.functions.numeric import ratio
from stratarates.operators.joins import lookup_join
from stratarates.operators.versions import key_versions, split_valid
from stratarates.plans.codes import crosswalk_table
from stratarates.plans.surveillance import MEASURES
from stratarates.plans.workspace import Workspace
from stratarates.sources.tables import read_source

NOWCAST_DATE = dt.date(2021, 1, 15)
# Days this long ago count as complete, and teach how complete later ones are.
COMPLETE_DAYS = 60


def _midnight(day: dt.date) -> F.Column:
    return F.lit(day.isoformat()).cast("date").cast("timestamp")


def completeness(keys: DataFrame, as_of: dt.date, settled: int = COMPLETE_DAYS) -> DataFrame:
    """Share of the final counts that is published ``days_ago`` days after a day.

    Learned from days at least ``settled`` days old.  Their counts are summed by
    delay first, at most ``settled + 1`` sums a measure, whatever the number of
    keys.
    """
    old = keys.filter(F.datediff(F.lit(as_of), "day") >= settled)
    delay = F.datediff(F.to_date("first_published"), "day")
    by_delay = old.groupBy(F.greatest(F.lit(-1), F.least(delay, F.lit(settled))).alias("delay")).agg(
        *[F.sum(c).alias(m) for c, m in MEASURES.items()]
    )
    sums = by_delay.unpivot(["delay"], list(MEASURES.values()), "measure", "n")
    days_ago = F.explode(F.sequence(F.lit(1), F.lit(settled - 1))).alias("days_ago")
    early = F.when(F.col("delay") < F.col("days_ago"), F.col("n")).otherwise(F.lit(0))
    return sums.select("measure", "delay", "n", days_ago).groupBy("measure", "days_ago").agg(
        ratio(F.coalesce(F.sum(early), F.lit(0)), F.sum("n")).alias("completeness")
    )


def nowcast(keys: DataFrame, crosswalk: DataFrame, as_of: dt.date, settled: int = COMPLETE_DAYS) -> DataFrame:
    """Counts of the last ``settled - 1`` days, divided by how complete days of
    that age used to be."""
    ago = F.datediff(F.lit(as_of), "day")
    recent = keys.filter(ago.between(1, settled - 1)).groupBy("area", "day").agg(
        *[F.sum(c).alias(m) for c, m in MEASURES.items()]
    )
    regions = crosswalk.select(F.col("area_code").alias("area"), "region_code")
    totals = lookup_join(recent, regions, ["area"]).groupBy("region_code", "day").agg(
        *[F.sum(m).alias(m) for m in MEASURES.values()]
    )
    long = totals.unpivot(["region_code", "day"], list(MEASURES.values()), "measure", "reported").withColumn(
        "days_ago", ago.cast("int")
    )
    return lookup_join(long, completeness(keys, as_of, settled), ["measure", "days_ago"]).select(
        "region_code", "day", "measure", "days_ago", "reported", "completeness",
        ratio("reported", "completeness").alias("expected"),
    )


def nowcast_recent_counts(spark: SparkSession, source_dir: str, as_of: dt.date = NOWCAST_DATE) -> DataFrame:
    """What the counts of recent days will come to once all reports are in."""
    ws = Workspace.of(spark, source_dir)

    def build() -> DataFrame:
        daily = read_source(spark, source_dir, "daily_counts")
        known, _ = split_valid(daily.filter(F.col("published_at") < _midnight(as_of)))
        return key_versions(known)

    return nowcast(ws.table(f"key_versions_before_{as_of}", build), crosswalk_table(ws), as_of)
