"""Reports over the finished daily export: editions for any cutoff, each
region's own waves, and how measures follow each other.

All of them start from the weekly age-sex-standardized rates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stratarates.functions.numeric import ratio
from stratarates.functions.text import trim_space
from stratarates.operators.correlate import pearson
from stratarates.operators.ranking import average_rank
from stratarates.plans.ingest import EXPORT
from stratarates.plans.panel import EXCESS, panel_table
from stratarates.plans.reports import DAYS_PER_YEAR, PER_1000, REPORT_CUTOFF, weekly_standardized
from stratarates.plans.surveillance import surveillance_table
from stratarates.plans.workspace import Workspace
from stratarates.sources.tables import read_source

EDITION_CUTOFF = dt.date(2021, 3, 31)
EDITION_BREAKS = [dt.date(2020, 1, 1), dt.date(2020, 7, 1), dt.date(2020, 12, 7)]
BEFORE, WHOLE = "before", "all"
# Values this much above a mean or maximum are equal to it but for rounding.
ROUNDING = 1e-9
FOLLOWING_MEASURES = ["hosp", "icu", "deaths", EXCESS]
MOST_LAG_WEEKS = 8
LEAST_PAIRS = 3


def weekly_series(ws: Workspace, cutoff: dt.date) -> DataFrame:
    """Weekly standardized rates of all measures up to ``cutoff`` (stored)."""
    return ws.table(f"weekly_series_{cutoff}", lambda: weekly_standardized(panel_table(ws, counts=EXPORT), cutoff))


def period_table(series: DataFrame, breaks: list[dt.date]) -> DataFrame:
    """Totals, annual rates and ranks per measure, region and period.

    Wave k runs from the k-th break to the next one, the last wave to the end
    of the series.  Earlier weeks are one period, and so is the whole series.
    Ranks ascend; ``rank_change`` compares a wave with the wave before it.
    """
    if not breaks or any(a >= b for a, b in zip(breaks, breaks[1:])):
        raise ValueError(f"wave breaks must ascend: {breaks}")
    wave = sum((F.col("week_start") >= F.lit(b)).cast("int") for b in breaks)
    periods = F.explode(F.array(wave, F.lit(-1))).alias("_wave")
    sums = series.select("measure", "region_code", "st_national", periods).groupBy("measure", "region_code", "_wave").agg(
        F.count(F.lit(1)).cast("int").alias("weeks"), F.sum("st_national").alias("total")
    )
    name = F.when(F.col("_wave") < 0, WHOLE).when(F.col("_wave") == 0, BEFORE).otherwise(F.concat(F.lit("W"), "_wave"))
    ranked = sums.withColumn("period", name).withColumn("rank", average_rank("total", ["measure", "period"]))
    by_wave = W.partitionBy("measure", "region_code").orderBy("_wave")
    follows = (F.col("_wave") > 1) & (F.lag("_wave").over(by_wave) == F.col("_wave") - 1)
    return ranked.select(
        "measure",
        "region_code",
        "period",
        "weeks",
        "total",
        (F.col("total") * PER_1000 * DAYS_PER_YEAR / (7 * F.col("weeks"))).alias("annual"),
        "rank",
        F.when(follows, F.col("rank") - F.lag("rank").over(by_wave)).alias("rank_change"),
    )


def report_edition(
    spark: SparkSession, source_dir: str, cutoff: dt.date = EDITION_CUTOFF, breaks: list[dt.date] = EDITION_BREAKS
) -> DataFrame:
    """The regional report for any cutoff date and wave breaks."""
    ws = Workspace.of(spark, source_dir)
    names = read_source(spark, source_dir, "regions").select("region_code", trim_space("region_name").alias("region_name"))

    def build() -> DataFrame:
        return period_table(weekly_series(ws, cutoff), breaks).join(names, "region_code", "left").select(
            "measure", "region_code", "region_name", "period", "weeks", "total", "annual", "rank", "rank_change"
        )

    return ws.table(f"report_edition_{cutoff}_{'_'.join(map(str, breaks))}", build)


def waves_of(series: DataFrame) -> DataFrame:
    """Unbroken runs of weeks in which a region's rate is above its own mean.

    ``series`` has one row per region and week.  A missing week ends a run.
    """
    region = W.partitionBy("region_code")
    by_week = region.orderBy("week_start")
    rate = F.col("st_national")
    weeks = series.select(
        "region_code",
        "week_start",
        "st_national",
        F.avg(rate).over(region).alias("_mean"),
        F.sum(rate).over(region).alias("_sum"),
        F.max("week_start").over(region).alias("_last"),
    )
    high = weeks.filter(rate > F.col("_mean") + F.abs("_mean") * ROUNDING)
    starts = F.coalesce(F.datediff("week_start", F.lag("week_start").over(by_week)) != 7, F.lit(True))
    runs = high.withColumn("_starts", starts.cast("int")).withColumn("wave", F.sum("_starts").over(by_week).cast("int"))
    return runs.groupBy("region_code", "wave").agg(
        F.min("week_start").alias("start_week"),
        F.max("week_start").alias("end_week"),
        F.count(F.lit(1)).cast("int").alias("weeks"),
        F.max_by("week_start", F.struct(rate, -F.unix_date("week_start"))).alias("peak_week"),
        F.max(rate).alias("peak"),
        F.sum(rate).alias("total"),
        ratio(F.sum(rate), F.max("_sum")).alias("share"),
        (F.max("week_start") == F.max("_last")).alias("ongoing"),
    )


def epidemic_waves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region's own waves of cases."""
    counted = surveillance_table(Workspace.of(spark, source_dir), counts=EXPORT)
    return waves_of(weekly_standardized(counted.filter(F.col("measure") == "cases"), REPORT_CUTOFF))


def lead_times(series: DataFrame, measures: list[str] = FOLLOWING_MEASURES, most: int = MOST_LAG_WEEKS) -> DataFrame:
    """Correlation of cases with each measure ``lag`` weeks later, per region.

    Every week of cases looks up the weeks that follow it, so a region with
    cases has a row for every measure and lag even where nothing follows.
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(most))).alias("lag")
    cases = series.filter(F.col("measure") == "cases").select(
        "region_code", "week_start", F.col("st_national").alias("x"), later
    )
    targets = cases.select(
        "region_code", "lag", "x", F.date_add("week_start", F.col("lag") * 7).alias("week_start"),
        F.explode(F.array(*map(F.lit, measures))).alias("measure"),
    )
    follows = series.select("region_code", "measure", "week_start", F.col("st_national").alias("y"))
    pairs = targets.join(follows, ["region_code", "measure", "week_start"], "left")
    paired = F.when(F.col("y").isNotNull() & F.col("x").isNotNull(), F.lit(1))
    lags = pairs.groupBy("region_code", "measure", "lag").agg(
        F.count(paired).cast("int").alias("weeks"), F.when(F.count(paired) >= LEAST_PAIRS, pearson("x", "y")).alias("r")
    )
    own = W.partitionBy("region_code", "measure")
    close = F.col("r") >= F.max("r").over(own) - ROUNDING
    marked = lags.withColumn("_close", F.when(close, F.col("lag")))
    return marked.select(
        "region_code", "measure", "lag", "weeks", "r",
        F.coalesce(F.col("lag") == F.min("_close").over(own), F.lit(False)).alias("best"),
    )


def measure_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """By how many weeks the other measures follow cases in each region."""
    return lead_times(weekly_series(Workspace.of(spark, source_dir), REPORT_CUTOFF))
