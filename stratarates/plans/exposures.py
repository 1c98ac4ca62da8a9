"""Person-years at risk per week: the denominators of true annual rates.

The population export holds a few dates.  Between them each series (an area,
sex and single year of age) is taken to change along a straight line.  Lines
that bend at the same dates can be added up before they are interpolated, so
series are first summed by region, age band and the set of dates they know,
and only those few sums are spread over the weeks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratarates.functions.numeric import age_band, strict_sum
from stratarates.operators.interpolate import interpolated
from stratarates.operators.joins import lookup_join
from stratarates.plans.codes import crosswalk_table
from stratarates.plans.population import EXCLUDED_REGIONS, GRIDS, SEX_LABELS, parsed_population
from stratarates.plans.workspace import Workspace
from stratarates.sources.tables import read_source

# Periods of the population export and their dates.
POPULATION_DATES = {
    "1 de enero de 2020": dt.date(2020, 1, 1),
    "1 de julio de 2020": dt.date(2020, 7, 1),
    "1 de enero de 2021": dt.date(2021, 1, 1),
}
# First and last Monday that get exposures.
FIRST_WEEK, LAST_WEEK = dt.date(2019, 12, 30), dt.date(2021, 6, 28)
DAYS_PER_YEAR = 365.25


def population_series(raw: DataFrame, dates: dict[str, dt.date]) -> DataFrame:
    """One row per area, sex and single age with its count on every date, in
    columns ``on_0``, ``on_1`` and so on, in order of ``dates``."""
    names = F.create_map(*[F.lit(x) for kv in SEX_LABELS.items() for x in kv])
    rows = parsed_population(raw).filter(
        F.col("period").isin(list(dates)) & F.col("sex_label").isin(list(SEX_LABELS)) & ~F.col("is_total")
    )
    counts = [F.max(F.when(F.col("period") == p, F.col("total"))).alias(f"on_{i}") for i, p in enumerate(dates)]
    return rows.groupBy("area_no", names[F.col("sex_label")].alias("sex"), "age").agg(*counts)


def exposures(
    raw: DataFrame,
    crosswalk: DataFrame,
    first_week: dt.date = FIRST_WEEK,
    last_week: dt.date = LAST_WEEK,
    dates: dict[str, dt.date] = POPULATION_DATES,
) -> DataFrame:
    """Population on each week's Thursday and its person-years, per region, sex
    and age band of every grid.

    A count that is missing on one date is bridged by the other dates; a series
    without any known date makes its whole region and band NULL.
    """
    dates = dict(sorted(dates.items(), key=lambda kv: kv[1]))
    columns = [f"on_{i}" for i in range(len(dates))]
    regions = crosswalk.select("area_no", "region_code").distinct().filter(~F.col("region_code").isin(EXCLUDED_REGIONS))
    series = lookup_join(population_series(raw, dates), regions, ["area_no"], how="inner")
    grids = F.array(
        *[F.struct(F.lit(g).alias("grid"), age_band("age", width, top).alias("age_band")) for g, width, top in GRIDS]
    )
    known = F.concat(*[F.col(c).isNotNull().cast("int").cast("string") for c in columns])
    stratum = ["region_code", "sex", "grid", "age_band"]
    summed = (
        series.select("region_code", "sex", F.inline(grids), known.alias("known"), *columns)
        .groupBy(*stratum, "known")
        .agg(*[F.sum(c).alias(c) for c in columns])
    )
    points = F.array(*[F.struct(F.lit(d).alias("date"), F.col(c).alias("value")) for c, d in zip(columns, dates.values())])
    weeks = F.explode(F.sequence(F.lit(first_week), F.lit(last_week), F.expr("interval 7 days"))).alias("week_start")
    weekly = summed.select(*stratum, points.alias("points"), weeks).select(
        *stratum, "week_start", interpolated(F.col("points"), F.date_add("week_start", 3)).alias("population")
    )
    return (
        weekly.groupBy("region_code", "week_start", "sex", "grid", "age_band")
        .agg(strict_sum("population").alias("population"))
        .withColumn("person_years", F.col("population") * 7 / DAYS_PER_YEAR)
    )


def exposures_table(ws: Workspace) -> DataFrame:
    def build() -> DataFrame:
        return exposures(read_source(ws.spark, ws.source_dir, "population_raw"), crosswalk_table(ws))

    return ws.table("weekly_exposures", build)


def weekly_exposures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly person-years per region, sex and age band of both grids."""
    return exposures_table(Workspace.of(spark, source_dir))
