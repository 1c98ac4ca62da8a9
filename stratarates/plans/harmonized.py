"""All five measures on one age grid, as true annual rates, and their comparisons.

Surveillance counts come from the finished daily export.  Excess deaths are
moved from 5-year to 10-year bands.  Both are divided by the person-years of
their own week, so rates of different weeks, regions and measures compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratarates.functions.numeric import age_band, ratio, strict_sum
from stratarates.functions.periods import assign_period
from stratarates.operators.joins import lookup_join
from stratarates.plans.deaths import excess_table
from stratarates.plans.exposures import exposures_table
from stratarates.plans.ingest import EXPORT
from stratarates.plans.panel import EXCESS
from stratarates.plans.population import EXCLUDED_REGIONS, GRIDS, national_standard_table
from stratarates.plans.reports import WAVE_BREAKS
from stratarates.plans.surveillance import region_weekly_table, with_sex_names
from stratarates.plans.workspace import Workspace

GRID, BAND_WIDTH, TOP_BAND = GRIDS[0]
_, FINE_WIDTH, FINE_TOP = GRIDS[1]
PANEL_KEY = ["region_code", "week_start", "sex", "age", "measure"]


def merged_bands(rows: DataFrame, by: list[str], value: str = "value", age: str = "age") -> DataFrame:
    """Move values from 5-year to 10-year age bands.

    A band whose parts are not all there and known is NULL: a sum over some of
    them would look like a lower count.
    """
    band = age_band(age, BAND_WIDTH, TOP_BAND)
    parts = F.when(F.col("_band") == TOP_BAND, (FINE_TOP - TOP_BAND) // FINE_WIDTH + 1).otherwise(BAND_WIDTH // FINE_WIDTH)
    summed = rows.withColumn("_band", band).groupBy(*by, "_band").agg(F.sum(value).alias("_sum"), F.count(value).alias("_known"))
    return summed.select(*by, F.col("_band").alias(age), F.when(F.col("_known") == parts, F.col("_sum")).alias(value))


def harmonized(counts: DataFrame, excess: DataFrame, exposures: DataFrame, national: DataFrame) -> DataFrame:
    """Stack weekly regional counts with excess deaths of the same weeks, and
    attach person-years, annual rate and national standard weight."""
    kept = ~F.col("region_code").isin(EXCLUDED_REGIONS)
    columns = [*PANEL_KEY, "value"]
    weeks = counts.select("week_start").distinct()
    merged = merged_bands(excess.join(weeks, "week_start", "left_semi"), ["region_code", "week_start", "sex"])
    stacked = with_sex_names(counts).select(*columns).unionByName(merged.withColumn("measure", F.lit(EXCESS)).select(*columns))
    at_risk = exposures.filter(F.col("grid") == GRID).select(
        "region_code", "week_start", "sex", F.col("age_band").alias("age"), "person_years"
    )
    weights = national.filter(F.col("grid") == GRID).select(
        "sex", F.col("age_band").alias("age"), F.col("weight").alias("w_national")
    )
    joined = lookup_join(stacked.filter(kept), at_risk, ["region_code", "week_start", "sex", "age"])
    return lookup_join(joined, weights, ["sex", "age"]).select(
        *columns, "person_years", ratio("value", "person_years").alias("rate"), "w_national"
    )


def harmonized_table(ws: Workspace) -> DataFrame:
    def build() -> DataFrame:
        return harmonized(
            region_weekly_table(ws, EXPORT), excess_table(ws), exposures_table(ws), national_standard_table(ws)
        )

    return ws.table("harmonized_panel", build, partition_by=["measure"], key=PANEL_KEY)


def harmonized_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """All measures on 10-year bands as rates per person and year."""
    return harmonized_table(Workspace.of(spark, source_dir)).select(
        "region_code", "week_start", "sex", "age", "measure", "value", "person_years", "rate", "w_national"
    )


def decomposed(rated: DataFrame) -> DataFrame:
    """Split each region's distance from the national crude rate in two.

    With r and R the rates of a stratum in the region and the nation, and c and
    C its shares of their person-years, the difference of the crude rates
    is the sum of (c - C)(r + R)/2, the structure effect, and of
    (r - R)(c + C)/2, the rate effect.  A stratum the region lacks has c = 0 and
    r = R, so it adds -CR to the structure effect; all of these together are
    the national rate less the CR of the strata at hand, which spares a grid of
    all regions and strata.
    """
    sums = [F.sum("value").alias("value"), F.sum("person_years").alias("person_years")]
    region = rated.groupBy("region_code", "measure", "sex", "age").agg(*sums)
    nation = region.groupBy("measure", "sex", "age").agg(
        F.sum("value").alias("n_value"), F.sum("person_years").alias("n_person_years")
    )
    national = nation.groupBy("measure").agg(
        F.sum("n_person_years").alias("n_total"), ratio(F.sum("n_value"), F.sum("n_person_years")).alias("national")
    )
    own = region.groupBy("region_code", "measure").agg(F.sum("person_years").alias("total"))
    strata = region.join(nation, ["measure", "sex", "age"]).join(own, ["region_code", "measure"]).join(national, "measure")
    r, c = ratio("value", "person_years"), ratio("person_years", "total")
    nation_r, nation_c = ratio("n_value", "n_person_years"), ratio("n_person_years", "n_total")
    present = F.sum(nation_r * nation_c)
    effects = strata.groupBy("region_code", "measure").agg(
        F.sum(r * c).alias("crude"),
        F.max("national").alias("national"),
        (F.sum((c - nation_c) * (r + nation_r) / 2) + present).alias("_structure"),
        F.sum((r - nation_r) * (c + nation_c) / 2).alias("rate_effect"),
    )
    return effects.select(
        "region_code",
        "measure",
        "crude",
        "national",
        (F.col("crude") - F.col("national")).alias("difference"),
        (F.col("_structure") - F.col("national")).alias("structure_effect"),
        "rate_effect",
    )


def regional_difference_decomposition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional crude rates against the national one: structure or own rates."""
    panel = harmonized_table(Workspace.of(spark, source_dir))
    return decomposed(panel.filter((F.col("measure") != EXCESS) & F.col("rate").isNotNull()))


def deaths_compared(panel: DataFrame, breaks: list[dt.date]) -> DataFrame:
    """Reported against excess deaths per region, wave, sex and age, over the
    weeks in which both are known."""
    both = panel.filter(F.col("measure").isin("deaths", EXCESS)).groupBy("region_code", "sex", "age", "week_start").agg(
        F.max(F.when(F.col("measure") == "deaths", F.col("value"))).alias("reported"),
        F.max(F.when(F.col("measure") == EXCESS, F.col("value"))).alias("excess"),
    )
    known = both.filter(F.col("reported").isNotNull() & F.col("excess").isNotNull())
    wave = assign_period("week_start", breaks, [f"W{i}" for i in range(1, len(breaks))])
    sums = known.groupBy("region_code", wave.alias("wave"), "sex", "age").agg(
        F.count(F.lit(1)).cast("int").alias("weeks"), F.sum("reported").alias("reported"), F.sum("excess").alias("excess")
    )
    return sums.withColumn("unreported", F.col("excess") - F.col("reported")).withColumn(
        "reported_share", F.when(F.col("excess") > 0, ratio("reported", "excess"))
    )


def unreported_deaths(spark: SparkSession, source_dir: str, breaks: list[dt.date] = WAVE_BREAKS) -> DataFrame:
    """Excess deaths that epidemic reports do not account for."""
    return deaths_compared(harmonized_table(Workspace.of(spark, source_dir)), breaks)
