"""Life expectancy and years of life lost.

Death rates per 5-year band, from observed deaths and from the seasonal
baseline, give one life table each.  Their difference at birth is the life
expectancy a year has cost; the baseline table also says how many years each
death took.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratarates.functions.numeric import ratio
from stratarates.operators.joins import lookup_join
from stratarates.operators.life_table import life_table
from stratarates.plans.deaths import excess_table
from stratarates.plans.exposures import exposures_table
from stratarates.plans.harmonized import BAND_WIDTH, harmonized_table
from stratarates.plans.panel import EXCESS
from stratarates.plans.population import EXCLUDED_REGIONS, GRIDS
from stratarates.plans.workspace import Workspace

GRID, WIDTH, TOP = GRIDS[1]
LOSS_YEAR = 2020
PER_100K = 100000.0


def deaths_at_risk(excess: DataFrame, exposures: DataFrame, year: int) -> DataFrame:
    """The year's weekly deaths and baselines beside their person-years.
    ``known`` tells whether a week has both deaths and baseline."""
    rows = excess.filter((F.col("iso_year") == year) & ~F.col("region_code").isin(EXCLUDED_REGIONS))
    at_risk = exposures.filter(F.col("grid") == GRID).select(
        "region_code", "week_start", "sex", F.col("age_band").alias("age"), "person_years"
    )
    known = F.col("deaths").isNotNull() & F.col("baseline").isNotNull()
    return lookup_join(rows, at_risk, ["region_code", "week_start", "sex", "age"]).withColumn("known", known)


def expectancy_loss(weekly: DataFrame) -> DataFrame:
    """Life expectancy at birth under observed and baseline rates, per region
    and sex."""
    known = [F.when(F.col("known"), F.col(c)) for c in ("deaths", "baseline", "person_years")]
    deaths, baseline, years = (F.sum(c) for c in known)
    rates = weekly.groupBy("region_code", "sex", "age").agg(
        ratio(deaths, years).alias("observed"), ratio(baseline, years).alias("baseline")
    )
    tables = rates.unpivot(["region_code", "sex", "age"], ["observed", "baseline"], "source", "hazard")
    at_birth = life_table(tables, ["region_code", "sex", "source"], "hazard", WIDTH, TOP).groupBy("region_code", "sex").agg(
        *[
            F.max(F.when((F.col("age") == 0) & (F.col("source") == s), F.col("expectancy"))).alias(f"e0_{s}")
            for s in ("observed", "baseline")
        ]
    )
    return at_birth.withColumn("loss", F.col("e0_baseline") - F.col("e0_observed"))


def life_expectancy_loss(spark: SparkSession, source_dir: str, year: int = LOSS_YEAR) -> DataFrame:
    """Life expectancy at birth lost in a year, per region and sex."""
    ws = Workspace.of(spark, source_dir)
    return expectancy_loss(deaths_at_risk(excess_table(ws), exposures_table(ws), year))


def national_expectancy(weekly: DataFrame) -> DataFrame:
    """Remaining life expectancy per sex and 5-year band for the whole country,
    under baseline death rates."""
    used = weekly.filter(F.col("known") & F.col("person_years").isNotNull())
    rates = used.groupBy("sex", "age").agg(ratio(F.sum("baseline"), F.sum("person_years")).alias("hazard"))
    return life_table(rates, ["sex"], "hazard", WIDTH, TOP).select("sex", "age", "expectancy")


def lost_years(rated: DataFrame, expectancy: DataFrame) -> DataFrame:
    """Deaths times the years each still had, taken at the middle of its band."""
    sums = rated.groupBy("region_code", "measure", "sex", "age").agg(
        F.sum("value").alias("value"), F.sum("person_years").alias("person_years")
    )
    costs = expectancy.select("sex", (F.col("age") - BAND_WIDTH // 2).alias("age"), "expectancy")
    cost = F.col("value") * F.col("expectancy")
    return lookup_join(sums, costs, ["sex", "age"]).groupBy("region_code", "measure", "sex").agg(
        F.sum("value").alias("deaths"),
        F.when(F.count(cost) == F.count(F.lit(1)), F.sum(cost)).alias("years_lost"),
        F.sum("person_years").alias("_person_years"),
    ).select(
        "region_code", "measure", "sex", "deaths", "years_lost",
        ratio(F.col("years_lost") * PER_100K, "_person_years").alias("per_100k"),
    )


def years_of_life_lost(spark: SparkSession, source_dir: str, year: int = LOSS_YEAR) -> DataFrame:
    """Years of life lost to reported epidemic deaths and to excess deaths."""
    ws = Workspace.of(spark, source_dir)
    rated = harmonized_table(ws).filter(F.col("measure").isin("deaths", EXCESS) & F.col("rate").isNotNull())
    expectancy = national_expectancy(deaths_at_risk(excess_table(ws), exposures_table(ws), year))
    return lost_years(rated, expectancy)
