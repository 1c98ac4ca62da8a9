"""Case fatality from the cumulative incidence curves.

Cumulative deaths over cumulative cases per region, sex and 10-year band on
the last week, its male-to-female ratio, and four per-region summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from stratarates.functions.numeric import ratio, strict_sum
from stratarates.plans.panel import panel_table
from stratarates.plans.population import region_population_table
from stratarates.plans.reports import stratum_cumulative
from stratarates.plans.workspace import Workspace

# Width given to each band in the summed fatality, and to the open top band.
BAND_YEARS = 10
OPEN_BAND_YEARS = 20
OPEN_BAND = 80
SUMMARIES = ["scfr", "scfr_open", "std_cfr", "crude"]


def fatality_by_stratum(cumulative: DataFrame) -> DataFrame:
    rows = cumulative.filter(F.col("measure").isin("cases", "deaths"))
    last = rows.select(F.max("week_start")).scalar()
    at_last = rows.filter(F.col("week_start") == last)
    keys = ["region_code", "sex", "age"]
    both = at_last.groupBy(*keys).agg(
        F.count(F.when(F.col("measure") == "cases", 1)).alias("_c"),
        F.count(F.when(F.col("measure") == "deaths", 1)).alias("_d"),
        F.max(F.when(F.col("measure") == "cases", F.col("cum_rate"))).alias("cum_cases"),
        F.max(F.when(F.col("measure") == "deaths", F.col("cum_rate"))).alias("cum_deaths"),
    ).filter((F.col("_c") > 0) & (F.col("_d") > 0))
    cfr = both.withColumn("cfr", ratio("cum_deaths", "cum_cases"))
    w = W.partitionBy("region_code", "age")
    male = F.max(F.when(F.col("sex") == "male", F.col("cfr"))).over(w)
    female = F.max(F.when(F.col("sex") == "female", F.col("cfr"))).over(w)
    return cfr.select(*keys, "cum_cases", "cum_deaths", "cfr", ratio(male, female).alias("sex_ratio"))


def case_fatality_by_stratum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative case fatality per region, sex and age on the last week."""
    return fatality_by_stratum(stratum_cumulative(panel_table(Workspace.of(spark, source_dir))))


def fatality_summary(cfr: DataFrame, region_pop: DataFrame) -> DataFrame:
    pop = region_pop.filter(F.col("grid") == "10y").groupBy("region_code", F.col("age_band").alias("age")).agg(
        F.sum("population").alias("pop")
    )
    region_total = pop.groupBy("region_code").agg(F.sum("pop").alias("region_pop"))
    stand = pop.join(region_total, "region_code").select(
        "region_code", "age", ratio("pop", "region_pop").alias("stand")
    )
    rows = cfr.join(stand, ["region_code", "age"], "left")
    years = F.when(F.col("age") == OPEN_BAND, F.lit(OPEN_BAND_YEARS)).otherwise(F.lit(BAND_YEARS))
    per_sex = rows.groupBy("region_code", "sex").agg(
        strict_sum(F.col("cfr") * BAND_YEARS).alias("scfr"),
        strict_sum(F.col("cfr") * years).alias("scfr_open"),
        strict_sum(F.col("cfr") * F.col("stand")).alias("std_cfr"),
        F.try_divide(F.sum("cum_deaths"), F.sum("cum_cases")).alias("crude"),
    )
    sexes = per_sex.filter(F.col("sex").isin("male", "female"))
    male = F.col("sex") == "male"
    female = F.col("sex") == "female"
    ratios = sexes.groupBy("region_code").agg(
        *[
            ratio(F.max(F.when(male, F.col(s))), F.max(F.when(female, F.col(s)))).alias(s)
            for s in SUMMARIES
        ]
    ).withColumn("sex", F.lit("ratio"))
    return sexes.unionByName(ratios).select("region_code", "sex", *SUMMARIES)


def case_fatality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region and sex, four summaries of case fatality and their sex ratios."""
    ws = Workspace.of(spark, source_dir)
    cfr = fatality_by_stratum(stratum_cumulative(panel_table(ws)))
    return fatality_summary(cfr, region_population_table(ws))


# Factor applied to fatality in the scenario check.
SCENARIO_FACTOR = 2.0


def scenario_rows(cfr: DataFrame, factor: float = SCENARIO_FACTOR) -> DataFrame:
    """Female rows kept, and copied as male rows with deaths and fatality
    multiplied by ``factor``."""
    female = cfr.filter(F.col("sex") == "female")
    male = female.select(
        "region_code",
        F.lit("male").alias("sex"),
        "age",
        "cum_cases",
        (F.col("cum_deaths") * factor).alias("cum_deaths"),
        (F.col("cfr") * factor).alias("cfr"),
        "sex_ratio",
    )
    return female.unionByName(male)


def case_fatality_scenario(spark: SparkSession, source_dir: str, factor: float = SCENARIO_FACTOR) -> DataFrame:
    """The fatality summary on a scenario where males have ``factor`` times the
    female fatality in every stratum: all male/female ratios equal ``factor``."""
    ws = Workspace.of(spark, source_dir)
    cfr = fatality_by_stratum(stratum_cumulative(panel_table(ws)))
    return fatality_summary(scenario_rows(cfr, factor), region_population_table(ws))
