"""Population denominators and standard populations.

The raw export holds population by single year of age, area, sex and date,
as text with dotted thousands marks, with ``Total`` and both-sexes rows beside
their parts.  It is parsed once into area population on two age grids, the
10-year grid of the surveillance counts (top band 80+) and the 5-year grid of
deaths (top band 90+), and rolled up to regions.  Standard weights are shares
of the national, or one reference region's, population.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratarates.functions.numeric import age_band, ratio, strict_sum
from stratarates.functions.text import leading_int, parse_grouped_number
from stratarates.operators.joins import lookup_join
from stratarates.plans.codes import crosswalk_table
from stratarates.plans.workspace import Workspace
from stratarates.sources.tables import read_source

# Date of the population figures used as denominators.
POPULATION_PERIOD = "1 de julio de 2020"
# Sex labels of the population export and their codes.
SEX_LABELS = {"Hombres": "male", "Mujeres": "female"}
TOTAL_AGE_LABEL = "Total"
# Age grids: name, band width and lower bound of the open top band.
GRIDS = [("10y", 10, 80), ("5y", 5, 90)]
# Regions that jobs leave out (the two enclaves).
EXCLUDED_REGIONS = ["XC", "XM"]
REFERENCE_REGION = "PV"


def parsed_population(raw: DataFrame) -> DataFrame:
    """All rows with parsed area number, age and count (Total age kept)."""
    return raw.select(
        leading_int("area_label").alias("area_no"),
        "sex_label",
        "period",
        "age_label",
        (F.col("age_label") == TOTAL_AGE_LABEL).alias("is_total"),
        leading_int("age_label").alias("age"),
        parse_grouped_number("total").alias("total"),
    )


def area_population(raw: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Population per area number, sex, grid and band, with its region."""
    sex_map = F.create_map(*[F.lit(x) for kv in SEX_LABELS.items() for x in kv])
    rows = (
        parsed_population(raw)
        .filter(
            (F.col("period") == POPULATION_PERIOD)
            & F.col("sex_label").isin(list(SEX_LABELS))
            & ~F.col("is_total")
        )
        .withColumn("sex", sex_map[F.col("sex_label")])
    )
    grids = F.array(
        *[
            F.struct(F.lit(name).alias("grid"), age_band(F.col("age"), width, top).alias("age_band"))
            for name, width, top in GRIDS
        ]
    )
    banded = rows.select("area_no", "sex", "total", F.explode(grids).alias("g")).select(
        "area_no", "sex", "g.grid", "g.age_band", "total"
    )
    pop = banded.groupBy("area_no", "sex", "grid", "age_band").agg(
        strict_sum("total").cast("bigint").alias("population")
    )
    regions = crosswalk.select("area_no", "region_code").distinct()
    return lookup_join(pop, regions, ["area_no"]).select(
        "area_no", "region_code", "sex", "grid", "age_band", "population"
    )


def population_table(ws: Workspace) -> DataFrame:
    def build() -> DataFrame:
        raw = read_source(ws.spark, ws.source_dir, "population_raw")
        xw = crosswalk_table(ws)
        return area_population(raw, xw)

    return ws.table("area_population", build)


def regional_population(area_pop: DataFrame) -> DataFrame:
    return (
        area_pop.filter(F.col("region_code").isNotNull() & ~F.col("region_code").isin(EXCLUDED_REGIONS))
        .groupBy("region_code", "sex", "grid", "age_band")
        .agg(strict_sum("population").cast("bigint").alias("population"))
    )


def region_population_table(ws: Workspace) -> DataFrame:
    return ws.table("region_population", lambda: regional_population(population_table(ws)))


def standard_weights(region_pop: DataFrame) -> DataFrame:
    """Share of each (grid, sex, band) in its grid's population, NULLs skipped.

    The table has one row per stratum of a grid, a fixed few dozen, so the
    grid totals are a small aggregate joined back.
    """
    cells = region_pop.groupBy("grid", "sex", "age_band").agg(F.sum("population").alias("pop"))
    totals = cells.groupBy("grid").agg(F.sum("pop").alias("grid_pop"))
    return cells.join(totals, "grid").select(
        "grid", "sex", "age_band", ratio("pop", "grid_pop").alias("weight")
    )


def national_standard_table(ws: Workspace) -> DataFrame:
    return ws.table("national_standard", lambda: standard_weights(region_population_table(ws)))


def reference_standard_table(ws: Workspace, region: str = REFERENCE_REGION) -> DataFrame:
    def build() -> DataFrame:
        pop = region_population_table(ws).filter(F.col("region_code") == region)
        return standard_weights(pop)

    return ws.table(f"reference_standard_{region}", build)


def prepare_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area population by sex and age band on both grids, with region codes."""
    return population_table(Workspace.of(spark, source_dir))


def region_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional population by sex and age band, the denominators of rates."""
    return region_population_table(Workspace.of(spark, source_dir))


def national_standard(spark: SparkSession, source_dir: str) -> DataFrame:
    """National standard population weights per grid, sex and band."""
    return national_standard_table(Workspace.of(spark, source_dir))


def regional_standard(spark: SparkSession, source_dir: str, region: str = REFERENCE_REGION) -> DataFrame:
    """Standard weights from one reference region's population."""
    return reference_standard_table(Workspace.of(spark, source_dir), region)


def population_total_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported ``Total`` rows of the export against the sum of their ages."""
    raw = read_source(spark, source_dir, "population_raw")
    part = ~F.col("is_total")
    return (
        parsed_population(raw)
        .groupBy("area_no", "sex_label", "period")
        .agg(
            F.max(F.col("is_total").cast("int")).alias("has_total"),
            F.max(F.when(F.col("is_total"), F.col("total"))).alias("reported"),
            F.when(
                F.count(F.when(part, 1)) == F.count(F.when(part, F.col("total"))),
                F.sum(F.when(part, F.col("total"))),
            ).alias("summed"),
        )
        .filter(F.col("has_total") == 1)
        .select(
            "area_no",
            "sex_label",
            "period",
            F.col("reported").cast("bigint").alias("reported"),
            F.col("summed").cast("bigint").alias("summed"),
            (F.col("reported") - F.col("summed")).cast("bigint").alias("difference"),
        )
    )
