"""Observed and historical weekly deaths, the seasonal baseline and excess.

Both exports are parsed into (region, ISO year, ISO week, sex, age) counts on
the 5-year grid, with the reported all-ages total kept beside the bands.  The
bands are scaled to that total; the observed counts are then split between
the sexes to match the reported sex total.  Excess deaths are observed
deaths minus the mean of the same ISO week in the baseline years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from stratarates.functions.numeric import ratio, strict_mean, strict_sum
from stratarates.functions.periods import monday_of_iso_week, parse_week_label
from stratarates.functions.text import leading_int, parse_grouped_number, rtrim_space
from stratarates.operators.joins import lookup_join
from stratarates.operators.rescale import rescale_to_total, split_total_by_sex
from stratarates.plans.codes import crosswalk_table
from stratarates.plans.population import EXCLUDED_REGIONS, region_population_table
from stratarates.plans.workspace import Workspace
from stratarates.sources.tables import read_source

# Observed export: kept data type, age labels and sex labels.
BASE_DATA = "Dato base"
OBSERVED_ALL_AGES = "Todas las edades"
OBSERVED_UNKNOWN_AGE = "No consta"
OBSERVED_OPEN_BAND = "90 y más años"
OBSERVED_BAND_RE = r"^De (\d+) a \d+ años$"
OBSERVED_SEXES = {"Total": "total", "Hombres": "male", "Mujeres": "female"}

# Historical export: this country's code prefix and length, age and sex codes.
COUNTRY_PREFIX = "XR"
GEO_LENGTH = 8
HISTORY_ALL_AGES = "TOTAL"
HISTORY_UNKNOWN_AGE = "UNK"
HISTORY_YOUNGEST = "Y_LT5"
HISTORY_OPEN_BAND = "Y_GE90"
HISTORY_BAND_RE = r"^Y(\d+)-\d+$"
HISTORY_SEXES = {"M": "male", "F": "female", "T": "total"}
BASELINE_YEARS = (2016, 2019)
FIRST_OBSERVED_YEAR = 2020

CELL = ["region_code", "iso_year", "iso_week", "sex", "age"]
WEEK = ["region_code", "iso_year", "iso_week"]


def _map(mapping: dict[str, str]) -> F.Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def observed_cells(raw: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Observed deaths summed to (region, week, sex, age) with the all-ages
    total flagged, before any scaling.  Rows without a region are dropped."""
    label = rtrim_space("age_label")
    parsed = raw.filter(F.col("data_type") == BASE_DATA).select(
        leading_int("region_label").alias("area_no"),
        _map(OBSERVED_SEXES)[F.col("sex_label")].alias("sex"),
        (label == OBSERVED_ALL_AGES).alias("is_total"),
        F.when(label == OBSERVED_OPEN_BAND, F.lit(90))
        .otherwise(F.regexp_extract(label, OBSERVED_BAND_RE, 1).try_cast("int"))
        .alias("age"),
        *[c.alias(n) for c, n in zip(parse_week_label("period", "SM"), ["iso_year", "iso_week"])],
        parse_grouped_number("total").alias("deaths"),
    ).filter(F.col("is_total") | F.col("age").isNotNull())
    regions = crosswalk.select("area_no", "region_code").distinct()
    joined = lookup_join(parsed, regions, ["area_no"], how="inner")
    return _sum_cells(joined.filter(F.col("sex").isNotNull()))


def history_cells(raw: DataFrame, regions: DataFrame) -> DataFrame:
    """Historical deaths of this country's areas summed to regions, before
    scaling; enclaves dropped, baseline years only."""
    age = (
        F.when(F.col("age") == HISTORY_YOUNGEST, F.lit(0))
        .when(F.col("age") == HISTORY_OPEN_BAND, F.lit(90))
        .otherwise(F.regexp_extract("age", HISTORY_BAND_RE, 1).try_cast("int"))
    )
    year, week = parse_week_label("time", "W")
    parsed = raw.filter(
        F.col("geo").startswith(COUNTRY_PREFIX) & (F.length("geo") == GEO_LENGTH)
    ).select(
        F.substring("geo", 1, 3).alias("nuts_code"),
        _map(HISTORY_SEXES)[F.col("sex")].alias("sex"),
        (F.col("age") == HISTORY_ALL_AGES).alias("is_total"),
        age.alias("age"),
        year.alias("iso_year"),
        week.alias("iso_week"),
        F.col("deaths").cast("double").alias("deaths"),
    ).filter(
        (F.col("is_total") | F.col("age").isNotNull())
        & F.col("iso_year").between(*BASELINE_YEARS)
        & F.col("sex").isNotNull()
    )
    codes = regions.select("nuts_code", "region_code").filter(~F.col("region_code").isin(EXCLUDED_REGIONS))
    joined = parsed.join(codes, "nuts_code", "inner")
    return _sum_cells(joined)


def _sum_cells(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*WEEK, "sex", "is_total", "age").agg(
        strict_sum("deaths").cast("double").alias("deaths")
    )


def reconciled_observed(cells: DataFrame) -> DataFrame:
    """Bands scaled to the all-ages total, then sexes to the sex total.

    Both windows group within (region, ISO week), so the cells are partitioned
    on that once and both steps reuse it.
    """
    weekly = cells.repartition(*WEEK)
    by_age = rescale_to_total(weekly, [*WEEK, "sex"])
    return split_total_by_sex(by_age, [*WEEK, "age"]).select(*CELL, "deaths")


def reconciled_history(cells: DataFrame) -> DataFrame:
    """Bands scaled to the all-ages total per region, week and sex."""
    return rescale_to_total(cells, [*WEEK, "sex"]).select(*CELL, "deaths")


def observed_table(ws: Workspace) -> DataFrame:
    def build() -> DataFrame:
        raw = read_source(ws.spark, ws.source_dir, "deaths_observed_raw")
        return reconciled_observed(observed_cells(raw, crosswalk_table(ws)))

    return ws.table("observed_deaths", build)


def history_table(ws: Workspace) -> DataFrame:
    def build() -> DataFrame:
        raw = read_source(ws.spark, ws.source_dir, "deaths_history")
        regions = read_source(ws.spark, ws.source_dir, "regions")
        return reconciled_history(history_cells(raw, regions))

    return ws.table("history_deaths", build)


def baseline(history: DataFrame) -> DataFrame:
    """Mean deaths over the baseline years per region, week number, sex, age."""
    return history.groupBy("region_code", "iso_week", "sex", "age").agg(
        strict_mean("deaths").alias("baseline"),
        F.count(F.lit(1)).cast("int").alias("years"),
    )


def baseline_table(ws: Workspace) -> DataFrame:
    return ws.table("seasonal_baseline", lambda: baseline(history_table(ws)))


def excess(observed: DataFrame, base: DataFrame, region_pop: DataFrame) -> DataFrame:
    """Observed minus baseline for male and female rows from 2020 on, with
    population on the 5-year grid and the per-capita value."""
    rows = observed.filter(
        (F.col("iso_year") >= FIRST_OBSERVED_YEAR) & F.col("sex").isin("male", "female")
    )
    pop = region_pop.filter(F.col("grid") == "5y").select(
        "region_code", "sex", F.col("age_band").alias("age"), "population"
    )
    joined = rows.join(base.select("region_code", "iso_week", "sex", "age", "baseline"),
                       ["region_code", "iso_week", "sex", "age"], "left")
    joined = lookup_join(joined, pop, ["region_code", "sex", "age"])
    value = F.col("deaths") - F.col("baseline")
    return joined.select(
        "region_code",
        "iso_year",
        "iso_week",
        monday_of_iso_week("iso_year", "iso_week").alias("week_start"),
        "sex",
        "age",
        "deaths",
        "baseline",
        value.alias("value"),
        "population",
        ratio(value, "population").alias("rate"),
    )


def excess_table(ws: Workspace) -> DataFrame:
    def build() -> DataFrame:
        pop = region_population_table(ws)
        return excess(observed_table(ws), baseline_table(ws), pop)

    return ws.table("excess_deaths", build)


def prepare_observed_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed weekly deaths reconciled to the reported age and sex totals."""
    return observed_table(Workspace.of(spark, source_dir))


def prepare_historical_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Historical weekly deaths of the baseline years, reconciled to age totals."""
    return history_table(Workspace.of(spark, source_dir))


def seasonal_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Baseline weekly deaths per region, ISO week number, sex and age band."""
    return baseline_table(Workspace.of(spark, source_dir))


def excess_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly excess deaths with population and per-capita value."""
    return excess_table(Workspace.of(spark, source_dir))


def p_scores(excess_rows: DataFrame) -> DataFrame:
    """Weekly excess mortality per region as a percentage of the expected
    (baseline) deaths, summed over sexes and ages, with its running totals.

    A week's deaths and baseline are strict sums, so a week with a missing
    stratum (ISO week 53 has no baseline) is NULL and the running totals skip
    it.  The input has at most one row per region, week and stratum, so it
    is hash-partitioned on the region once and both the weekly sums and the
    running totals (one row per week) reuse that partitioning.
    """
    weekly = (
        excess_rows.repartition("region_code")
        .groupBy("region_code", "iso_year", "iso_week", "week_start")
        .agg(
            strict_sum("deaths").cast("double").alias("deaths"),
            strict_sum("baseline").cast("double").alias("baseline"),
        )
    )
    excess = F.col("deaths") - F.col("baseline")
    to_date = W.partitionBy("region_code").orderBy("week_start").rowsBetween(W.unboundedPreceding, W.currentRow)
    cum_excess = F.sum(excess).over(to_date)
    cum_baseline = F.sum(F.when(excess.isNotNull(), F.col("baseline"))).over(to_date)
    return weekly.select(
        "region_code",
        "iso_year",
        "iso_week",
        "week_start",
        "deaths",
        "baseline",
        excess.alias("excess"),
        (ratio(excess, "baseline") * 100.0).alias("p_score"),
        cum_excess.alias("cum_excess"),
        (ratio(cum_excess, cum_baseline) * 100.0).alias("cum_p_score"),
    )


def excess_p_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly and cumulative excess mortality per region, in percent of the
    seasonal baseline (P-scores), the usual way to compare regions of
    different size and age structure without population denominators."""
    return p_scores(excess_table(Workspace.of(spark, source_dir)))


def rescale_parts_to_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported all-ages totals against the sum of their bands, and the
    factor the reconciliation applies, for both death exports."""
    ws = Workspace.of(spark, source_dir)
    observed = observed_cells(
        read_source(spark, source_dir, "deaths_observed_raw"), crosswalk_table(ws)
    ).filter(F.col("iso_year") >= FIRST_OBSERVED_YEAR).withColumn("source", F.lit("observed"))
    history = history_cells(
        read_source(spark, source_dir, "deaths_history"), read_source(spark, source_dir, "regions")
    ).withColumn("source", F.lit("history"))
    cells = observed.unionByName(history)
    part = ~F.col("is_total")
    out = cells.groupBy("source", *WEEK, "sex").agg(
        F.max(F.when(F.col("is_total"), F.col("deaths"))).alias("reported"),
        F.when(
            F.count(F.when(part, 1)) == F.count(F.when(part, F.col("deaths"))),
            F.sum(F.when(part, F.col("deaths"))),
        ).alias("parts"),
    )
    return out.select(
        "source", *WEEK, "sex",
        F.col("reported").cast("double").alias("reported"),
        F.col("parts").cast("double").alias("parts"),
        ratio("reported", "parts").alias("factor"),
    )
