"""Report tables over the panel: standardized rates, their accumulations,
ranks, ratios, chart data and correlations.

Every job starts from the stored panel.  Date cutoffs also bound ``iso_year``
so that only the panel's matching year folders are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from stratarates.functions.numeric import ratio, strict_sum
from stratarates.functions.periods import assign_period, iso_week, iso_year
from stratarates.functions.text import trim_space
from stratarates.operators.correlate import pearson
from stratarates.operators.ranking import average_rank, relative_to_max
from stratarates.operators.standardize import running_total, standardized, standardized_within
from stratarates.plans.panel import panel_table
from stratarates.plans.population import REFERENCE_REGION
from stratarates.plans.workspace import Workspace
from stratarates.sources.tables import read_source

# Last week of the report period.
REPORT_CUTOFF = dt.date(2021, 6, 30)
# Date of the annualized snapshot.
SNAPSHOT_DATE = dt.date(2021, 6, 14)
# Epidemic waves: left-closed intervals between these dates.
WAVE_BREAKS = [dt.date(2020, 1, 1), dt.date(2020, 6, 20), dt.date(2020, 11, 30), dt.date(2021, 3, 1), dt.date(2021, 6, 9)]
# Relative ranks are scaled so that the largest region gets this value.
RANK_SCALE = 17.0
# Measures in display order.
MEASURE_ORDER = ["cases", "hosp", "icu", "deaths", "excess"]
SURVEILLANCE_MEASURES = ["cases", "hosp", "icu", "deaths"]
DAYS_PER_YEAR = 365.25
PER_100K = 100000.0
PER_1000 = 1000.0
# Age bands pooled over sexes by default.
POOLED_AGES = [60, 70, 80]
# Width of each measure's age bands (excess is on the 5-year grid).
BAND_WIDTH = {"excess": 5}
DEFAULT_WIDTH = 10
STRATUM = ["region_code", "measure", "sex", "age"]


def _panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return panel_table(Workspace.of(spark, source_dir))


def _until(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    return panel.filter((F.col("iso_year") <= cutoff.year + 1) & (F.col("week_start") <= F.lit(cutoff)))


def _region_names(spark: SparkSession, source_dir: str) -> DataFrame:
    regions = read_source(spark, source_dir, "regions")
    return regions.select("region_code", trim_space("region_name").alias("region_name"))


def weekly_standardized(panel: DataFrame, cutoff: dt.date = REPORT_CUTOFF) -> DataFrame:
    rows = _until(panel, cutoff).filter(F.col("rate").isNotNull())
    st = standardized(rows, ["region_code", "measure", "week_start"])
    return st.select(
        "region_code",
        "measure",
        "week_start",
        iso_year("week_start").alias("iso_year"),
        iso_week("week_start").alias("iso_week"),
        "st_national",
        "st_reference",
    )


def standardized_rate(spark: SparkSession, source_dir: str, cutoff: dt.date = REPORT_CUTOFF) -> DataFrame:
    """Weekly age-sex-standardized rate per region and measure, both standards."""
    return weekly_standardized(_panel(spark, source_dir), cutoff)


def by_sex_standardized(panel: DataFrame) -> DataFrame:
    rows = panel.filter(F.col("rate").isNotNull())
    return standardized_within(rows, ["region_code", "measure", "week_start", "sex"])


def standardized_rate_by_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly age-standardized rate per sex, weights renormalized in each sex."""
    return by_sex_standardized(_panel(spark, source_dir))


def cumulative_standardized(panel: DataFrame, cutoff: dt.date = REPORT_CUTOFF) -> DataFrame:
    """Accumulate each stratum's rate over weeks, then standardize each week.

    The running sums (per stratum) and the weekly sums (per region, measure and
    week) share (region, measure), so one partitioning serves both.
    """
    rows = _until(panel, cutoff).filter(F.col("rate").isNotNull()).repartition("region_code", "measure")
    cum = running_total(rows, "rate", STRATUM, "week_start", "cum_rate")
    return standardized(cum, ["region_code", "measure", "week_start"], rate="cum_rate", prefix="cum_")


def standardized_cumulative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative standardized rates per region, measure and week."""
    return cumulative_standardized(_panel(spark, source_dir))


def total_standardized(panel: DataFrame, cutoff: dt.date = REPORT_CUTOFF) -> DataFrame:
    """Whole-period rate per stratum (NULLs skipped) standardized with each
    row's own weights.  Weights are constant within a stratum, so the sum of
    rate x weight over rows equals the sum over strata of total x weight; one
    aggregate does it."""
    return standardized(_until(panel, cutoff), ["region_code", "measure"])


def standardized_total(spark: SparkSession, source_dir: str, cutoff: dt.date = REPORT_CUTOFF) -> DataFrame:
    """Whole-period standardized rate per region and measure."""
    return total_standardized(_panel(spark, source_dir), cutoff)


def _sex_pairs(by_sex: DataFrame, keys: list[str], col: str) -> DataFrame:
    male = F.col("sex") == "male"
    female = F.col("sex") == "female"
    return by_sex.groupBy(*keys).agg(
        F.count(F.when(male, 1)).alias("_m"),
        F.count(F.when(female, 1)).alias("_f"),
        F.max(F.when(male, F.col(col))).alias("male"),
        F.max(F.when(female, F.col(col))).alias("female"),
    )


def sex_ratio_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly male-to-female ratio of sex-specific standardized rates."""
    by_sex = by_sex_standardized(_panel(spark, source_dir)).filter(F.col("measure").isin(SURVEILLANCE_MEASURES))
    male = F.col("sex") == "male"
    female = F.col("sex") == "female"
    pairs = by_sex.groupBy("region_code", "measure", "week_start").agg(
        F.count(F.when(male, 1)).alias("_m"),
        F.count(F.when(female, 1)).alias("_f"),
        *[
            F.max(F.when(s, F.col(f"st_{std}"))).alias(f"{name}_{std}")
            for std in ("national", "reference")
            for name, s in (("male", male), ("female", female))
        ],
    )
    return pairs.filter((F.col("_m") > 0) & (F.col("_f") > 0)).select(
        "region_code",
        "measure",
        "week_start",
        ratio("male_national", "female_national").alias("ratio_national"),
        ratio("male_reference", "female_reference").alias("ratio_reference"),
    )


def cumulative_sex_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratio of whole-period male and female standardized rates (a ratio of sums)."""
    by_sex = by_sex_standardized(_panel(spark, source_dir)).filter(F.col("measure").isin(SURVEILLANCE_MEASURES))
    sums = by_sex.groupBy("region_code", "measure").agg(
        F.sum(F.when(F.col("sex") == "male", F.col("st_national"))).alias("male_sum"),
        F.sum(F.when(F.col("sex") == "female", F.col("st_national"))).alias("female_sum"),
    )
    return sums.withColumn("ratio", ratio("male_sum", "female_sum"))


def pooled_rate(spark: SparkSession, source_dir: str, ages: list[int] | None = None) -> DataFrame:
    """Cumulative crude rate with sexes pooled, for chosen age bands."""
    rows = _panel(spark, source_dir).filter(F.col("age").isin(ages or POOLED_AGES))
    keys = ["region_code", "measure", "age"]
    weekly = rows.groupBy(*keys, "week_start").agg(
        F.try_divide(strict_sum("value"), strict_sum("population").cast("double")).alias("rate")
    )
    return running_total(weekly, "rate", keys, "week_start", "cum_rate").select(*keys, "week_start", "rate", "cum_rate")


def annualized_weekly_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly standardized rates as annual rates per 100,000."""
    st = weekly_standardized(_panel(spark, source_dir))
    factor = DAYS_PER_YEAR / 7.0 * PER_100K
    return st.select(
        "region_code",
        "measure",
        "week_start",
        (F.col("st_national") * factor).alias("annual_national"),
        (F.col("st_reference") * factor).alias("annual_reference"),
    )


def snapshot(cumulative: DataFrame, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Cumulative rates on ``as_of`` per 1,000 and per year of the series span
    (first to last week start of the whole table)."""
    years = cumulative.select(
        F.datediff(F.max("week_start"), F.min("week_start")) / DAYS_PER_YEAR
    ).scalar()
    on_date = cumulative.filter(F.col("week_start") == F.lit(as_of))
    return on_date.select(
        "region_code",
        "measure",
        F.try_divide(F.col("cum_national") * PER_1000, years).alias("annual_national"),
        F.try_divide(F.col("cum_reference") * PER_1000, years).alias("annual_reference"),
    )


def annualized_snapshot(spark: SparkSession, source_dir: str, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Annualized cumulative standardized rate per 1,000 on one report date."""
    return snapshot(cumulative_standardized(_panel(spark, source_dir)), as_of)


def _waves(st: DataFrame, breaks: list[dt.date]) -> DataFrame:
    labels = [f"W{i}" for i in range(1, len(breaks))]
    return st.withColumn("wave", assign_period("week_start", breaks, labels))


def wave_ranks(
    spark: SparkSession, source_dir: str, breaks: list[dt.date] = WAVE_BREAKS, cutoff: dt.date = REPORT_CUTOFF
) -> DataFrame:
    """Rank of each region within each wave and measure by summed rate."""
    st = _waves(weekly_standardized(_panel(spark, source_dir), cutoff), breaks)
    sums = st.groupBy("measure", "wave", "region_code").agg(
        F.sum("st_national").alias("st_national"), F.sum("st_reference").alias("st_reference")
    )
    by = ["measure", "wave"]
    return sums.select(
        "measure",
        "wave",
        "region_code",
        "st_national",
        "st_reference",
        average_rank("st_national", by).alias("rank"),
        relative_to_max("st_national", by, RANK_SCALE, clamp=True).alias("rel_rank"),
    )


def period_totals(
    spark: SparkSession, source_dir: str, breaks: list[dt.date] = WAVE_BREAKS, cutoff: dt.date = REPORT_CUTOFF
) -> DataFrame:
    """Weekly standardized rates summed per measure, region and wave."""
    st = _waves(weekly_standardized(_panel(spark, source_dir), cutoff), breaks)
    return st.groupBy("measure", "region_code", "wave").agg(
        strict_sum("st_national").alias("st_national"),
        strict_sum("st_reference").alias("st_reference"),
        F.count(F.lit(1)).cast("int").alias("weeks"),
    )


def cumulative_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank of regions per measure by whole-period standardized rate."""
    total = total_standardized(_panel(spark, source_dir), REPORT_CUTOFF)
    order = F.create_map(*[x for i, m in enumerate(MEASURE_ORDER, 1) for x in (F.lit(m), F.lit(i))])
    ranked = total.select(
        "measure",
        "region_code",
        "st_national",
        average_rank("st_national", ["measure"]).alias("rank"),
        relative_to_max("st_national", ["measure"], RANK_SCALE, clamp=False).alias("rel_rank"),
        order[F.col("measure")].cast("int").alias("measure_order"),
    )
    return ranked.join(_region_names(spark, source_dir), "region_code", "left").select(
        "measure", "region_code", "region_name", "st_national", "rank", "rel_rank", "measure_order"
    )


def cumulative_scorecard(spark: SparkSession, source_dir: str, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Annualized cumulative rates on the report date, regions ordered by death rate.

    The region order is computed on the per-region table (one row per region)
    and joined back.
    """
    snap = snapshot(cumulative_standardized(_panel(spark, source_dir)), as_of)
    deaths = snap.filter(F.col("measure") == "deaths").select(
        "region_code", F.col("annual_national").alias("deaths_annual")
    )
    regions = snap.select("region_code").distinct().join(deaths, "region_code", "left")
    ordered = regions.select(
        "region_code",
        "deaths_annual",
        F.row_number()
        .over(W.orderBy(F.col("deaths_annual").asc_nulls_last(), F.col("region_code")))
        .cast("int")
        .alias("region_order"),
    )
    return (
        snap.join(ordered, "region_code", "left")
        .join(_region_names(spark, source_dir), "region_code", "left")
        .select(
            "region_code",
            "region_name",
            "measure",
            F.col("annual_national").alias("annual"),
            "deaths_annual",
            "region_order",
        )
    )


def regional_series(
    spark: SparkSession, source_dir: str, highlight: list[str] | None = None
) -> DataFrame:
    """Weekly standardized rate per region and measure up to the cutoff, scaled
    to the measure's maximum, with highlight flags and a region order."""
    st = weekly_standardized(_panel(spark, source_dir), REPORT_CUTOFF)
    tops = st.groupBy("measure").agg(F.max("st_national").alias("_top"))
    order = st.select("region_code").distinct().select(
        "region_code", F.dense_rank().over(W.orderBy("region_code")).cast("int").alias("region_order")
    )
    marked = highlight if highlight is not None else [REFERENCE_REGION]
    return (
        st.join(tops, "measure")
        .join(order, "region_code")
        .join(_region_names(spark, source_dir), "region_code", "left")
        .select(
            "region_code",
            "region_name",
            "measure",
            "week_start",
            "st_national",
            F.when(F.col("_top") != 0, F.col("st_national") / F.col("_top")).alias("height"),
            F.col("region_code").isin(marked).alias("highlight"),
            "region_order",
        )
    )


def lexis_surface(
    spark: SparkSession, source_dir: str, region: str = REFERENCE_REGION, measure: str = "cases"
) -> DataFrame:
    """Week x age grid of one region's rates for one measure, per sex."""
    rows = _panel(spark, source_dir).filter((F.col("region_code") == region) & (F.col("measure") == measure))
    half = BAND_WIDTH.get(measure, DEFAULT_WIDTH) / 2.0
    return rows.select("week_start", "sex", (F.col("age") + F.lit(half)).alias("age_mid"), "rate")


def stratum_cumulative(panel: DataFrame) -> DataFrame:
    rows = panel.filter(F.col("rate").isNotNull())
    return running_total(rows, "rate", STRATUM, "week_start", "cum_rate").select(
        *STRATUM, "week_start", "cum_rate"
    )


def cumulative_by_stratum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative rate per region, measure, sex and age over weeks."""
    return stratum_cumulative(_panel(spark, source_dir))


def matrix(st: DataFrame) -> DataFrame:
    wide = st.groupBy("region_code", "week_start").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("st_national") * PER_100K)).alias(m) for m in MEASURE_ORDER]
    )
    return wide.select(
        "region_code",
        "week_start",
        *MEASURE_ORDER,
        *[F.log10(m).alias(f"log_{m}") for m in MEASURE_ORDER],
    )


def measure_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """One column per measure: weekly standardized rates per 100,000 and log10."""
    return matrix(weekly_standardized(_panel(spark, source_dir)))


def correlation_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson r between measures' weekly rates per region, weeks with cases."""
    mx = matrix(weekly_standardized(_panel(spark, source_dir))).filter(F.col("cases") > 0)
    pairs = [(a, b) for i, a in enumerate(MEASURE_ORDER) for b in MEASURE_ORDER[i + 1:]]
    rs = mx.groupBy("region_code").agg(
        *[pearson(a, b, complete="excess" not in (a, b)).alias(f"{a}__{b}") for a, b in pairs]
    )
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("measure_1"), F.lit(b).alias("measure_2"), F.col(f"{a}__{b}").alias("r"))
            for a, b in pairs
        ]
    )
    return rs.select("region_code", F.inline(cells))


def capped_sex_ratio(spark: SparkSession, source_dir: str, cap: float = 2.0) -> DataFrame:
    """Male-to-female rate ratio per region, measure, week and age, capped."""
    panel = _panel(spark, source_dir)
    pairs = _sex_pairs(panel, ["region_code", "measure", "week_start", "age"], "rate")
    r = ratio("male", "female")
    return pairs.filter((F.col("_m") > 0) & (F.col("_f") > 0)).select(
        "region_code",
        "measure",
        "week_start",
        "age",
        F.when(r > cap, F.lit(float(cap))).otherwise(r).alias("ratio"),
    )


# Quartiles reported by the pair profile.
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def measure_pair_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region, the summaries behind a scatter matrix of the weekly
    standardized measures (per 100,000): for each pair of measures the
    pairwise-complete Pearson r and the number of weeks with both values, and
    for each measure its quartiles and number of weeks.  Rows of kind
    ``categories`` count the weeks of each measure (``measure_1``) in each wave
    (``measure_2``).

    One aggregate per region computes all of them; the quartiles are exact
    (linear interpolation) over a region's weeks, a group bounded by the
    calendar.
    """
    weekly = weekly_standardized(_panel(spark, source_dir))
    mx = matrix(weekly)
    pairs = [(a, b) for i, a in enumerate(MEASURE_ORDER) for b in MEASURE_ORDER[i + 1:]]
    aggs = []
    stats = []
    for a, b in pairs:
        aggs += [
            pearson(a, b).alias(f"{a}__{b}__r"),
            F.count(F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), 1)).cast("double").alias(f"{a}__{b}__n"),
        ]
        stats += [("pair", a, b, "r", f"{a}__{b}__r"), ("pair", a, b, "weeks", f"{a}__{b}__n")]
    for m in MEASURE_ORDER:
        for name, q in QUARTILES.items():
            aggs.append(F.percentile(m, F.lit(q)).alias(f"{m}__{name}"))
            stats.append(("measure", m, None, name, f"{m}__{name}"))
        aggs.append(F.count(m).cast("double").alias(f"{m}__n"))
        stats.append(("measure", m, None, "weeks", f"{m}__n"))
    per_region = mx.groupBy("region_code").agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(kind).alias("kind"),
                F.lit(m1).alias("measure_1"),
                F.lit(m2).cast("string").alias("measure_2"),
                F.lit(stat).alias("stat"),
                F.col(col).cast("double").alias("value"),
            )
            for kind, m1, m2, stat, col in stats
        ]
    )
    counts = _waves(weekly, WAVE_BREAKS).groupBy("region_code", "measure", "wave").agg(F.count(F.lit(1)).cast("double").alias("value"))
    categories = counts.select(
        "region_code", F.lit("categories").alias("kind"), F.col("measure").alias("measure_1"), F.col("wave").alias("measure_2"),
        F.lit("weeks").alias("stat"), "value",
    )
    return per_region.select("region_code", F.inline(cells)).unionByName(categories)
