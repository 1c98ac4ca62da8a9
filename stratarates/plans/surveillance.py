"""Weekly surveillance counts and rates.

current daily counts -> ISO weeks per area, sex and age group -> share out
unknown sex, then unknown age, then unknown area -> regions -> per-capita
rates with both standard weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratarates.functions.numeric import ratio, strict_sum
from stratarates.functions.periods import iso_week, iso_year, week_monday
from stratarates.functions.text import leading_int
from stratarates.operators.joins import lookup_join
from stratarates.operators.redistribute import share_unknown, share_unknown_by_totals
from stratarates.operators.versions import (
    collapse_strata,
    dealt,
    dealt_by_week,
    latest_by_week,
    split_valid,
    with_stratum,
    without_stratum,
)
from stratarates.plans.codes import crosswalk_table
from stratarates.plans.ingest import PUBLISHED, current_table
from stratarates.plans.population import (
    EXCLUDED_REGIONS,
    REFERENCE_REGION,
    national_standard_table,
    population_table,
    reference_standard_table,
    region_population_table,
)
from stratarates.plans.workspace import Workspace
from stratarates.sources.tables import read_source

# Daily count columns and the measure each becomes.
MEASURES = {"num_cases": "cases", "num_hosp": "hosp", "num_icu": "icu", "num_deaths": "deaths"}
# Areas left out before redistribution (the enclaves).
EXCLUDED_AREAS = ["XC", "XM"]
# Code of an unknown sex, age group or area in the daily counts.
UNKNOWN = "NC"
# Sex codes of the daily counts and the panel's names for them.
SEX_NAMES = {"H": "male", "M": "female"}
WEEK_KEYS = ["iso_year", "iso_week", "week_start"]
# Rows of one area, stratum and week that a task can take as published.
MOST_ROWS = 100_000
# Weekly rows among which one task shares out unknown sex and age, each as four measures.
WEEKLY_ROWS_PER_TASK = 50_000


def weekly_counts(current: DataFrame) -> DataFrame:
    """Sum current daily counts per area, sex, age group and ISO week.

    A week with a NULL count in any contributing row gets NULL for that
    measure.  The skewed area is harmless here: the aggregate combines rows
    map-side before the shuffle.
    """
    weekly = current.groupBy("area", "sex", "age_group", week_monday("day").alias("week_start")).agg(*_week_sums())
    return _dated(weekly)


def _week_sums() -> list[F.Column]:
    return [strict_sum(c).cast("bigint").alias(m) for c, m in MEASURES.items()]


def _dated(weekly: DataFrame) -> DataFrame:
    return weekly.select(
        "area",
        "sex",
        "age_group",
        iso_year("week_start").alias("iso_year"),
        iso_week("week_start").alias("iso_week"),
        "week_start",
        *MEASURES.values(),
    )


def latest_weekly_counts(versions: DataFrame) -> DataFrame:
    """``weekly_counts`` of the latest versions, straight from all versions (see
    ``dealt_by_week``): the current rows are neither stored nor shuffled."""
    weekly = latest_by_week(versions).groupBy("area", "stratum", "week_start").agg(*_week_sums())
    return _dated(without_stratum(weekly))


def flooded_groups(valid: DataFrame, most: int = MOST_ROWS) -> DataFrame:
    """Areas' strata and weeks with more than ``most`` published rows."""
    rows = with_stratum(valid).groupBy("area", "stratum", week_monday("day").alias("week_start"))
    return rows.agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > most).drop("rows")


def published_weekly_counts(valid: DataFrame, flooded: DataFrame | None = None, count: int = 0) -> DataFrame:
    """``latest_weekly_counts`` of rows as published, with any number of copies.
    ``count`` is their number, if known (see ``dealt_by_week``).

    Copies are combined before rows are dealt by week, which takes a shuffle.  When
    the ``flooded`` groups are known, only their rows need it: elsewhere the task
    that adds up a week can take every copy.
    """
    rows = with_stratum(valid)
    if flooded is None:
        return latest_weekly_counts(dealt_by_week(collapse_strata(rows), count))
    dated, group = rows.withColumn("week_start", week_monday("day")), ["area", "stratum", "week_start"]
    combined = collapse_strata(dated.join(flooded, group, "left_semi"), "week_start")
    weeks = dealt_by_week(dated.join(flooded, group, "left_anti").unionByName(combined), count)
    return latest_weekly_counts(collapse_strata(weeks, "week_start"))


def weekly_table(ws: Workspace, counts: str = PUBLISHED) -> DataFrame:
    def build() -> DataFrame:
        daily = read_source(ws.spark, ws.source_dir, counts)
        valid, _ = split_valid(daily)
        if counts == PUBLISHED:
            flooded = ws.table("flooded_groups", lambda: flooded_groups(valid))
            return published_weekly_counts(valid, flooded, daily.count())
        return weekly_counts(valid)  # the finished export has no versions

    return ws.table(f"weekly_counts_{counts}", build)


def weekly_long(weekly: DataFrame) -> DataFrame:
    """Long form of the weekly counts without the enclaves: one row per measure."""
    kept = weekly.filter(~F.col("area").isin(EXCLUDED_AREAS))
    values = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES.values()]
    return kept.select("area", *WEEK_KEYS, "sex", "age_group", F.inline(F.array(*values)))


def unknown_sex_shared(long: DataFrame) -> DataFrame:
    return share_unknown(long, ["area", *WEEK_KEYS, "age_group", "measure"], "sex", UNKNOWN)


def unknown_age_shared(by_sex: DataFrame) -> DataFrame:
    shared = share_unknown(by_sex, ["area", *WEEK_KEYS, "sex", "measure"], "age_group", UNKNOWN)
    return shared.select(
        "area", *WEEK_KEYS, "sex", leading_int("age_group").alias("age"), "measure", "value"
    )


def unknown_area_shared(by_age: DataFrame) -> DataFrame:
    return share_unknown_by_totals(by_age, [*WEEK_KEYS, "sex", "age", "measure"], "area", UNKNOWN)


OUTPUT = ["area", "iso_year", "iso_week", "week_start", "sex"]


def redistribution_cascade(weekly: DataFrame, steps: int = 3) -> DataFrame:
    """Unknown sex, then age, then area shared out (``steps`` of them).

    Sex and age are shared out within an area's week, so one shuffle on area and
    week serves both; all measures of a row travel together.  Unknown areas are
    shared out over the whole country: their stratum totals are summed before they
    are shuffled and joined back, so no task holds all areas of a week.
    """
    weeks = dealt(weekly, ["area", "iso_year", "iso_week"], weekly.count(), WEEKLY_ROWS_PER_TASK)
    long = weekly_long(weeks)
    out = unknown_sex_shared(long)
    if steps == 1:
        return out.select(*OUTPUT, "age_group", "measure", "value")
    out = unknown_age_shared(out)
    if steps == 2:
        return out.select(*OUTPUT, "age", "measure", "value")
    return unknown_area_shared(out).select(*OUTPUT, "age", "measure", "value")


def cascade_table(ws: Workspace, counts: str = PUBLISHED) -> DataFrame:
    return ws.table(f"area_weekly_shared_{counts}", lambda: redistribution_cascade(weekly_table(ws, counts)))


def regional_counts(area_counts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    xw = crosswalk.select(F.col("area_code").alias("area"), "region_code")
    joined = lookup_join(area_counts, xw, ["area"], how="inner")
    return joined.groupBy("region_code", *WEEK_KEYS, "sex", "age", "measure").agg(
        strict_sum("value").alias("value")
    ).select("region_code", "iso_year", "iso_week", "week_start", "sex", "age", "measure", "value")


def region_weekly_table(ws: Workspace, counts: str = PUBLISHED) -> DataFrame:
    def build() -> DataFrame:
        return regional_counts(cascade_table(ws, counts), crosswalk_table(ws))

    return ws.table(f"region_weekly_counts_{counts}", build)


def with_sex_names(counts: DataFrame) -> DataFrame:
    """Sex codes of the daily counts written as the panel writes them."""
    names = F.create_map(*[F.lit(x) for kv in SEX_NAMES.items() for x in kv])
    return counts.withColumn("sex", F.coalesce(names[F.col("sex")], F.col("sex")))


def surveillance_rates(
    region_counts: DataFrame,
    region_pop: DataFrame,
    national: DataFrame,
    reference: DataFrame,
) -> DataFrame:
    """Attach population, rate and both standard weights on the 10-year grid."""
    counts = with_sex_names(region_counts)
    pop = region_pop.filter(F.col("grid") == "10y").select(
        "region_code", "sex", F.col("age_band").alias("age"), "population"
    )
    w_nat = national.filter(F.col("grid") == "10y").select(
        "sex", F.col("age_band").alias("age"), F.col("weight").alias("w_national")
    )
    w_ref = reference.filter(F.col("grid") == "10y").select(
        "sex", F.col("age_band").alias("age"), F.col("weight").alias("w_reference")
    )
    joined = (
        lookup_join(counts, pop, ["region_code", "sex", "age"])
        .join(w_nat, ["sex", "age"], "left")
        .join(w_ref, ["sex", "age"], "left")
    )
    return joined.select(
        "iso_year",
        "iso_week",
        "week_start",
        "region_code",
        "sex",
        "age",
        "measure",
        "value",
        "population",
        ratio("value", "population").alias("rate"),
        "w_national",
        "w_reference",
    )


def surveillance_table(
    ws: Workspace, reference_region: str = REFERENCE_REGION, counts: str = PUBLISHED
) -> DataFrame:
    def build() -> DataFrame:
        return surveillance_rates(
            region_weekly_table(ws, counts),
            region_population_table(ws),
            national_standard_table(ws),
            reference_standard_table(ws, reference_region),
        )

    return ws.table(f"surveillance_{counts}_{reference_region}", build)


def weekly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current daily counts summed to ISO weeks per area, sex and age group."""
    return weekly_table(Workspace.of(spark, source_dir))


def redistribute_unknown_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly area counts with unknown sex shared between male and female."""
    weekly = weekly_table(Workspace.of(spark, source_dir))
    return redistribution_cascade(weekly, steps=1)


def redistribute_unknown_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Then unknown age shared among the nine age bands."""
    weekly = weekly_table(Workspace.of(spark, source_dir))
    return redistribution_cascade(weekly, steps=2)


def redistribute_unknown_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Then unknown area shared among the known areas: no unknowns left."""
    return cascade_table(Workspace.of(spark, source_dir))


def region_weekly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Redistributed weekly counts rolled up to regions."""
    return region_weekly_table(Workspace.of(spark, source_dir))


def prepare_surveillance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly regional rates per sex and 10-year band with standard weights."""
    return surveillance_table(Workspace.of(spark, source_dir))


def unknown_attribute_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each count with unknown sex or age, per region and ISO week.

    Counts are first combined per area and week (12 conditional sums), then
    joined to regions and summed again, and only then unpivoted to measures.
    """
    ws = Workspace.of(spark, source_dir)
    current = current_table(ws).filter(~F.col("area").isin(EXCLUDED_AREAS))
    sums = []
    for c, m in MEASURES.items():
        sums += [
            F.sum(c).alias(f"{m}__total"),
            F.sum(F.when(F.col("sex") == UNKNOWN, F.col(c))).alias(f"{m}__sex"),
            F.sum(F.when(F.col("age_group") == UNKNOWN, F.col(c))).alias(f"{m}__age"),
        ]
    keys = [iso_year("day").alias("iso_year"), iso_week("day").alias("iso_week")]
    per_area = current.groupBy("area", *keys).agg(*sums)
    xw = crosswalk_table(ws).select(F.col("area_code").alias("area"), "region_code")
    per_region = (
        lookup_join(per_area, xw, ["area"])
        .groupBy("region_code", "iso_year", "iso_week")
        .agg(*[F.sum(c).alias(c) for c in per_area.columns if "__" in c])
    )
    long = per_region.select(
        "region_code",
        "iso_year",
        "iso_week",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("measure"),
                        F.col(f"{m}__total").alias("total"),
                        F.col(f"{m}__sex").alias("unknown_sex"),
                        F.col(f"{m}__age").alias("unknown_age"),
                    )
                    for m in MEASURES.values()
                ]
            )
        ).alias("s"),
    ).select("region_code", "iso_year", "iso_week", "s.*")
    return long.select(
        "region_code",
        "iso_year",
        "iso_week",
        "measure",
        F.col("total").cast("bigint").alias("total"),
        F.col("unknown_sex").cast("bigint").alias("unknown_sex"),
        F.col("unknown_age").cast("bigint").alias("unknown_age"),
        ratio("unknown_sex", "total").alias("share_unknown_sex"),
        ratio("unknown_age", "total").alias("share_unknown_age"),
    )


def area_standardized_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly age-sex-standardized rates per area under the national standard."""
    ws = Workspace.of(spark, source_dir)
    counts = with_sex_names(cascade_table(ws))
    numbers = crosswalk_table(ws).select(F.col("area_code").alias("area"), "area_no")
    pop = population_table(ws).filter(F.col("grid") == "10y").select(
        "area_no", "sex", F.col("age_band").alias("age"), "population"
    )
    weights = national_standard_table(ws).filter(F.col("grid") == "10y").select(
        "sex", F.col("age_band").alias("age"), F.col("weight").alias("w")
    )
    # The area population's stored row count bounds its 10-year-grid part.
    with_numbers = lookup_join(counts, numbers, ["area"], how="inner")
    rated = (
        lookup_join(with_numbers, pop, ["area_no", "sex", "age"])
        .join(weights, ["sex", "age"], "left")
        .withColumn("rate", ratio("value", "population"))
    )
    return rated.groupBy("area", "measure", "week_start").agg(
        F.sum(F.col("rate") * F.col("w")).alias("st_national")
    )
