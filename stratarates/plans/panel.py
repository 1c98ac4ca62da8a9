"""The long weekly panel: surveillance and excess rows on their own grids.

Surveillance measures (cases, hosp, icu, deaths) are on 10-year bands and
excess deaths on 5-year bands; every row carries the standard weights of its
own grid, so measures must never be joined on age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratarates.functions.text import trim_space
from stratarates.operators.joins import assert_unique
from stratarates.plans.deaths import excess_table
from stratarates.plans.ingest import PUBLISHED
from stratarates.plans.population import (
    REFERENCE_REGION,
    national_standard_table,
    reference_standard_table,
)
from stratarates.plans.surveillance import region_weekly_table, surveillance_table
from stratarates.plans.workspace import Workspace
from stratarates.sources.panel_store import PANEL_COLUMNS, PANEL_KEY, read_panel, write_panel
from stratarates.sources.tables import read_source

EXCESS = "excess"


def calendar(region_counts: DataFrame) -> DataFrame:
    """Distinct surveillance weeks: one row per week, a few hundred at most."""
    return region_counts.select("iso_year", "iso_week", "week_start").distinct()


def aligned_excess(excess: DataFrame, weeks: DataFrame) -> DataFrame:
    """Excess rows of surveillance weeks only, dated by that calendar."""
    return excess.drop("week_start").join(weeks, ["iso_year", "iso_week"], "inner").select(
        "region_code", "iso_year", "iso_week", "week_start", "sex", "age", "value", "population", "rate"
    )


def align_table(ws: Workspace, counts: str = PUBLISHED) -> DataFrame:
    def build() -> DataFrame:
        return aligned_excess(excess_table(ws), calendar(region_weekly_table(ws, counts)))

    return ws.table(f"aligned_excess_{counts}", build)


def panel_rows(
    surveillance: DataFrame,
    excess_rows: DataFrame,
    national: DataFrame,
    reference: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Stack surveillance rows with excess rows weighted on the 5-year grid
    and attach trimmed region names."""
    w5 = (
        national.filter(F.col("grid") == "5y")
        .select("sex", F.col("age_band").alias("age"), F.col("weight").alias("w_national"))
        .join(
            reference.filter(F.col("grid") == "5y").select(
                "sex", F.col("age_band").alias("age"), F.col("weight").alias("w_reference")
            ),
            ["sex", "age"],
            "full",
        )
    )
    excess_part = excess_rows.join(w5, ["sex", "age"], "left").withColumn(
        "measure", F.lit(EXCESS)
    )
    names = regions.select("region_code", trim_space("region_name").alias("region_name"))
    stacked = surveillance.unionByName(excess_part.select(*surveillance.columns))
    return stacked.join(names, "region_code", "left").select(*PANEL_COLUMNS)


def panel_table(
    ws: Workspace, reference_region: str = REFERENCE_REGION, counts: str = PUBLISHED
) -> DataFrame:
    def make(path: str) -> DataFrame:
        rows = panel_rows(
            surveillance_table(ws, reference_region, counts),
            align_table(ws, counts),
            national_standard_table(ws),
            reference_standard_table(ws, reference_region),
            read_source(ws.spark, ws.source_dir, "regions"),
        )
        write_panel(rows, path)
        panel = read_panel(ws.spark, path)
        assert_unique(panel, PANEL_KEY)
        return panel

    return ws.product(f"panel_{counts}_{reference_region}", make)


def align_to_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly excess rows dated by the surveillance calendar."""
    return align_table(Workspace.of(spark, source_dir))


def build_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The long panel, written partitioned by measure and ISO year and read back."""
    return panel_table(Workspace.of(spark, source_dir))
