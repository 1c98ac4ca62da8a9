"""Code lists read from stored web pages, chained into the area crosswalk.

Three kinds of page, told apart by the end of their url:

* ``area-region``: second table, columns ``Código`` (``XR-`` + area code) and
  ``Región`` (region code);
* ``area-number``: first table, ``Número`` (area number) and ``Código``
  (area code, possibly ``ABC / CBA`` aliases of which the first counts);
* ``number-region``: first table, ``CODREG`` (region number) and ``CAREA``
  (area number).

The same url may have been fetched several times, and a fetch can be an error
page without tables; the latest fetch that holds a table is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratarates.functions.text import clean_code, trim_space
from stratarates.plans.workspace import Workspace
from stratarates.sources.html import extract_html_cells
from stratarates.sources.tables import read_source

# Page kinds (url endings) and the table that holds each list.
AREA_REGION, AREA_NUMBER, NUMBER_REGION = "area-region", "area-number", "number-region"
LIST_TABLE = {AREA_REGION: 2, AREA_NUMBER: 1, NUMBER_REGION: 1}


def extract_html_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every table cell of the stored pages, with its positions."""
    return cells_table(Workspace.of(spark, source_dir))


def cells_table(ws: Workspace) -> DataFrame:
    def build() -> DataFrame:
        pages = read_source(ws.spark, ws.source_dir, "code_pages")
        return extract_html_cells(pages.select("page_id", "url", "html"))

    return ws.table("html_cells", build)


def latest_fetch_cells(cells: DataFrame, pages: DataFrame) -> DataFrame:
    """Cells of the latest fetch, per url, among fetches that hold a table."""
    with_table = cells.select("page_id").distinct()
    fetches = pages.select("page_id", "url", "fetched_at").join(with_table, "page_id")
    chosen = fetches.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id")).getField("page_id").alias("page_id")
    )
    return cells.join(chosen.select("page_id"), "page_id", "left_semi")


def named_rows(cells: DataFrame, columns: list[str]) -> DataFrame:
    """Data rows of each table as (page_id, url, table_no, row_no, *columns).

    Each data cell is matched by position to its table's header row; rows that
    hold header cells are not data.
    """
    headers = (
        cells.filter("is_header")
        .groupBy("page_id", "table_no", "col_no")
        .agg(F.min(F.struct("row_no", "text")).getField("text").alias("column"))
    )
    header_rows = cells.filter("is_header").select("page_id", "table_no", "row_no").distinct()
    data = cells.filter(~F.col("is_header")).join(
        header_rows, ["page_id", "table_no", "row_no"], "left_anti"
    )
    named = data.join(headers, ["page_id", "table_no", "col_no"], "inner")
    return named.groupBy("page_id", "url", "table_no", "row_no").agg(
        *[F.max(F.when(F.col("column") == name, F.col("text"))).alias(name) for name in columns]
    )


def code_list(cells: DataFrame, kind: str, columns: list[str]) -> DataFrame:
    listed = cells.filter(F.col("url").endswith(kind) & (F.col("table_no") == LIST_TABLE[kind]))
    return named_rows(listed, columns)


def _int(c: str) -> F.Column:
    return trim_space(F.col(c)).try_cast("int")


def crosswalk(cells: DataFrame, pages: DataFrame) -> DataFrame:
    """Area code, area number, region code and region number per area."""
    latest = latest_fetch_cells(cells, pages)
    area_region = code_list(latest, AREA_REGION, ["Código", "Región"]).select(
        clean_code(F.col("Código")).alias("area_code"),
        clean_code(F.col("Región")).alias("region_code"),
    )
    area_number = code_list(latest, AREA_NUMBER, ["Número", "Código"]).select(
        clean_code(F.split_part(F.col("Código"), F.lit(" / "), F.lit(1))).alias("area_code"),
        _int("Número").alias("area_no"),
    )
    number_region = code_list(latest, NUMBER_REGION, ["CODREG", "CAREA"]).select(
        _int("CAREA").alias("area_no"),
        _int("CODREG").alias("region_no"),
    )
    # Each list is made distinct before the joins, so a code repeated in a
    # list (a page listing an area twice) is not multiplied into all pairs.
    joined = (
        area_region.distinct()
        .join(area_number.distinct(), "area_code")
        .join(number_region.distinct(), "area_no")
    )
    return (
        joined.select("area_code", "area_no", "region_code", "region_no")
        .filter(
            F.col("area_code").isNotNull()
            & (F.col("area_code") != "")
            & F.col("area_no").isNotNull()
            & F.col("region_code").isNotNull()
            & (F.col("region_code") != "")
            & F.col("region_no").isNotNull()
        )
        .distinct()
    )


def crosswalk_table(ws: Workspace) -> DataFrame:
    def build() -> DataFrame:
        pages = read_source(ws.spark, ws.source_dir, "code_pages")
        return crosswalk(cells_table(ws), pages)

    # Lists that disagree about an area would multiply its counts.
    return ws.table("crosswalk", build, key=["area_code"])


def build_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """The area crosswalk chained from the three code lists."""
    return crosswalk_table(Workspace.of(spark, source_dir))
