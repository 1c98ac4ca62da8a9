"""Cells of the tables in stored web pages.

The code lists that join areas to regions arrive as HTML pages.  Rather than
parsing pages one by one on the driver, the extraction is a Spark job: nested
``regexp_extract_all`` + ``posexplode`` steps split every page into tables,
rows and cells, keeping their positions.  Only flat tables are supported (no
nesting, no row or column spans).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratarates.functions.text import trim_space

TABLE_RE = r"(?is)<table\b[^>]*>(.*?)</table\s*>"
ROW_RE = r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"
CELL_RE = r"(?is)(<t[hd]\b[^>]*>.*?</t[hd]\s*>)"
TAG_RE = r"(?s)<[^>]*>"

# Named character references decoded in cell text, with their characters.
# ``&amp;`` goes last so that ``&amp;lt;`` becomes ``&lt;`` and not ``<``.
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&nbsp;", "\u00a0"), ("&amp;", "&")]


def cell_text(raw_cell) -> F.Column:
    """Text of one ``<td>``/``<th>`` element: tags removed, entities decoded,
    surrounding white space trimmed."""
    text = F.regexp_replace(raw_cell, TAG_RE, "")
    for entity, char in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return trim_space(text)


def extract_html_cells(pages: DataFrame) -> DataFrame:
    """One row per table cell of every page in ``pages`` (page_id, url, html).

    Columns: page_id, url, table_no, row_no, col_no (all from 1, in document
    order), is_header (``<th>``) and text.  Pages without tables give no rows.
    """
    tables = pages.select(
        "page_id",
        "url",
        F.posexplode(F.regexp_extract_all("html", F.lit(TABLE_RE), 1)).alias("t_pos", "table_html"),
    )
    rows = tables.select(
        "page_id",
        "url",
        "t_pos",
        F.posexplode(F.regexp_extract_all("table_html", F.lit(ROW_RE), 1)).alias("r_pos", "row_html"),
    )
    cells = rows.select(
        "page_id",
        "url",
        "t_pos",
        "r_pos",
        F.posexplode(F.regexp_extract_all("row_html", F.lit(CELL_RE), 1)).alias("c_pos", "cell_html"),
    )
    return cells.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        "url",
        (F.col("t_pos") + 1).cast("int").alias("table_no"),
        (F.col("r_pos") + 1).cast("int").alias("row_no"),
        (F.col("c_pos") + 1).cast("int").alias("col_no"),
        (F.lower(F.regexp_extract("cell_html", r"(?i)^<(t[hd])", 1)) == "th").alias("is_header"),
        cell_text(F.col("cell_html")).alias("text"),
    )
