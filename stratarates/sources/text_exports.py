"""The raw exports as published: delimited text files with a header line.

All columns are read as text first, so codes such as ``NA`` stay codes and ``1.230``
is not mistaken for a decimal, and are then given their declared types.  Quoted text
may hold separators, quotes and line breaks, so one task reads a whole file; large
exports come as folders of many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratarates.functions.text import parse_grouped_number
from stratarates.sources.tables import SCHEMAS

SEPARATORS = {"daily_counts": ",", "daily_export": ",", "population_raw": ";", "deaths_observed_raw": ";"}
# Columns that hold whole numbers with dots as thousands marks.
GROUPED_NUMBERS = ["total"]
ROWS_PER_FILE = 1_000_000
# A double quote inside quoted text is doubled; white space belongs to the text.
LAYOUT = {
    "header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
_NO_VALUE = "\u0001"  # so that quoted empty text is not taken for a missing value


def read_export(spark: SparkSession, path: str, name: str, grouped: list[str] = GROUPED_NUMBERS) -> DataFrame:
    """Read the text files of table ``name`` with its declared columns.

    Numbers and dates that don't parse are NULL.  ``grouped`` columns become whole
    numbers; without them the export keeps the text of its counts.
    """
    columns = [f.strip().split(" ") for f in SCHEMAS[name].split(",")]
    text = ", ".join(f"{column} STRING" for column, _ in columns)
    raw = spark.read.schema(text).options(**LAYOUT, sep=SEPARATORS[name], multiLine=True, nullValue=_NO_VALUE).csv(path)

    def typed(column: str, kind: str) -> F.Column:
        if column in grouped:
            return parse_grouped_number(column).alias(column)
        return F.col(column) if kind == "STRING" else F.col(column).try_cast(kind).alias(column)

    return raw.select(*[typed(*c) for c in columns])


def write_export(df: DataFrame, path: str, name: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a table as text files in the layout of ``read_export``, to a new folder."""
    writer = df.write.mode("errorifexists").options(**LAYOUT, sep=SEPARATORS[name], maxRecordsPerFile=rows_per_file)
    writer.csv(path)
