"""Storage of the long weekly panel.

The panel is written as Parquet partitioned by measure and ISO year, so
report queries that select measures or cut at a date read only the matching
folders (partition pruning), and reading it back returns the same rows with
the declared column types and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PANEL_SCHEMA = (
    "iso_year INT, iso_week INT, week_start DATE, region_code STRING, sex STRING, age INT, "
    "value DOUBLE, population BIGINT, measure STRING, rate DOUBLE, w_national DOUBLE, "
    "w_reference DOUBLE, region_name STRING"
)
PANEL_COLUMNS = [f.strip().split(" ")[0] for f in PANEL_SCHEMA.split(",")]
PANEL_KEY = ["region_code", "week_start", "sex", "age", "measure"]
PANEL_PARTITIONS = ["measure", "iso_year"]


def write_panel(panel: DataFrame, path: str) -> None:
    """Write ``panel`` to a new folder ``path``, partitioned by measure and year."""
    panel.select(*PANEL_COLUMNS).write.mode("errorifexists").partitionBy(*PANEL_PARTITIONS).parquet(path)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read a panel written by ``write_panel``."""
    return spark.read.schema(PANEL_SCHEMA).parquet(path).select(*PANEL_COLUMNS)
