"""First publication of each reporting unit, from the stream of daily rows.

A batch is reduced to one row per unit before it is stored; the first
publication over all batches is then an aggregate over those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratarates.plans.workspace import Workspace
from stratarates.streaming.published import Attempts, daily_stream, run_batches

UNITS_SCHEMA = "unit_id BIGINT, first_published TIMESTAMP, area STRING, rows_total BIGINT"


def first_publications(rows: DataFrame, n_rows: F.Column) -> DataFrame:
    """Per unit the earliest publication, its least area, and the number of rows."""
    return rows.groupBy("unit_id").agg(
        F.min(F.struct("first_published", "area")).alias("first"), n_rows.alias("rows_total")
    ).select("unit_id", "first.first_published", "first.area", "rows_total")


def stream_new_units_alert(spark: SparkSession, source_dir: str, checkpoint: str | None = None) -> DataFrame:
    """One row per reporting unit: first publication, its area, row count."""
    root = checkpoint or Workspace.of(spark, source_dir).path("stream_new_units_alert")
    seen = Attempts(spark, f"{root}/units", UNITS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        named = batch.where(F.col("area").isNotNull()).withColumnRenamed("published_at", "first_published")
        seen.add(first_publications(named, F.count(F.lit(1))), batch_id)

    run_batches(daily_stream(spark, source_dir), f"{root}/_checkpoint", handle)
    return first_publications(seen.rows(), F.sum("rows_total"))
