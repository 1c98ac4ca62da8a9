"""Stored intermediate tables: a failed write is retried in a fresh folder,
and a changed source is read again."""

import pytest
from pyspark.sql import functions as F

from stratarates.plans.workspace import Workspace


def test_failed_write_is_rebuilt_in_a_new_folder(spark, tmp_path):
    ws = Workspace.of(spark, str(tmp_path / "source"))
    attempts = []

    def build():
        attempts.append(1)
        df = spark.range(20)
        if len(attempts) == 1:
            df = df.withColumn("x", F.when(F.col("id") == 7, F.raise_error(F.lit("lost"))).otherwise(F.col("id")))
        else:
            df = df.withColumn("x", F.col("id"))
        return df

    with pytest.raises(Exception):
        ws.table("flaky", build)
    again = ws.table("flaky", build)
    assert again.count() == 20 and len(attempts) == 2
    assert ws.table("flaky", build) is again


def test_changed_source_starts_afresh(spark, tmp_path):
    source = str(tmp_path / "rows")
    spark.range(10).write.parquet(f"{source}/daily_counts.parquet")

    def rows():
        ws = Workspace.of(spark, source)
        return ws.table("all", lambda: spark.read.parquet(f"{source}/daily_counts.parquet")).count()

    assert rows() == 10 and Workspace.of(spark, source) is Workspace.of(spark, source)
    spark.range(5).write.mode("append").parquet(f"{source}/daily_counts.parquet")
    assert rows() == 15
    kept = Workspace.of(spark, source)
    spark.range(5).write.parquet(f"{source}/other.parquet")  # no source of these jobs
    assert Workspace.of(spark, source) is kept
