"""Loading published text files into typed tables, with a profile of each column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratarates.sources.text_exports import read_export


def column_profile(df: DataFrame, source: str) -> DataFrame:
    """Rows, missing and distinct values of every column, and the sum of numbers.

    Every column's values are counted first, so common ones are combined before
    they move, and no task holds a whole column.
    """
    numbers = [c for c, kind in df.dtypes if kind in ("bigint", "int")]
    values = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]).unpivot([], df.columns, "column_name", "value")
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    number = F.when(F.col("column_name").isin(numbers), F.col("value")).try_cast("bigint")
    return counted.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"),
        F.count("value").alias("distinct_values"),
        F.sum(number * F.col("n")).alias("value_sum"),
    ).select(F.lit(source).alias("source"), "column_name", "rows", "missing", "distinct_values", "value_sum")


def load_exports(spark: SparkSession, files: dict[str, str], target: str) -> DataFrame:
    """Read each table's text files, store it as ``target``/<name>.parquet and
    profile what was stored."""
    profiles = []
    for name, path in files.items():
        table = f"{target}/{name}.parquet"
        loaded = read_export(spark, path, name)
        loaded.write.mode("errorifexists").parquet(table)
        profiles.append(column_profile(spark.read.schema(loaded.schema).parquet(table), name))
    return reduce(DataFrame.unionByName, profiles)
