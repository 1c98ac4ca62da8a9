"""Reading source tables and keeping intermediate ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stratarates.plans.workspace import shared_folder


def source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of the source folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The same rows, read from Parquet files in the cluster's checkpoint folder.

    Steps that several later jobs read are written once.  A lost executor then
    costs a file read instead of the whole chain, and results that depend on
    row order or on range bounds are fixed for every later reader.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
