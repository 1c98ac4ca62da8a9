"""Declared schemas of the raw source tables and a reader that applies them.

Reading with a declared schema (instead of inferring it) keeps codes such as
``NA`` as text and pins every column type, so a changed export fails loudly
rather than silently changing the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Part of a file that one task reads.  A daily row takes about 8 bytes in a file
# and 150 in the table in which a task combines rows before a shuffle: with Spark's
# 128 MB that table would not fit into memory and be spilled to disk.
SPLIT_SETTING, SPLIT_BYTES = "spark.sql.files.maxPartitionBytes", "16m"

SCHEMAS: dict[str, str] = {
    "regions": "region_code STRING, region_no INT, region_name STRING, nuts_code STRING",
    "code_pages": "page_id BIGINT, url STRING, fetched_at TIMESTAMP, html STRING",
    "daily_counts": (
        "area STRING, sex STRING, age_group STRING, day DATE, num_cases BIGINT, "
        "num_hosp BIGINT, num_icu BIGINT, num_deaths BIGINT, unit_id BIGINT, "
        "published_at TIMESTAMP"
    ),
    "daily_export": (
        "area STRING, sex STRING, age_group STRING, day DATE, num_cases BIGINT, "
        "num_hosp BIGINT, num_icu BIGINT, num_deaths BIGINT"
    ),
    "population_raw": (
        "age_label STRING, area_label STRING, sex_label STRING, period STRING, total STRING"
    ),
    "deaths_observed_raw": (
        "region_label STRING, sex_label STRING, age_label STRING, data_type STRING, "
        "period STRING, total STRING"
    ),
    "deaths_history": "geo STRING, sex STRING, age STRING, time STRING, deaths DOUBLE",
}


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(source_path(source_dir, name))


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Let jobs that run inside read files in small parts, unless the session
    has a size of its own."""
    if spark.conf.get(SPLIT_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SPLIT_SETTING, SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(SPLIT_SETTING)
