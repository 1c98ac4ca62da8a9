"""Shared storage for intermediate tables of one session.

Several jobs start from the same products: the current daily counts, the
area crosswalk, the population tables and the panel.  A ``Workspace`` writes
each product once, as Parquet under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), and hands back a DataFrame that reads it.  That
cuts lineage (a lost executor re-reads the file instead of recomputing the
chain), lets later jobs reuse the work, and gives every table an exact size in
bytes, from which Spark chooses how to join it.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratarates.operators.joins import assert_unique
from stratarates.sources.tables import SCHEMAS, small_splits


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster names for checkpoints, from the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder that every executor can reach"
        )
    return folder.rstrip("/")


def _content_state(spark: SparkSession, source_dir: str) -> tuple:
    """Changes whenever a file of a source table is added, removed or rewritten."""
    tables = f"{source_dir.rstrip('/')}/{{{','.join(SCHEMAS)}}}.parquet"
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables)
    except AnalysisException:  # no such folder yet
        return ()
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum(state)).first())


class Workspace:
    """Materialised intermediate tables for one source folder and session.

    They belong to one state of the source: once its files change, the next
    job starts a new workspace and builds them afresh.
    """

    _open: dict[tuple, "Workspace"] = {}
    _lock = threading.Lock()

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.root = f"{shared_folder(spark)}/stratarates-{uuid.uuid4().hex}"
        self._tables: dict[str, DataFrame] = {}
        self._building = threading.RLock()

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str) -> "Workspace":
        key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), _content_state(spark, source_dir))
        with cls._lock:
            ws = cls._open.get(key)
            if ws is None:
                ws = cls(spark, source_dir)
                cls._open[key] = ws
            return ws

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: list[str] | None = None,
        key: list[str] | None = None,
    ) -> DataFrame:
        """Return product ``name``, writing ``build()`` on first use.  With
        ``key``, rows that share it are an error."""

        def make(path: str) -> DataFrame:
            df = build()
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
            rows = self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
            if key:
                assert_unique(rows, key)
            return rows

        return self.product(name, make)

    def product(self, name: str, make: Callable[[str], DataFrame]) -> DataFrame:
        """Return product ``name``; on first use ``make(path)`` writes it to
        a new folder and returns the DataFrame that reads it back.

        Each attempt gets a folder of its own under the product's folder, so
        when a write fails part-way (a stage that ran out of retries, a
        cancelled job) the next call writes afresh instead of colliding with
        the partial output, which is left untouched."""
        with self._building:
            if name not in self._tables:
                with small_splits(self.spark):
                    self._tables[name] = make(f"{self.path(name)}/{uuid.uuid4().hex[:12]}")
            return self._tables[name]
