"""The panel store: an exact round trip through a fresh folder, and reads
that prune by measure and year."""

import datetime as dt

from pyspark.sql import functions as F

from stratarates.sources.panel_store import PANEL_COLUMNS, PANEL_SCHEMA, read_panel, write_panel


def _rows():
    # Made-up panel rows: two measures, two ISO years, NULL rates and weights,
    # a region name with a trailing space and both age grids.
    return [
        (2020, 53, dt.date(2020, 12, 28), "AA", "male", 80, 3.0, 1000, "cases", 0.003, 0.1, None, "Alfa "),
        (2021, 1, dt.date(2021, 1, 4), "AA", "female", 0, None, 900, "cases", None, 0.2, 0.3, "Alfa "),
        (2021, 1, dt.date(2021, 1, 4), "BB", "male", 90, -2.5, 0, "excess", None, None, None, None),
    ]


def test_round_trip_is_exact(spark, tmp_path):
    df = spark.createDataFrame(_rows(), PANEL_SCHEMA)
    path = str(tmp_path / "panel")
    write_panel(df, path)
    back = read_panel(spark, path)
    assert back.columns == PANEL_COLUMNS
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_reads_prune_by_measure_and_year(spark, tmp_path):
    path = str(tmp_path / "panel")
    write_panel(spark.createDataFrame(_rows(), PANEL_SCHEMA), path)
    q = read_panel(spark, path).filter((F.col("measure") == "cases") & (F.col("iso_year") == 2021))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "measure" in plan and "iso_year" in plan
    assert [r.sex for r in q.collect()] == ["female"]
