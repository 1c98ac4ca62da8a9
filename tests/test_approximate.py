"""Approximate distinct units against the exact count of the same rows."""

from pyspark.sql import functions as F

from stratarates.functions.periods import iso_week, iso_year
from stratarates.operators.versions import split_valid
from stratarates.plans import codes, ingest
from stratarates.sources.tables import read_source

KEY = ["region_code", "iso_year", "iso_week"]


def test_units_approx_within_its_error_bound(spark, data_root):
    source = f"{data_root}/sf0.01"
    valid, _ = split_valid(read_source(spark, source, "daily_counts"))
    xw = codes.build_crosswalk(spark, source).select(F.col("area_code").alias("area"), "region_code")
    exact = (
        valid.join(xw, "area", "left")
        .groupBy("region_code", iso_year("day").alias("iso_year"), iso_week("day").alias("iso_week"))
        .agg(F.count_distinct("unit_id").alias("units"), F.count(F.lit(1)).alias("rows_exact"))
    )
    got = ingest.active_units_approx(spark, source)
    both = _join_null_safe(exact, got).collect()
    assert both
    assert all(r.units is not None and r.units_approx is not None for r in both)
    assert all(r.rows == r.rows_exact for r in both)
    assert all(r.units_approx == r.units for r in both if r.units < 20)
    close = [abs(r.units_approx - r.units) <= 0.05 * r.units for r in both]
    assert sum(close) >= 0.95 * len(close)


def _join_null_safe(left, right):
    """Full join on the key, with a NULL region (unknown or unmatched area)
    matching itself."""
    r = right.select(*[F.col(k).alias(f"_{k}") for k in KEY], "units_approx", "rows")
    cond = [left[k].eqNullSafe(r[f"_{k}"]) for k in KEY]
    return left.join(r, cond, "full")
