"""Redistribution, rescaling, standardization, ranks and correlation on
small hand-built groups with worked answers."""

import pytest
from pyspark.sql import functions as F

from stratarates.operators.correlate import pearson
from stratarates.operators.ranking import average_rank, relative_to_max
from stratarates.operators.redistribute import share_unknown
from stratarates.operators.rescale import rescale_to_total, split_total_by_sex
from stratarates.operators.standardize import running_total, standardized, standardized_within


def _shared(spark, rows):
    df = spark.createDataFrame(rows, "g STRING, m STRING, value DOUBLE")
    return sorted((r.g, r.m, r.value) for r in share_unknown(df, ["g"], "m", "NC").collect())


def test_unknown_is_shared_in_proportion(spark):
    got = _shared(spark, [("a", "H", 30.0), ("a", "M", 10.0), ("a", "NC", 8.0)])
    assert got == [("a", "H", 36.0), ("a", "M", 12.0)]


def test_unknown_lost_when_known_sum_is_zero(spark):
    assert _shared(spark, [("a", "H", 0.0), ("a", "M", 0.0), ("a", "NC", 5.0)]) == [("a", "H", 0.0), ("a", "M", 0.0)]


def test_no_unknown_row_changes_nothing_and_null_poisons_group(spark):
    got = _shared(
        spark,
        [("a", "H", 3.0), ("a", "M", 1.0), ("b", "H", None), ("b", "M", 2.0), ("b", "NC", 1.0), ("c", "NC", 4.0)],
    )
    assert got == [("a", "H", 3.0), ("a", "M", 1.0), ("b", "H", None), ("b", "M", None)]


def test_rescale_parts_to_total(spark):
    df = spark.createDataFrame(
        [("g", False, 10.0), ("g", False, 30.0), ("g", True, 50.0), ("z", False, 0.0), ("z", False, 0.0), ("z", True, 4.0)],
        "g STRING, is_total BOOLEAN, deaths DOUBLE",
    )
    got = sorted((r.g, r.deaths) for r in rescale_to_total(df, ["g"]).collect())
    assert got == [("g", 12.5), ("g", 37.5), ("z", None), ("z", None)]


def test_split_total_by_sex(spark):
    df = spark.createDataFrame(
        [(0, "male", 6.0), (0, "female", 2.0), (0, "total", 12.0), (5, "male", 0.0), (5, "female", 0.0), (5, "total", 3.0)],
        "age INT, sex STRING, deaths DOUBLE",
    )
    got = sorted((r.age, r.sex, r.deaths) for r in split_total_by_sex(df, ["age"]).collect())
    assert got == [(0, "female", 3.0), (0, "male", 9.0), (0, "total", 12.0), (5, "female", 0.0), (5, "male", 0.0), (5, "total", 3.0)]


def test_standardization(spark):
    df = spark.createDataFrame(
        [("r", 0.01, 0.75, 0.3), ("r", 0.05, 0.25, 0.1)], "g STRING, rate DOUBLE, w_national DOUBLE, w_reference DOUBLE"
    )
    st = standardized(df, ["g"]).first()
    assert st.st_national == pytest.approx(0.02)
    within = standardized_within(df, ["g"]).first()
    assert within.st_reference == pytest.approx(0.02)


def test_running_total_skips_nulls(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, None), ("a", 3, 2.0)], "g STRING, t INT, x DOUBLE")
    got = [r.c for r in running_total(df, "x", ["g"], "t", "c").orderBy("t").collect()]
    assert got == [1.0, 1.0, 3.0]


def test_average_rank_and_relative(spark):
    df = spark.createDataFrame([("m", 10.0), ("m", 20.0), ("m", 20.0), ("m", 30.0), ("m", None)], "g STRING, v DOUBLE")
    got = df.select("v", average_rank("v", ["g"]).alias("r")).collect()
    assert sorted((r.v, r.r) for r in got if r.v is not None) == [(10.0, 1.0), (20.0, 2.5), (20.0, 2.5), (30.0, 4.0)]
    assert [r.r for r in got if r.v is None] == [None]
    neg = spark.createDataFrame([("m", -1.0), ("m", 2.0), ("m", 4.0)], "g STRING, v DOUBLE")
    clamped = sorted(r[0] for r in neg.select(relative_to_max("v", ["g"], 17.0, True)).collect())
    free = sorted(r[0] for r in neg.select(relative_to_max("v", ["g"], 17.0, False)).collect())
    assert clamped == [0.0, 8.5, 17.0]
    assert free == [-4.25, 8.5, 17.0]


def test_pearson_pairwise_strict_and_flat(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 1.0), ("a", 2.0, 3.0), ("a", 3.0, 2.0), ("a", 4.0, None), ("b", 1.0, 2.0), ("b", 1.0, 3.0)],
        "g STRING, x DOUBLE, y DOUBLE",
    )
    got = {r.g: (r.p, r.s) for r in df.groupBy("g").agg(pearson("x", "y").alias("p"), pearson("x", "y", True).alias("s")).collect()}
    assert got["a"][0] == pytest.approx(0.5)
    assert got["a"][1] is None
    assert got["b"] == (None, None)
