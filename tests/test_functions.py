"""Column expressions on small hand-built rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from stratarates.functions.numeric import age_band, ratio, strict_sum
from stratarates.functions.periods import assign_period, iso_week, iso_year, monday_of_iso_week, week_monday
from stratarates.functions.text import clean_code, leading_int, parse_grouped_number, rtrim_space, trim_space
from stratarates.plans.reports import WAVE_BREAKS


def test_grouped_numbers(spark):
    df = spark.createDataFrame([("1.234.560",), ("1.230",), ("",), ("..",), (None,), ("12a",)], "t STRING")
    got = [r[0] for r in df.select(parse_grouped_number("t")).collect()]
    assert got == [1234560, 1230, None, None, None, None]


def test_iso_calendar(spark):
    df = spark.createDataFrame(
        [(dt.date(2021, 1, 3),), (dt.date(2020, 1, 1),), (dt.date(2020, 12, 31),), (dt.date(2019, 12, 30),)], "d DATE"
    )
    got = df.select(iso_year("d"), iso_week("d"), week_monday("d")).collect()
    assert [tuple(r) for r in got] == [
        (2020, 53, dt.date(2020, 12, 28)),
        (2020, 1, dt.date(2019, 12, 30)),
        (2020, 53, dt.date(2020, 12, 28)),
        (2020, 1, dt.date(2019, 12, 30)),
    ]


def test_monday_of_iso_week_round_trip(spark):
    days = spark.range(0, 800).select(F.date_add(F.lit(dt.date(2015, 6, 1)), F.col("id").cast("int")).alias("d"))
    bad = days.filter(monday_of_iso_week(iso_year("d"), iso_week("d")) != week_monday("d")).count()
    assert bad == 0


def test_age_bands(spark):
    df = spark.createDataFrame([(9,), (10,), (87,), (100,), (None,)], "a INT")
    got = df.select(age_band("a", 10, 80), age_band("a", 5, 90)).collect()
    assert [tuple(r) for r in got] == [(0, 5), (10, 10), (80, 85), (80, 90), (None, None)]


def test_waves_are_left_closed(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 11, 29),), (dt.date(2020, 11, 30),), (dt.date(2021, 3, 1),), (dt.date(2021, 6, 14),)], "d DATE"
    )
    got = [r[0] for r in df.select(assign_period("d", WAVE_BREAKS, ["W1", "W2", "W3", "W4"])).collect()]
    assert got == ["W2", "W3", "W4", None]


def test_strict_and_skipping_sums(spark):
    df = spark.createDataFrame([(1,), (None,), (2,)], "x INT")
    strict, skipping = df.select(strict_sum("x"), F.sum("x")).first()
    assert strict is None and skipping == 3


def test_ratio_never_infinite(spark):
    df = spark.createDataFrame([(2.0, 1.0), (1.0, 0.0), (0.0, 0.0), (None, 1.0)], "a DOUBLE, b DOUBLE")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [2.0, None, None, None]


def test_code_cleaning(spark):
    # Made-up code cells with a footnote, a zero-width space and a mark.
    df = spark.createDataFrame([("XR-HQ​",), ("XR-BAF[nota 3]",), ("HL*",), ("NA",), (" XR-AB ",)], "c STRING")
    assert [r[0] for r in df.select(clean_code("c")).collect()] == ["HQ", "BAF", "HL", "NA", "XRAB"]


def test_labels(spark):
    df = spark.createDataFrame([("De 0 a 4 años \t",), ("0231 Name",), (" x ",)], "s STRING")
    got = df.select(rtrim_space("s"), leading_int("s"), trim_space("s")).collect()
    assert got[0][0] == "De 0 a 4 años"
    assert got[1][1] == 231
    assert got[2][2] == "x"
