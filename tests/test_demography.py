"""Exposures, harmonized bands, life tables, waves and lead times on rows
worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stratarates.operators.interpolate import interpolated
from stratarates.operators.life_table import life_table
from stratarates.plans.editions import lead_times, period_table, waves_of
from stratarates.plans.exposures import exposures
from stratarates.plans.harmonized import deaths_compared, decomposed, merged_bands
from stratarates.plans.longevity import lost_years
from stratarates.plans.nowcast import nowcast

MONDAY = dt.date(2020, 1, 6)


def week(n):
    return MONDAY + dt.timedelta(7 * n)


def test_interpolation_bridges_unknown_dates(spark):
    day = lambda d: dt.date(2020, 1, d)
    points = [(day(1), 10), (day(11), None), (day(21), 30)]
    df = spark.createDataFrame(
        [(points, day(1)), (points, day(11)), (points, day(31)), ([(day(5), 7)], day(1)), ([(day(5), None)], day(5)), ([], day(5))],
        "p ARRAY<STRUCT<date: DATE, value: BIGINT>>, d DATE",
    )
    assert [r[0] for r in df.select(interpolated(F.col("p"), F.col("d"))).collect()] == [10, 20, 30, 7, None, None]


def test_exposures_add_up_series_with_different_known_dates(spark):
    dates = {"p0": dt.date(2020, 1, 2), "p1": dt.date(2020, 1, 16), "p2": dt.date(2020, 1, 30)}
    raw = [("81 años", "01 A", "Hombres", p, t) for p, t in [("p0", "1.000"), ("p1", "2.000"), ("p2", "3.000")]]
    raw += [("95 años", "02 B", "Hombres", p, t) for p, t in [("p0", "100"), ("p1", ".."), ("p2", "300")]]
    raw += [("5 años", "01 A", "Mujeres", p, "..") for p in dates]
    raw += [("Total", "01 A", "Hombres", "p0", "9"), ("5 años", "03 C", "Hombres", "p0", "9"), ("5 años", "01 A", "Ambos sexos", "p0", "9")]
    df = spark.createDataFrame(raw, "age_label STRING, area_label STRING, sex_label STRING, period STRING, total STRING")
    areas = spark.createDataFrame([(1, "AA"), (2, "AA"), (3, "XC")], "area_no INT, region_code STRING")
    got = {
        (r.week_start, r.sex, r.grid, r.age_band): r
        for r in exposures(df, areas, dt.date(2019, 12, 30), dt.date(2020, 2, 3), dates).collect()
    }
    assert len(got) == 6 * (1 + 2 + 2)  # weeks by the bands of each grid and sex
    populations = [got[dt.date(2019, 12, 30) + dt.timedelta(7 * n), "male", "10y", 80].population for n in range(6)]
    assert populations == [1100, 1650, 2200, 2750, 3300, 3300]
    first = got[dt.date(2019, 12, 30), "male", "5y", 90]
    assert first.population == 100 and math.isclose(first.person_years, 100 * 7 / 365.25)
    assert got[dt.date(2019, 12, 30), "female", "10y", 0].population is None


def test_a_missing_part_makes_the_whole_band_unknown(spark):
    rows = [("a", 0, 1.0), ("a", 5, 2.0), ("a", 10, 1.0), ("a", 20, 1.0), ("a", 25, None)]
    rows += [("a", 80, -1.0), ("a", 85, 2.0), ("a", 90, 3.0), ("b", 80, 1.0), ("b", 85, 1.0)]
    df = spark.createDataFrame(rows, "r STRING, age INT, value DOUBLE")
    got = {(r.r, r.age): r.value for r in merged_bands(df, ["r"]).collect()}
    assert got == {("a", 0): 3.0, ("a", 10): None, ("a", 20): None, ("a", 80): 4.0, ("b", 80): None}


def test_life_table(spark):
    # Nobody dies before 5; a tenth a year does from 5 to 10 and a fifth from 10 on.
    rates = [("x", 0, 0.0), ("x", 5, 0.1), ("x", 10, 0.2), ("gap", 0, 0.1), ("gap", 10, 0.1)]
    rates += [("immortal", 0, 0.1), ("immortal", 5, 0.1), ("immortal", 10, 0.0), ("odd", 0, None), ("odd", 5, 0.1), ("odd", 10, 0.1)]
    df = spark.createDataFrame(rates, "g STRING, age INT, m DOUBLE")
    got = {(r.g, r.age): r for r in life_table(df, ["g"], "m", 5, 10).collect()}
    alive = math.exp(-0.5)
    assert math.isclose(got["x", 10].survivors, alive)
    assert math.isclose(got["x", 10].expectancy, 5.0)
    assert math.isclose(got["x", 5].expectancy, (1 - alive) / 0.1 + alive * 5)
    assert math.isclose(got["x", 0].expectancy, 5 + (1 - alive) / 0.1 + alive * 5)
    assert all(got[g, 0].expectancy is None for g in ("gap", "immortal", "odd"))


def test_years_lost_need_a_whole_life_table(spark):
    rated = [("r", "deaths", "male", 0, 2.0, 100.0), ("r", "deaths", "male", 80, 1.0, 100.0), ("r", "deaths", "female", 0, 1.0, 100.0)]
    df = spark.createDataFrame(rated, "region_code STRING, measure STRING, sex STRING, age INT, value DOUBLE, person_years DOUBLE")
    left = [("male", 5, 70.0), ("male", 85, 6.0), ("female", 5, None)]
    got = {r.sex: r for r in lost_years(df, spark.createDataFrame(left, "sex STRING, age INT, expectancy DOUBLE")).collect()}
    assert (got["male"].deaths, got["male"].years_lost, got["male"].per_100k) == (3.0, 146.0, 73000.0)
    assert got["female"].deaths == 1.0 and got["female"].years_lost is None and got["female"].per_100k is None


def test_decomposition_covers_strata_a_region_lacks(spark):
    rows = [("a", "m", "male", 0, 2.0, 10.0), ("a", "m", "male", 10, 6.0, 10.0), ("b", "m", "male", 0, 2.0, 20.0)]
    df = spark.createDataFrame(rows, "region_code STRING, measure STRING, sex STRING, age INT, value DOUBLE, person_years DOUBLE")
    got = {r.region_code: r for r in decomposed(df).collect()}
    # National: rates 4/30 and 6/10, shares 3/4 and 1/4, crude 10/40.
    b = got["b"]
    assert math.isclose(b.national, 0.25) and math.isclose(b.crude, 0.1)
    structure = (1 - 0.75) * (0.1 + 4 / 30) / 2 + (0 - 0.25) * 0.6
    assert math.isclose(b.structure_effect, structure) and math.isclose(b.rate_effect, (0.1 - 4 / 30) * 1.75 / 2)
    for r in got.values():
        assert math.isclose(r.structure_effect + r.rate_effect, r.difference, abs_tol=1e-15)


def test_deaths_compare_only_weeks_known_on_both_sides(spark):
    rows = [("deaths", week(0), 4.0), ("excess", week(0), 10.0), ("deaths", week(1), 4.0), ("excess", week(1), None)]
    rows += [("deaths", week(2), 1.0), ("deaths", week(9), 3.0), ("excess", week(9), -1.0), ("cases", week(9), 9.0)]
    df = spark.createDataFrame([("r", "male", 0, *r) for r in rows], "region_code STRING, sex STRING, age INT, measure STRING, week_start DATE, value DOUBLE")
    got = {r.wave: tuple(r)[4:] for r in deaths_compared(df, [week(0), week(5)]).collect()}
    assert got == {"W1": (1, 4.0, 10.0, 6.0, 0.4), None: (1, 3.0, -1.0, -4.0, None)}


def _series(spark, rows):
    return spark.createDataFrame(rows, "region_code STRING, measure STRING, week_start DATE, st_national DOUBLE")


def test_periods_and_rank_changes(spark):
    rows = [("a", "m", week(n), v) for n, v in enumerate([1.0, 2.0, 3.0, 4.0])] + [("b", "m", week(0), 1.0), ("b", "m", week(3), 1.0)]
    rows += [("c", "m", week(1), 2.0), ("c", "m", week(2), 1.0), ("c", "m", week(3), 9.0)]
    got = {(r.region_code, r.period): r for r in period_table(_series(spark, rows), [week(1), week(2), week(3)]).collect()}
    assert {k for k in got if k[0] == "b"} == {("b", "before"), ("b", "W3"), ("b", "all")}
    assert got["a", "W1"].rank == got["c", "W1"].rank == 1.5 and got["a", "W1"].rank_change is None
    assert (got["a", "W2"].rank, got["a", "W2"].rank_change) == (2.0, 0.5)
    assert got["b", "W3"].rank_change is None  # no row in the wave before
    assert got["a", "all"].weeks == 4 and math.isclose(got["a", "all"].annual, 10 * 1000 * 365.25 / 28)
    assert got["a", "all"].rank_change is None
    for wrong in ([], [week(1), week(1)], [week(2), week(1)]):
        with pytest.raises(ValueError):
            period_table(_series(spark, rows), wrong)


def test_waves_end_at_missing_weeks(spark):
    rows = [("a", "cases", week(n), v) for n, v in [(0, 9.0), (1, 9.0), (3, 8.0), (4, 1.0), (5, 0.0), (6, 0.0), (7, 7.0)]]
    rows += [("flat", "cases", week(n), 0.1) for n in range(10)]
    got = sorted(waves_of(_series(spark, rows)).collect(), key=lambda r: r.wave)
    assert [(r.start_week, r.end_week, r.weeks, r.ongoing) for r in got] == [
        (week(0), week(1), 2, False), (week(3), week(3), 1, False), (week(7), week(7), 1, True)
    ]
    assert got[0].peak_week == week(0) and got[0].total == 18.0 and math.isclose(got[0].share, 18 / 34)


def test_lead_time_is_the_smallest_best_lag(spark):
    cases = [1.0, 5.0, 2.0, 8.0, 3.0, 9.0, 4.0, 7.0]
    rows = [("a", "cases", week(n), v) for n, v in enumerate(cases)]
    rows += [("a", "hosp", week(n + 2), 3 * v) for n, v in enumerate(cases)] + [("a", "icu", week(n), 1.0) for n in range(8)]
    got = {(r.measure, r.lag): r for r in lead_times(_series(spark, rows), ["hosp", "icu", "deaths"]).collect()}
    assert len(got) == 27
    assert math.isclose(got["hosp", 2].r, 1.0) and [k for k, r in got.items() if r.best] == [("hosp", 2)]
    assert got["icu", 0].weeks == 8 and got["icu", 0].r is None
    assert got["deaths", 0].weeks == 0 and got["hosp", 0].weeks == 6


def test_nowcast_divides_by_past_completeness(spark):
    as_of = dt.date(2020, 6, 1)

    def key(ago, delay, cases):
        day = as_of - dt.timedelta(ago)
        return ("A", day, dt.datetime.combine(day + dt.timedelta(delay), dt.time(9)), cases, None, 0, 1)

    rows = [key(70, 1, 3), key(70, 5, 1), key(80, 90, 4), key(3, 1, 6), key(59, 2, 4), key(2, 1, None)]
    df = spark.createDataFrame(
        rows, "area STRING, day DATE, first_published TIMESTAMP, num_cases BIGINT, num_hosp BIGINT, num_icu BIGINT, num_deaths BIGINT"
    )
    areas = spark.createDataFrame([("B", "RR")], "area_code STRING, region_code STRING")
    got = {(r.days_ago, r.measure): r for r in nowcast(df, areas, as_of).collect()}
    assert len(got) == 12 and all(r.region_code is None for r in got.values())
    assert (got[3, "cases"].completeness, got[3, "cases"].expected) == (3 / 8, 16.0)
    assert got[59, "cases"].completeness == 0.5
    assert got[2, "cases"].reported is None and got[3, "hosp"].completeness is None and got[3, "icu"].expected is None
