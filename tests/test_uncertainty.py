"""Chance ranks against the laws they keep, on made-up counts."""

import datetime as dt

import pytest

from stratarates.plans.uncertainty import uncertain_ranks

COLUMNS = "measure STRING, wave STRING, region_code STRING, week_start DATE, sex STRING, age INT, value DOUBLE, person_years DOUBLE, rate DOUBLE, w_national DOUBLE"


def _ranks(spark, values, seed=1):
    rows = [("cases", None, r, dt.date(2020, 1, 6), "male", 0, v, 10.0, v / 10, 0.5) for r, v in values.items()]
    return {r.region_code: r for r in uncertain_ranks(spark.createDataFrame(rows, COLUMNS), seed=seed).collect()}


def test_clear_and_unclear_ranks(spark):
    got = _ranks(spark, {"low": 10.0, "same": 1000.0, "alike": 1001.0, "high": 90000.0, "none": 0.0})
    assert [(got[r].rank, got[r].rank_low, got[r].rank_high) for r in ("none", "low", "high")] == [(1, 1, 1), (2, 2, 2), (5, 5, 5)]
    assert (got["same"].rank, got["same"].rank_low, got["same"].rank_high) == (3, 3, 4)
    assert got["same"].mean_rank == pytest.approx(3.5, abs=0.1) and got["low"].total == 0.5
    assert sum(r.mean_rank for r in got.values()) == pytest.approx(15)


def test_ties_share_their_mean_and_seeds_repeat(spark):
    got = _ranks(spark, {"a": 0.0, "b": 0.0, "c": 50.0})
    assert got["a"].rank == got["b"].mean_rank == got["a"].rank_high == 1.5
    close = {"a": 20.0, "b": 22.0, "c": 25.0}
    assert _ranks(spark, close) == _ranks(spark, close) != _ranks(spark, close, seed=2)
