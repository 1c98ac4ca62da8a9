"""Validity rules, latest-version selection and incremental merging of
daily counts, on made-up rows with copies, ties, revisions and bad codes."""

import datetime as dt

from pyspark.sql import functions as F

from stratarates.operators import versions
from stratarates.operators.versions import collapse_strata, current_rows, dealt_by_week, split_valid, with_stratum
from stratarates.plans import surveillance
from stratarates.plans.surveillance import (
    flooded_groups,
    latest_weekly_counts,
    published_weekly_counts,
    redistribution_cascade,
    weekly_counts,
)
from stratarates.sources.tables import SCHEMAS

D = dt.date(2020, 3, 2)


def ts(day, hour=8):
    return dt.datetime(2020, 3, day, hour)


ROWS = [
    # unit, area, sex, age, day, cases, hosp, icu, deaths, published
    (1, "AA", "H", "0-9", D, 1, 0, 0, 0, ts(3)),
    (1, "AA", "H", "0-9", D, 1, 0, 0, 0, ts(3)),  # exact copy
    (1, "AA", "H", "0-9", D, 4, None, 1, 0, ts(9)),  # revision, tie on time below
    (1, "AA", "H", "0-9", D, 2, 5, None, None, ts(9)),
    (2, "NA", "M", "80+", D, 3, 0, 0, 0, ts(3)),  # NA is a real area code
    (2, None, "M", "80+", D, 3, 0, 0, 0, ts(3)),
    (2, "AA", "X", "80+", D, 3, 0, 0, 0, ts(4)),
    (2, "AA", "M", "80-89", D, 3, 0, 0, 0, ts(4)),
    (2, "AA", "M", "80+", D, -1, 0, 0, 0, ts(4)),
    (2, "AA", "m", "80+", D, 3, 0, 0, 0, ts(4)),
    (3, "AA", "NC", "NC", D, None, None, None, None, ts(5)),
]


def _daily(spark, rows=ROWS):
    cols = ["unit_id", "area", "sex", "age_group", "day", "num_cases", "num_hosp", "num_icu", "num_deaths", "published_at"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(cols, [
        "BIGINT", "STRING", "STRING", "STRING", "DATE", "BIGINT", "BIGINT", "BIGINT", "BIGINT", "TIMESTAMP"])))


def test_reasons_in_order(spark):
    _, rejected = split_valid(_daily(spark))
    assert sorted(r.reason for r in rejected.collect()) == ["bad_age", "bad_sex", "bad_sex", "negative_count", "null_area"]


def test_latest_version_with_ties(spark):
    valid, _ = split_valid(_daily(spark))
    cur = {(r.unit_id, r.area): r for r in current_rows(valid).collect()}
    r = cur[(1, "AA")]
    assert (r.num_cases, r.num_hosp, r.num_icu, r.num_deaths) == (4, 5, 1, 0)
    assert r.versions == 2 and r.published_at == ts(9)
    assert cur[(2, "NA")].versions == 1
    assert cur[(3, "AA")].num_cases is None


def test_weekly_counts_straight_from_versions(spark):
    valid, _ = split_valid(_daily(spark))
    sums = {tuple(r) for r in weekly_counts(current_rows(valid)).collect()}
    dealt = latest_weekly_counts(collapse_strata(dealt_by_week(with_stratum(valid)), "week_start"))
    for weekly in (published_weekly_counts(valid), dealt):
        assert {tuple(r) for r in weekly.collect()} == sums


def test_weekly_counts_are_the_same_beside_floods(spark):
    # Made-up rows for the test: one key sent again and again, then revised.
    flood = [(7, "HQ", "M", "30-39", D, 2, 1, 0, 0, ts(3))] * 40 + [(7, "HQ", "M", "30-39", D, 5, None, 0, 0, ts(8))] * 20
    valid, _ = split_valid(_daily(spark, ROWS + flood + [(8, "HQ", "M", "30-39", D, 1, 1, 1, 1, ts(4))]).repartition(4))
    sums = sorted(map(tuple, weekly_counts(current_rows(valid)).collect()), key=str)
    for most, groups in ((50, 1), (0, 4), (1000, 0)):
        flooded = flooded_groups(valid, most)
        assert flooded.count() == groups
        assert sorted(map(tuple, published_weekly_counts(valid, flooded).collect()), key=str) == sums


def test_more_rows_are_dealt_to_more_tasks(spark, monkeypatch):
    """A task's memory doesn't grow with the table, whatever the session's number of partitions."""
    rows = [(1, f"A{i}", "M", "30-39", D, i, 1, 0, 0, ts(3)) for i in range(30)]
    valid, _ = split_valid(_daily(spark, rows))
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(surveillance, "WEEKLY_ROWS_PER_TASK", 1)
    weekly = published_weekly_counts(valid, flooded_groups(valid), len(rows))
    assert weekly.rdd.getNumPartitions() == 15
    assert sorted(map(tuple, weekly.collect())) == sorted(map(tuple, weekly_counts(current_rows(valid)).collect()))
    assert redistribution_cascade(weekly, steps=2).rdd.getNumPartitions() == 30


def test_declared_schema_matches_rows():
    assert SCHEMAS["daily_counts"].count(",") == 9


def _brute_force_current(rows):
    """Latest version per key, ties merged count by count, in plain Python."""
    by_key = {}
    for r in rows:
        by_key.setdefault(tuple(r[:5]), []).append(r)
    out = {}
    for key, rs in by_key.items():
        latest = max(r[9] for r in rs)
        tied = [r for r in rs if r[9] == latest]
        counts = []
        for i in range(5, 9):
            known = [r[i] for r in tied if r[i] is not None]
            counts.append(max(known) if known else None)
        out[key] = (*counts, latest, len({r[9] for r in rs}))
    return out


def test_hot_group_of_copies_spread_over_partitions(spark):
    # Made-up rows for the test: one key re-sent thousands of times beside
    # ordinary keys; the copies sit in every input partition, as they would
    # when a source floods a feed.
    hot = [(7, "HQ", "M", "30-39", D, 2, 1, 0, 0, ts(3))] * 3000
    hot += [(7, "HQ", "M", "30-39", D, 5, None, 0, 0, ts(8))] * 1500
    hot += [(7, "HQ", "M", "30-39", D, 3, 2, None, 0, ts(8))] * 1500
    valid_rows = [
        r for r in ROWS
        if r[1] is not None and r[2] in ("H", "M", "NC") and r[3] in ("0-9", "80+", "NC") and (r[5] is None or r[5] >= 0)
    ]
    rows = hot + valid_rows
    df = _daily(spark, rows).repartition(8)
    valid, _ = split_valid(df)
    got = {tuple(r[:5]): tuple(r[5:]) for r in current_rows(valid).collect()}
    assert got == _brute_force_current(rows)
    assert got[(7, "HQ", "M", "30-39", D)] == (5, 2, 0, 0, ts(8), 2)
