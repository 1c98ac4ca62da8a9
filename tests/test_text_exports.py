"""Round trips through the text layouts of the raw exports."""

import datetime as dt

from stratarates.plans.loading import load_exports
from stratarates.sources.tables import read_source
from stratarates.sources.text_exports import read_export, write_export


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_daily_counts_round_trip(spark, small_dir, tmp_path):
    daily = read_source(spark, small_dir, "daily_counts")
    write_export(daily, str(tmp_path / "daily"), "daily_counts", rows_per_file=5000)
    assert len(list((tmp_path / "daily").glob("*.csv"))) > 3
    back = read_export(spark, str(tmp_path / "daily"), "daily_counts")
    assert back.columns == daily.columns
    assert _rows(back) == _rows(daily)


def test_any_text_comes_back_unchanged(spark, tmp_path):
    # Made-up labels with everything that delimited files trip over.
    labels = ["NA", "", " a ", 'say "x"', '"', "a;b", "a,b", "line\nbreak", "cr\r\nlf", "lone\rcr", "\\", 'end\\"', "\ttab", "#x", "ñandú", "null", "''"]
    rows = [(x, x, x, x, total) for x, total in zip(labels, ["1.230", "..", "", "12", "0"] + ["7"] * 12)]
    df = spark.createDataFrame(rows, "age_label STRING, area_label STRING, sex_label STRING, period STRING, total STRING")
    write_export(df, str(tmp_path / "p"), "population_raw")
    assert _rows(read_export(spark, str(tmp_path / "p"), "population_raw", grouped=[])) == _rows(df)
    profile = {r.column_name: tuple(r)[2:] for r in load_exports(spark, {"population_raw": str(tmp_path / "p")}, str(tmp_path / "t")).collect()}
    assert profile["age_label"] == (17, 0, 17, None) and profile["total"] == (17, 2, 4, 1230 + 12 + 7 * 12)


def test_dates_and_missing_counts(spark, tmp_path):
    day = dt.date(2020, 2, 29)
    df = spark.createDataFrame(
        [("NA", "H", "0-9", day, 1, None, 0, 2)],
        "area STRING, sex STRING, age_group STRING, day DATE, num_cases BIGINT, num_hosp BIGINT, num_icu BIGINT, num_deaths BIGINT",
    )
    write_export(df, str(tmp_path / "d"), "daily_export")
    assert _rows(read_export(spark, str(tmp_path / "d"), "daily_export")) == _rows(df)
