"""Queries without reference SQL, checked against brute force and laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratarates.plans import fatality, reports


@pytest.fixture(scope="module")
def filled_dir(small_dir, tmp_path_factory):
    from tests.filled_tables import write_filled_copy

    return write_filled_copy(small_dir, str(tmp_path_factory.mktemp("filled-added")))


def test_scenario_ratios_equal_the_factor(spark, filled_dir):
    rows = fatality.case_fatality_scenario(spark, filled_dir, factor=2.0).filter(F.col("sex") == "ratio").collect()
    assert rows
    for r in rows:
        for name in ("scfr", "scfr_open", "std_cfr", "crude"):
            v = getattr(r, name)
            assert v is None or math.isclose(v, 2.0, rel_tol=1e-9), (r, name)


def test_pair_profile_matches_brute_force(spark, filled_dir):
    mx = reports.measure_matrix(spark, filled_dir).toPandas()
    prof = reports.measure_pair_profile(spark, filled_dir).toPandas()
    waves = {(r.region_code, r.measure, r.wave): r.weeks for r in reports.period_totals(spark, filled_dir).collect()}
    pairs = prof[prof.kind == "categories"]
    found = zip(pairs.region_code, pairs.measure_1, pairs.measure_2, pairs.value)
    assert {(region, measure, wave if isinstance(wave, str) else None): n for region, measure, wave, n in found} == waves
    prof = prof[prof.kind != "categories"]
    for region, grp in mx.groupby("region_code"):
        both = grp[["cases", "deaths"]].dropna()
        got = prof[(prof.region_code == region) & (prof.measure_1 == "cases") & (prof.measure_2 == "deaths")]
        weeks = float(got[got.stat == "weeks"].value.iloc[0])
        assert weeks == len(both)
        r = got[got.stat == "r"].value.iloc[0]
        if len(both) >= 2 and both.cases.std() > 0 and both.deaths.std() > 0:
            assert math.isclose(r, np.corrcoef(both.cases, both.deaths)[0, 1], rel_tol=1e-9)
        med = prof[(prof.region_code == region) & (prof.measure_1 == "cases") & (prof.stat == "median")].value.iloc[0]
        vals = grp.cases.dropna()
        if len(vals):
            assert math.isclose(med, float(np.median(vals)), rel_tol=1e-12)
