"""Laws of the kernels, checked on generated groups."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from stratarates.operators.ranking import average_rank
from stratarates.operators.redistribute import share_unknown
from stratarates.operators.rescale import rescale_to_total

counts = st.lists(st.integers(min_value=0, max_value=1000), min_size=1, max_size=6)


@settings(max_examples=15, deadline=None)
@given(known=counts, unknown=st.integers(min_value=0, max_value=500))
def test_sharing_conserves_the_total(spark, known, unknown):
    rows = [("g", f"k{i}", float(v)) for i, v in enumerate(known)] + [("g", "NC", float(unknown))]
    df = spark.createDataFrame(rows, "g STRING, m STRING, value DOUBLE")
    out = sum(r.value for r in share_unknown(df, ["g"], "m", "NC").collect())
    expected = sum(known) + (unknown if sum(known) > 0 else 0)
    assert math.isclose(out, expected, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=15, deadline=None)
@given(parts=counts, total=st.integers(min_value=0, max_value=5000))
def test_rescaled_parts_sum_to_total(spark, parts, total):
    rows = [("g", False, float(v)) for v in parts] + [("g", True, float(total))]
    df = spark.createDataFrame(rows, "g STRING, is_total BOOLEAN, deaths DOUBLE")
    out = [r.deaths for r in rescale_to_total(df, ["g"]).collect()]
    if sum(parts) == 0:
        assert all(v is None for v in out)
    else:
        assert math.isclose(sum(out), total, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=15, deadline=None)
@given(values=st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=12))
def test_average_ranks_sum(spark, values):
    df = spark.createDataFrame([("m", float(v)) for v in values], "g STRING, v DOUBLE")
    ranks = [r[0] for r in df.select(average_rank("v", ["g"])).collect()]
    n = len(values)
    assert math.isclose(sum(ranks), n * (n + 1) / 2)


positive = st.lists(st.integers(min_value=1, max_value=10_000), min_size=1, max_size=8)


@settings(max_examples=10, deadline=None)
@given(pops=positive)
def test_standard_weights_sum_to_one(spark, pops):
    from stratarates.plans.population import standard_weights

    rows = [("R1", "male" if i % 2 else "female", grid, 10 * i, p) for grid in ("10y", "5y") for i, p in enumerate(pops)]
    df = spark.createDataFrame(rows, "region_code STRING, sex STRING, grid STRING, age_band INT, population BIGINT")
    sums = {r.grid: r.total for r in standard_weights(df).groupBy("grid").sum("weight").toDF("grid", "total").collect()}
    assert set(sums) == {"10y", "5y"}
    assert all(math.isclose(v, 1.0, rel_tol=1e-12) for v in sums.values())


@settings(max_examples=10, deadline=None)
@given(pops=positive, rate=st.floats(min_value=0.0, max_value=1.0, allow_nan=False))
def test_constant_rate_standardizes_to_itself(spark, pops, rate):
    from stratarates.operators.standardize import standardized

    total = float(sum(pops))
    rows = [("R1", rate, p / total, p / total) for p in pops]
    df = spark.createDataFrame(rows, "region_code STRING, rate DOUBLE, w_national DOUBLE, w_reference DOUBLE")
    out = standardized(df, ["region_code"]).collect()[0]
    assert math.isclose(out.st_national, rate, rel_tol=1e-9, abs_tol=1e-12)
    assert math.isclose(out.st_reference, rate, rel_tol=1e-9, abs_tol=1e-12)


versions = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=3),  # unit
        st.sampled_from(["AA", "NC"]),  # area
        st.integers(min_value=0, max_value=3),  # publication hour
        st.one_of(st.none(), st.integers(min_value=0, max_value=9)),  # cases
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=10, deadline=None)
@given(rows=versions, seed=st.integers(min_value=0, max_value=1000))
def test_version_selection_ignores_row_order_and_partitioning(spark, rows, seed):
    import datetime as dt
    import random

    from stratarates.operators.versions import current_rows

    day = dt.date(2020, 3, 2)
    full = [
        (unit, area, "H", "0-9", day, cases, 0, 0, 0, dt.datetime(2020, 3, 3, hour)) for unit, area, hour, cases in rows
    ]
    shuffled = full[:]
    random.Random(seed).shuffle(shuffled)
    schema = (
        "unit_id BIGINT, area STRING, sex STRING, age_group STRING, day DATE, num_cases BIGINT, "
        "num_hosp BIGINT, num_icu BIGINT, num_deaths BIGINT, published_at TIMESTAMP"
    )
    one = current_rows(spark.createDataFrame(full, schema).repartition(1)).collect()
    many = current_rows(spark.createDataFrame(shuffled, schema).repartition(5)).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
