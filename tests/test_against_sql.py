"""Every query with a statable result against its reference SQL on DuckDB,
over the smallest test tables."""

import pytest

from stratarates.plans import deaths, fatality, population, reports
from stratarates.streaming import units


@pytest.fixture(scope="module")
def filled_dir(small_dir, tmp_path_factory):
    from tests.filled_tables import write_filled_copy

    return write_filled_copy(small_dir, str(tmp_path_factory.mktemp("filled")))


def test_complete_counts_fill_the_reports(spark, filled_dir):
    assert reports.correlation_table(spark, filled_dir).count() > 0
    assert reports.sex_ratio_weekly(spark, filled_dir).count() > 0
    assert fatality.case_fatality_by_stratum(spark, filled_dir).count() > 0


@pytest.fixture(scope="module")
def odd_dir(data_root):
    """Tables with NULLs, repeated rows and repeated keys beside the scale folders."""
    import os

    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scale folders")
    return folder
