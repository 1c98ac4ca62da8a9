"""Physical plan shape: shuffles, pruning and no Python evaluation."""

from pyspark.sql import functions as F

from stratarates.operators.versions import key_versions, split_valid
from stratarates.plans import surveillance
from stratarates.plans.deaths import excess_p_scores
from stratarates.plans.ingest import current_table, daily_counts_as_of, data_freshness
from stratarates.plans.panel import panel_table
from stratarates.plans.reports import standardized_rate
from stratarates.plans.surveillance import published_weekly_counts, redistribution_cascade, weekly_counts, weekly_table
from stratarates.plans.workspace import Workspace
from stratarates.sources.tables import read_source


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cascade_never_gathers_a_week(spark, small_dir):
    """Rows are dealt by area as well; totals over all areas are summed first."""
    weekly = weekly_table(Workspace.of(spark, small_dir))
    lines = _plan(redistribution_cascade(weekly)).splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert exchanges
    for i in exchanges:
        assert "hashpartitioning(area" in lines[i] or "partial_sum" in lines[i + 1], lines[i]


def test_version_selection_combines_before_every_shuffle(spark, small_dir):
    """Copies and versions of a key are combined map-side, so a hot group of
    re-sends never reaches one reduce task whole."""
    valid, _ = split_valid(read_source(spark, small_dir, "daily_counts"))
    lines = _plan(key_versions(valid)).splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange " in line]
    assert len(exchanges) == 2, lines
    for i in exchanges:
        below = lines[i + 1]
        assert "HashAggregate" in below and "partial_" in below, lines


def test_panel_reads_prune_partitions_and_columns(spark, small_dir):
    panel = panel_table(Workspace.of(spark, small_dir))
    q = panel.filter((F.col("measure") == "cases") & (F.col("iso_year") == 2020)).select("rate")
    plan = _plan(q)
    assert "PartitionFilters" in plan and "measure" in plan
    assert "ReadSchema: struct<rate:double>" in plan, plan


def test_reports_run_without_python(spark, small_dir):
    plan = _plan(standardized_rate(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_weekly_rollup_combines_before_its_shuffle(spark, small_dir):
    """The area holding a large share of the rows is summed map-side first."""
    lines = _plan(weekly_counts(current_table(Workspace.of(spark, small_dir)))).splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange " in line]
    assert len(exchanges) == 1, lines
    assert "partial_sum" in lines[exchanges[0] + 1], lines


def test_weekly_counts_of_published_rows_shuffle_them_twice(spark, small_dir):
    """Once to combine copies, once to choose the latest version and add up."""
    valid, _ = split_valid(read_source(spark, small_dir, "daily_counts"))
    plan = _plan(published_weekly_counts(valid))
    assert plan.count("Exchange ") == 2, plan


def test_weekly_counts_combine_copies_first_only_in_floods(spark, small_dir, monkeypatch):
    """All other rows are shuffled once, straight to the task that adds up their week."""
    combined, collapse = [], surveillance.collapse_strata
    monkeypatch.setattr(surveillance, "collapse_strata", lambda rows, *also: combined.append(rows) or collapse(rows, *also))
    weekly_table(Workspace(spark, small_dir))
    assert combined[0].isEmpty() and not combined[-1].isEmpty()


def test_cascade_shuffles_all_measures_of_a_row_together(spark, small_dir):
    lines = _plan(redistribution_cascade(weekly_table(Workspace.of(spark, small_dir)), steps=2)).splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange " in line]
    assert len(exchanges) == 1, lines
    assert any("Generate inline" in line for line in lines[: exchanges[0]]), lines


def test_freshness_does_not_store_the_current_rows(spark, small_dir, monkeypatch):
    ws = Workspace(spark, small_dir)
    monkeypatch.setattr(Workspace, "of", lambda *_: ws)
    data_freshness(spark, small_dir)
    assert list(ws._tables) == ["area_freshness"]


def test_freshness_shuffles_a_units_day_as_one_row(spark, small_dir, monkeypatch):
    built = {}
    ws = Workspace(spark, small_dir)
    monkeypatch.setattr(Workspace, "of", lambda *_: ws)
    monkeypatch.setattr(ws, "table", lambda name, build: built.setdefault(name, build()))
    data_freshness(spark, small_dir)
    exchanges = [line for line in _plan(built["area_freshness"]).splitlines() if "Exchange " in line]
    assert exchanges and not any("stratum" in line for line in exchanges), exchanges


def test_panel_does_not_store_the_current_rows(spark, small_dir):
    ws = Workspace(spark, small_dir)
    panel_table(ws)
    assert "key_versions" not in ws._tables


def test_as_of_cutoff_reaches_the_scan(spark, small_dir):
    plan = _plan(daily_counts_as_of(spark, small_dir))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "LessThanOrEqual(published_at" in scan, scan


def test_p_scores_shuffle_once(spark, small_dir):
    plan = _plan(excess_p_scores(spark, small_dir))
    assert plan.count("Exchange") == 1, plan


# Jobs that order regions with a window over their one-row-per-region table.
PER_REGION_ORDERING = {"cumulative_scorecard", "regional_series"}
