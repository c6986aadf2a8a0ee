"""Physical plans: no Python evaluation, no Cartesian products, week filters at the scan."""

import os

import pytest

from unitledger import jobs

PLANNED = ["weekly_summary", "stock_summary", "stock_summary_history", "closing_overview", "family_siblings",
           "family_members", "combo_match", "coverage_gaps", "classify_promo_rows", "po_traceability", "serial_trace"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_cartesian(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert bad not in plan, bad


def test_week_filters_reach_the_scan(spark, data_root):
    plan = plan_of(jobs.stock_summary(spark, os.path.join(data_root, "sf0.01"), "Y2026W24"))
    assert "PushedFilters: [IsNotNull(week_no), EqualTo(week_no,Y2026W24)]" in plan or "EqualTo(week_no,Y2026W24)" in plan
    assert "In(week_no, [Y2026W21,Y2026W22,Y2026W23,Y2026W24]" in plan


@pytest.mark.parametrize("job", [jobs.stock_rollforward, jobs.sales_velocity])
def test_stock_reads_only_the_weeks_it_needs(spark, data_root, job):
    """Every scan of sales and receipts names its weeks, so that partitions of other weeks are left out."""
    plan = job(spark, os.path.join(data_root, "sf0.01"), "Y2026W24")._jdf.queryExecution().executedPlan().toString()
    facts = [line for line in plan.splitlines() if "FileScan" in line and ("unit_sales.parquet" in line or "receipts.parquet" in line)]
    assert facts and all("week_no" in line.partition("PushedFilters:")[2].partition("ReadSchema")[0] for line in facts)


@pytest.mark.parametrize("job", [jobs.search_coverage, jobs.missing_serials])
def test_searches_leave_the_ledger_where_it_is(spark, data_root, job):
    """The searched serials are looked up before anything is grouped."""
    plan = job(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    above = plan.splitlines()
    for i, line in enumerate(above):
        if "Relation" in line and "so_no" in line:
            nearest = next(x for x in reversed(above[:i]) if "Join" in x or "Aggregate" in x)
            assert "LeftSemi" in nearest


@pytest.mark.parametrize("job", [jobs.orphans_by_sku, jobs.orphan_serials])
def test_orphans_are_found_by_one_grouping_of_serials(spark, data_root, job):
    """Sales and known serials move once, already reduced; joined, whole sales rows would move as they are."""
    plan = plan_of(job(spark, os.path.join(data_root, "sf0.01")))
    assert "Join" not in plan and plan.count("hashpartitioning(serial") == 1


def test_nested_loop_joins_only_attach_single_rows(spark, data_root):
    plan = plan_of(jobs.weekly_summary(spark, os.path.join(data_root, "sf0.01")))
    for line in plan.splitlines():
        if "BroadcastNestedLoopJoin" in line:
            assert "BuildRight" in line and "LeftOuter" in line
