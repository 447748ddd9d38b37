"""Approximate aggregates stay within their stated error, and plans keep the
work in the JVM with filters and column pruning reaching the scan."""

import datetime as dt
import math

import pytest

from skyfold.plans import cost_data, cost_reports, operations
from skyfold.plans.cost_data import EXACT_DISTINCT_RESOURCES_SQL
from skyfold.operators.lines import within_period
from skyfold.sources.tables import read_table

from .compare import duckdb_rows
from .conftest import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_resources_within_five_percent(spark, scale):
    got = {(r.month, r.service): r.resources for r in cost_data.approx_distinct_resources(spark, tables(scale)).collect()}
    _, exact = duckdb_rows(tables(scale), EXACT_DISTINCT_RESOURCES_SQL)
    exact = {(m, s): n for m, s, n in exact}
    assert set(got) == set(exact)
    close = sum(1 for k, n in exact.items() if abs(got[k] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact)
    assert all(got[k] == 0 for k, n in exact.items() if n == 0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latency_percentiles_within_rank_error(spark, scale):
    got = {r.target: r for r in operations.probe_latency_percentiles(spark, tables(scale)).collect()}
    probes = read_table(spark, tables(scale), "probes").dropDuplicates(["probe_id"]).where("latency_s is not null")
    by_target = {}
    for r in probes.select("target", "latency_s").collect():
        by_target.setdefault(r.target, []).append(r.latency_s)
    assert set(got) == set(by_target)
    for target, values in by_target.items():
        values.sort()
        n = len(values)
        assert got[target].probes == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, got[target].p50), (0.95, got[target].p95)):
            want = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - want) for r in ranks) <= slack


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_and_pruning_reach_the_scan(spark):
    folder = tables("sf0.001")
    lines = read_table(spark, folder, "cost_lines")
    plan = _plan(within_period(lines, dt.date(2025, 7, 1), dt.date(2026, 1, 1)).select("service", "unblended_cost"))
    assert "PushedFilters: [IsNotNull(usage_start), GreaterThanOrEqual(usage_start,2025-07-01" in plan
    assert "LessThan(usage_st" in plan
    assert "ReadSchema: struct<service:string,usage_start:timestamp,unblended_cost:decimal(28,10)>" in plan
    report = _plan(cost_reports.monthly_charges(spark, folder))
    assert "tags" not in report.split("ReadSchema:")[1].split("\n")[0]


def test_cost_jobs_run_no_python(spark):
    folder = tables("sf0.001")
    for df in (cost_reports.top_services_with_others(spark, folder), cost_reports.stacked_offsets(spark, folder),
               operations.file_download_service(spark, folder), cost_data.cost_as_of_snapshot(spark, folder)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_one_pass_for_every_account(spark):
    folder = tables("sf0.001")
    plan = _plan(cost_reports.account_kpis(spark, folder))
    assert plan.count("FileScan parquet") == 1
