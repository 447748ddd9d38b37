"""A rerun replaces a period's report as a whole."""

import datetime as dt

import pytest

from skyfold.plans import bundle, cost_reports
from skyfold.sinks.reports import published_version

from .builders import cost_line, cost_lines

PERIOD = dt.date(2025, 7, 1), dt.date(2026, 1, 1)
JOBS = [cost_reports.org_cost_report, cost_reports.account_cost_reports, cost_reports.write_partitioned_report]


def export(spark, path, rows):
    from skyfold.sources.tables import SCHEMAS
    cost_lines(spark, rows).write.mode("overwrite").parquet(f"{path}/cost_lines.parquet")
    spark.createDataFrame([], SCHEMAS["accounts"]).write.mode("overwrite").parquet(f"{path}/accounts.parquet")
    return str(path)


def scopes(version):
    sheet, schema = ("details", cost_reports.ACCOUNT_ROWS_SCHEMA)
    return sorted(r.scope for r in version.read(sheet, schema).collect())


def test_an_account_without_lines_loses_its_report(spark, tmp_path):
    out = str(tmp_path / "out")
    both = export(spark, tmp_path / "a", [cost_line(1, "001", "db", "2025-08-01", 5), cost_line(2, "002", "db", "2025-08-01", 5)])
    cost_reports.account_cost_reports(spark, both, output_dir=out)
    assert scopes(published_version(spark, out, *PERIOD)) == ["001", "002"]
    one = export(spark, tmp_path / "b", [cost_line(2, "002", "db", "2025-08-01", 5)])
    cost_reports.account_cost_reports(spark, one, output_dir=out)
    assert scopes(published_version(spark, out, *PERIOD)) == ["002"]


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv"])
@pytest.mark.parametrize("job", JOBS)
def test_a_period_without_lines_has_an_empty_report(spark, tmp_path, job, fmt):
    out = str(tmp_path / "out")
    assert job(spark, export(spark, tmp_path / "a", [cost_line(1, "001", "db", "2025-08-01", 5)]), output_dir=out, fmt=fmt).count() == 1
    assert job(spark, export(spark, tmp_path / "b", [cost_line(1, "001", "db", "2024-08-01", 5)]), output_dir=out, fmt=fmt).count() == 0


def test_a_failed_run_changes_nothing(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    source = export(spark, tmp_path / "a", [cost_line(1, "001", "db", "2025-08-01", 5)])
    cost_reports.org_cost_report(spark, source, output_dir=out)
    before = published_version(spark, out, *PERIOD)

    def fail(*_):
        raise OSError("made up for the test")
    monkeypatch.setattr(cost_reports.costs, "service_summary_with_total", fail)
    with pytest.raises(OSError):
        cost_reports.org_cost_report(spark, export(spark, tmp_path / "b", []), output_dir=out)
    after = published_version(spark, out, *PERIOD)
    assert after.path == before.path and after.read("details", cost_reports.ORG_ROWS_SCHEMA).count() == 1
    assert published_version(spark, str(tmp_path / "none"), *PERIOD) is None


def test_account_sheet_averages_over_months_with_data(spark, tmp_path):
    source = export(spark, tmp_path / "a", [cost_line(1, "001", "db", "2025-08-01", 6), cost_line(2, "001", "web", "2025-09-01", 4)])
    index = {r.sheet: r for r in bundle.report_bundle_export(spark, source, output_dir=str(tmp_path / "out")).collect()}
    figures = {r.Metric: r.Value for r in spark.read.parquet(index["account_summary"].path).collect()}
    assert float(figures["average_monthly_cost"]) == 5.0 and figures["months"] == "2"
