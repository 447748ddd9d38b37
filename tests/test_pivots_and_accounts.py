"""Wide tables keep the totals of their long form; the per-account report
set gives every account its own chart."""

from decimal import Decimal

from pyspark.sql import functions as F

from skyfold.plans import cost_reports, cross_account

from .conftest import tables

MONTHS = ["July 2025", "August 2025", "September 2025", "October 2025", "November 2025", "December 2025"]


def test_account_month_pivot_conserves_totals(spark):
    folder = tables("odd")
    wide = cross_account.account_month_pivot(spark, folder)
    assert wide.columns == ["account_id", "account_name", "Total", *MONTHS]
    long = cross_account.cross_account_cost_report(spark, folder)
    assert wide.agg(F.sum("Total")).first()[0] == long.agg(F.sum("cost")).first()[0]
    assert wide.count() == long.select("account_id").distinct().count()


def test_account_service_pivot_rows(spark):
    folder = tables("odd")
    wide = cross_account.account_service_pivot(spark, folder)
    assert wide.columns[:3] == ["account_id", "service", "Total"]
    per_account = wide.groupBy("account_id").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0]
    assert per_account <= 9
    totals = {r.account_id: r.t for r in wide.groupBy("account_id").agg(F.sum("Total").alias("t")).collect()}
    kpis = {r.account_id: r.total_cost for r in cost_reports.account_kpis(spark, folder).collect()}
    assert totals == kpis


def test_service_month_pivot_leaves_gaps_empty(spark):
    wide = cost_reports.service_month_pivot_job(spark, tables("odd"))
    assert wide.columns[1] == "2025-07 (Total Amortized Cost ($))" and len(wide.columns) == 7
    summary = {r.service: r.amortized_cost for r in cost_reports.service_summary_with_total(spark, tables("odd"))
               .where("not is_total").collect()}
    for r in wide.collect():
        values = [v for v in r[1:] if v is not None]
        assert sum(values, Decimal(0)) == summary[r.service]


def test_every_account_gets_its_own_chart(spark):
    folder = tables("sf0.001")
    reports = cost_reports.all_account_reports(spark, folder)
    series = reports["chart_series"]
    per_account = series.where("category != 'Others'").groupBy("account_id").agg(
        F.countDistinct("category").alias("n")).agg(F.max("n")).first()[0]
    assert per_account <= 9
    one = cost_reports.all_account_reports(spark, folder, account_id=series.first().account_id)
    assert one["kpis"].count() == 1
    assert {r.account_id for r in one["details"].collect()} == {series.first().account_id}


def test_chart_series_adds_up_to_the_net_totals(spark):
    folder = tables("odd")
    series = cost_reports.monthly_chart_series(spark, folder)
    by_month = {r.month: r.total for r in series.groupBy("month").agg(F.sum("cost").alias("total")).collect()}
    aligned = {r.month: r.net for r in cost_reports.align_monthly_refunds(spark, folder).collect()}
    assert by_month == aligned
    assert {r.kind for r in series.collect()} == {"charge", "refund"}


def test_report_bundle_sheets(spark):
    from skyfold.plans import bundle
    index = {r.sheet: r for r in bundle.report_bundle_export(spark, tables("odd")).collect()}
    assert set(index) == {"raw_data", "service_details", "service_summary", "monthly_breakdown", "chart_series",
                          "account_services", "account_summary", "monthly_by_account", "top_services",
                          "portfolio_summary"}
    assert index["top_services"].rows == 5
    summary = spark.read.parquet(index["portfolio_summary"].path)
    assert {r.Metric for r in summary.collect()} == {"total_cost", "months", "average_monthly_cost", "accounts",
                                                     "services"}
    details = spark.read.parquet(index["service_details"].path)
    assert details.count() == cost_reports.org_cost_report(spark, tables("odd")).count()


def test_month_category_pivot_round_trips_to_the_series(spark):
    folder = tables("odd")
    wide = cost_reports.month_category_pivot(spark, folder)
    ranked = [r.category for r in cost_reports.rank_categories(spark, folder).orderBy("rank").collect()]
    assert wide.columns == ["month", *ranked]
    long = {(r.month, r.category): r.cost for r in cost_reports.top_services_with_others(spark, folder).collect()}
    for row in wide.collect():
        for category in ranked:
            assert row[category] == long.get((row.month, category), Decimal(0))


def test_report_formats_round_trip(spark, tmp_path):
    folder = tables("odd")
    parquet = sorted(map(tuple, cost_reports.write_partitioned_report(
        spark, folder, output_dir=str(tmp_path / "p")).collect()), key=repr)
    for fmt in ("json", "csv"):
        other = cost_reports.write_partitioned_report(spark, folder, fmt=fmt, output_dir=str(tmp_path / fmt))
        assert sorted(map(tuple, other.collect()), key=repr) == parquet
    again = cost_reports.write_partitioned_report(spark, folder, output_dir=str(tmp_path / "p"))
    assert sorted(map(tuple, again.collect()), key=repr) == parquet


def test_account_reports_keep_leading_zeros(spark, tmp_path):
    from .builders import cost_line, cost_lines
    from skyfold.sinks.reports import ReportVersion
    import datetime as dt
    rows = cost_lines(spark, [cost_line(1, "000000000007", "db", "2025-08-03", 3)]).select("account_id", "service")
    report = ReportVersion(spark, str(tmp_path), dt.date(2025, 7, 1), dt.date(2025, 9, 1))
    report.write({"d": rows}, F.col("account_id"))
    back = report.read("d", rows.schema)
    assert [r.scope for r in back.collect()] == ["000000000007"]
