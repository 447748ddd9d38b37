"""The hand-worked cost case and the laws of the cost operators."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyfold.operators import costs, ranking
from skyfold.operators.lines import report_lines

from .builders import HAND_END, HAND_START, cost_line, cost_lines, hand_worked_rows


def d(x):
    return Decimal(str(x)).quantize(Decimal("1e-10"))


@pytest.fixture(scope="module")
def lines(spark):
    return report_lines(cost_lines(spark, hand_worked_rows()), HAND_START, HAND_END).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_period_excludes_end_day(lines):
    assert 999 not in {int(r.amortized_cost) for r in lines.collect()}
    assert lines.count() == 9


def test_refunds_depend_on_grain(lines):
    org = costs.with_refund(costs.monthly_service_cost(lines))
    account = costs.with_refund(costs.monthly_service_cost(lines, by=("account_id",)))
    assert org.agg(F.sum("refund")).first()[0] == d(40)
    assert account.agg(F.sum("refund")).first()[0] == d(60)


def test_service_summary_with_total(lines):
    rows = costs.service_summary_with_total(costs.monthly_service_cost(lines)).orderBy("rank").collect()
    assert [(r.service, r.amortized_cost) for r in rows] == [
        ("compute", d(110)), ("db", d(40)), ("storage", d(40)), ("queue", d(0)),
        ("Refund: Credits", d(-40)), ("TOTAL", d(150))]
    assert rows[-1].is_total and rows[-1].rank == 6
    assert rows[-1].refund == sum(r.refund for r in rows[:-1])


def test_top_n_with_others(lines):
    series = ranking.top_services_with_others(costs.cost_cells(lines), n=2)
    got = {(r.month, r.category): r.cost for r in series.collect()}
    assert got == {("2024-11", "compute"): d(50), ("2024-11", "db"): d(40), ("2024-11", "Others"): d(40),
                   ("2024-12", "compute"): d(60), ("2024-12", "Others"): d(0)}
    ranked = ranking.rank_categories(series).orderBy("rank").collect()
    assert [r.category for r in ranked] == ["compute", "db", "Others"]


def test_monthly_net_totals(lines):
    cells = costs.cost_cells(lines)
    chart = as_dict(costs.monthly_net_totals(cells), "month", "net")
    assert chart == {"2024-11": d(115), "2024-12": d(60)}
    kept = as_dict(costs.monthly_net_totals(cells, keep_refund_only=True), "month", "net")
    assert kept["2025-01"] == d(-25)
    assert sum(kept.values()) == lines.agg(F.sum("amortized_cost")).first()[0]


def test_cost_kpis(lines):
    row = costs.cost_kpis(lines, HAND_START, HAND_END).first()
    assert (row.total_cost, row.months, row.average_monthly_cost, row.services) == (d(150), 3, 50.0, 5)


def test_account_kpis_on_unfolded_rows(lines):
    rows = {r.account_id: r for r in costs.account_kpis(lines).collect()}
    assert (rows["A"].total_cost, rows["A"].months, rows["A"].services) == (d(145), 3, 3)
    assert (rows["B"].total_cost, rows["B"].months, rows["B"].services) == (d(5), 2, 4)


def test_account_fold_adds_to_a_ranked_other(spark):
    # Nine services where one literally named Other ranks among the first
    # eight: the ninth is added to it, so the account total is kept.
    rows = [cost_line(i, "A", f"s{i}", "2024-11-05", 100 - i) for i in range(1, 9)]
    rows[3] = cost_line(4, "A", "Other", "2024-11-05", 96)
    rows.append(cost_line(9, "A", "s9", "2024-11-05", 1))
    cells = costs.cost_cells(report_lines(cost_lines(spark, rows), HAND_START, HAND_END), "unblended_cost",
                             by=("account_id",))
    folded = as_dict(ranking.account_top_services(cells, n=8), "service", "cost")
    assert folded["Other"] == d(97)
    assert sum(folded.values()) == d(sum(100 - i for i in range(1, 9)) + 1)


def test_cross_account_fold_keeps_refund_names(spark):
    rows = [cost_line(1, "A", "big", "2024-11-05", 100), cost_line(2, "A", "small", "2024-11-05", 5),
            cost_line(3, "B", "REFUND: Outage Credit", "2024-11-06", -3), cost_line(4, "B", None, "2024-11-07", 50)]
    lines = report_lines(cost_lines(spark, rows), HAND_START, HAND_END)
    cells = lines.groupBy("month", "service", "account_id", F.col("currency").alias("unit")) \
                 .agg(F.sum("unblended_cost").alias("cost"))
    folded = {r.service for r in ranking.fold_services(cells, n=2).collect()}
    assert folded == {"big", None, "Other", "REFUND: Outage Credit"}


def test_repartitioning_changes_nothing(spark):
    raw = cost_lines(spark, hand_worked_rows())
    one = costs.service_summary_with_total(costs.monthly_service_cost(report_lines(raw, HAND_START, HAND_END)))
    many = costs.service_summary_with_total(
        costs.monthly_service_cost(report_lines(raw.repartition(7), HAND_START, HAND_END)))
    assert sorted(one.collect()) == sorted(many.collect())


def test_significant_segments_are_strict(spark):
    rows = [cost_line(1, "A", "x", "2024-11-05", 95), cost_line(2, "A", "y", "2024-11-06", 5),
            cost_line(3, "A", "z", "2024-12-06", 10)]
    cells = costs.cost_cells(report_lines(cost_lines(spark, rows), HAND_START, HAND_END), "unblended_cost",
                             by=("account_id",))
    flags = {r.service: (r.over_5pct, r.over_10pct) for r in costs.significant_segments(cells).collect()}
    assert flags == {"x": (True, True), "y": (False, False), "z": (True, False)}


def test_empty_input_gives_no_total_row(spark):
    empty = report_lines(cost_lines(spark, []), HAND_START, HAND_END)
    assert costs.service_summary_with_total(costs.monthly_service_cost(empty)).count() == 0
    kpis = costs.cost_kpis(empty, HAND_START, HAND_END).first()
    assert (kpis.total_cost, kpis.services) == (d(0), 0)


def test_scope_filter_reaches_one_account(spark):
    from skyfold.operators.lines import filter_cost_scope
    raw = cost_lines(spark, hand_worked_rows(with_odd_rows=False))
    scoped = filter_cost_scope(raw, HAND_START, HAND_END, account_id="B")
    assert sorted(r.line_id for r in scoped.collect()) == [3, 5, 6, 8]
    assert filter_cost_scope(raw, HAND_START, HAND_END).count() == 9


def test_service_account_answers_flatten(spark):
    from skyfold.sources.cost_responses import flatten_cost_responses, flatten_service_account_responses, problems
    from skyfold.sources.tables import SCHEMAS
    import datetime as dt
    import json
    # Made-up saved answer pages for the test.
    body = json.dumps({"ResultsByTime": [{"TimePeriod": {"Start": "2025-11-01", "End": "2025-12-01"},
                                          "Groups": [{"Keys": ["db", "000000000007"],
                                                      "Metrics": {"UnblendedCost": {"Amount": "1.50", "Unit": "USD"}}}]}]})
    pages = spark.createDataFrame(
        [(1, 1, "service_account", None, dt.date(2025, 11, 1), dt.date(2025, 12, 1), None, body),
         (2, 1, "service", "111111111111", dt.date(2025, 11, 1), dt.date(2025, 12, 1), None, body),
         (3, 1, "service", None, dt.date(2025, 11, 1), dt.date(2025, 12, 1), None, '{"ResultsByTime": ')],
        SCHEMAS["cost_responses"])
    flat = flatten_cost_responses(pages.union(pages))
    assert [r.request_id for r in problems(flat).collect()] == [3]
    rows = flatten_service_account_responses(flat).collect()
    assert [(r.service, r.account_id, r.period, r.cost, r.unit) for r in rows] == [
        ("db", "000000000007", "2025-11", d("1.5"), "USD")]
