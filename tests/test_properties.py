"""Property checks: for random small exports, with copies and restatements,
the monthly cells equal a plain-Python computation of the same rules."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyfold.operators import costs
from skyfold.operators.lines import report_lines

from .builders import cost_line, cost_lines

START, END = dt.date(2025, 7, 1), dt.date(2025, 10, 1)
DAYS = ["2025-06-30", "2025-07-01", "2025-08-15", "2025-09-30", "2025-10-01"]
BILLED = ["2025-10-02T00:00:00", "2025-10-05T00:00:00", "2025-11-01T00:00:00"]

version = st.tuples(
    st.integers(1, 6),                          # line id
    st.sampled_from(BILLED),                    # billed at
    st.sampled_from(["A", "B"]),                # account
    st.sampled_from(["db", "compute", None]),   # service, null included
    st.sampled_from(DAYS),                      # usage day
    st.integers(-50, 100),                      # cost
    st.booleans(),                              # amortized missing
)


def brute_force(versions):
    latest = {}
    for v in versions:
        if v[0] not in latest or v[1] > latest[v[0]][1]:
            latest[v[0]] = v
    cells = defaultdict(Decimal)
    for line_id, billed, account, service, day, cost, missing in latest.values():
        if START <= dt.date.fromisoformat(day) < END:
            cells[(day[:7], service)] += Decimal(0) if missing else Decimal(cost)
    return dict(cells)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(version, min_size=1, max_size=14), st.lists(st.integers(0, 13), max_size=4))
def test_cells_equal_brute_force(spark, drawn, copies):
    versions = {}
    for v in drawn:
        versions.setdefault((v[0], v[1]), v)          # one body per (line, billed_at)
    unique = list(versions.values())
    rows = [cost_line(i, a, s, d, c, billed=b, amortized=None if m else "same") for i, b, a, s, d, c, m in unique]
    rows += [rows[k % len(rows)] for k in copies]      # delivered twice
    lines = report_lines(cost_lines(spark, rows), START, END)
    got = {(r.month, r.service): r.cost for r in costs.cost_cells(lines).collect()}
    assert got == brute_force(unique)


def _current_totals(versions):
    latest = {}
    for v in versions:
        if v[0] not in latest or v[1] > latest[v[0]][1]:
            latest[v[0]] = v
    cells = defaultdict(lambda: [Decimal(0), 0])
    for line_id, billed, account, service, day, cost, missing in latest.values():
        cell = cells[(account, day[:7], service)]
        cell[0] += Decimal(cost)
        cell[1] += 1
    return {k: (v[0], v[1]) for k, v in cells.items()}


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(version, min_size=1, max_size=12), st.integers(1, 3), st.randoms(use_true_random=False))
def test_stream_of_versions_equals_current_totals(spark, tmp_path_factory, drawn, files, rnd):
    from skyfold.streaming.costs import cost_lines_stream_monthly
    versions = {}
    for v in drawn:
        versions.setdefault((v[0], v[1]), v)
    unique = list(versions.values())
    rnd.shuffle(unique)                                  # versions arrive in any order
    folder = tmp_path_factory.mktemp("stream")
    for i in range(files):
        part = unique[i::files]
        if part:
            rows = [cost_line(a, acc, s, d, c, billed=b) for a, b, acc, s, d, c, _ in part]
            cost_lines(spark, rows).coalesce(1).write.mode("append").parquet(str(folder / "cost_lines.parquet"))
    got = cost_lines_stream_monthly(spark, str(folder), output_dir=str(folder / "out"), max_files_per_trigger=1)
    cells = {(r.account_id, r.month, r.service): (r.unblended_cost, r.lines) for r in got.collect()}
    assert cells == _current_totals(unique)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["t1", "t2"]), st.sampled_from([(200, 0.1), (200, 6.0), (503, 0.2),
                                                                          (None, None)])),
                min_size=1, max_size=30),
       st.integers(1, 3))
def test_health_stream_equals_run_based_changes(spark, tmp_path_factory, outcomes, files):
    from skyfold.sources.tables import SCHEMAS, read_table
    from skyfold.streaming.health import health_transitions, target_health_stream
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i + 1, target, base + dt.timedelta(minutes=i), status, latency)
            for i, (target, (status, latency)) in enumerate(outcomes)]
    folder = tmp_path_factory.mktemp("probes")
    size = -(-len(rows) // files)
    for start in range(0, len(rows), size):
        spark.createDataFrame(rows[start:start + size], SCHEMAS["probes"]).coalesce(1) \
            .write.mode("append").parquet(str(folder / "probes.parquet"))
    streamed = target_health_stream(spark, str(folder), output_dir=str(folder / "out"), max_files_per_trigger=1)
    batch = health_transitions(read_table(spark, str(folder), "probes"))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
