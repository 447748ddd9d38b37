"""Curation: a rerun gives the same table, and merging deliveries one after
another gives the table a full rebuild gives."""

import re

import pytest
from pyspark.sql import functions as F

from skyfold.plans import common, corrections, cost_data
from skyfold.sources.tables import read_table

from .builders import cost_line, cost_lines
from .conftest import tables


def rows_of(df):
    return sorted(map(tuple, df.orderBy("line_id").collect()), key=repr)


def test_rerun_gives_the_same_table(spark, tmp_path):
    out = str(tmp_path / "curated")
    first = rows_of(cost_data.cost_lines_curation(spark, tables("odd"), output_dir=out))
    second = rows_of(cost_data.cost_lines_curation(spark, tables("odd"), output_dir=out))
    assert first == second


def test_incremental_merge_equals_full_rebuild(spark, tmp_path):
    raw = read_table(spark, tables("odd"), "cost_lines")
    cut = raw.agg(F.percentile_approx(F.unix_micros("billed_at"), 0.7)).first()[0]
    early = raw.where(F.unix_micros("billed_at") <= cut)
    late = raw.where(F.unix_micros("billed_at") > cut)
    merged = str(tmp_path / "merged")
    cost_data.write_curated_lines(cost_data.curate_lines(early), merged, [])
    months = cost_data.update_curated_lines(spark, merged, late)
    assert months
    full = cost_data.curate_lines(raw).select(*cost_data.CURATED_COLUMNS)
    got = cost_data.read_curated_lines(spark, merged).select(*cost_data.CURATED_COLUMNS)
    assert rows_of(got) == rows_of(full)


def test_restated_line_moves_month(spark, tmp_path):
    curated = str(tmp_path / "c")
    first = cost_lines(spark, [cost_line(1, "A", "db", "2025-11-03", 10, billed="2025-11-04T00:00:00"),
                               cost_line(2, "A", "db", "2025-11-05", 5, billed="2025-11-06T00:00:00")])
    cost_data.write_curated_lines(cost_data.curate_lines(first), curated, [])
    moved = cost_lines(spark, [cost_line(1, "A", "db", "2025-12-03", 7, billed="2025-12-10T00:00:00"),
                               cost_line(2, "A", "db", "2025-11-05", 99, billed="2025-11-05T00:00:00")])
    assert cost_data.update_curated_lines(spark, curated, moved) == ["2025-11", "2025-12"]
    got = {r.line_id: (r.usage_month, int(r.unblended_cost)) for r in cost_data.read_curated_lines(spark, curated).collect()}
    assert got == {1: ("2025-12", 7), 2: ("2025-11", 5)}


def test_month_that_loses_its_only_line_is_emptied(spark, tmp_path):
    old = cost_line(1, "A", "db", "2025-11-03", 10, billed="2025-11-04T00:00:00")
    new = cost_line(1, "A", "db", "2025-12-03", 7, billed="2025-12-10T00:00:00")
    source, full, merged = (str(tmp_path / name) for name in ("in", "full", "merged"))
    cost_lines(spark, [old]).write.parquet(f"{source}/cost_lines.parquet")
    for out in (full, merged):
        cost_data.cost_lines_curation(spark, source, output_dir=out)
    cost_lines(spark, [new]).write.mode("append").parquet(f"{source}/cost_lines.parquet")
    rerun = cost_data.cost_lines_curation(spark, source, output_dir=full)
    cost_data.update_curated_lines(spark, merged, cost_lines(spark, [new]))
    for table in (rerun, cost_data.read_curated_lines(spark, merged)):
        assert [(r.line_id, r.usage_month) for r in table.collect()] == [(1, "2025-12")]


def test_a_merge_can_be_repeated_and_prefers_the_delivery(spark, tmp_path):
    curated = str(tmp_path / "c")
    first = cost_lines(spark, [cost_line(1, "A", "db", "2025-11-03", 10), cost_line(2, "A", "db", "2025-11-03", 1)])
    cost_data.write_curated_lines(cost_data.curate_lines(first), curated, [])
    same_time = cost_lines(spark, [cost_line(1, "B", "db", "2025-12-03", 7)])
    for _ in range(2):
        cost_data.update_curated_lines(spark, curated, same_time)
        assert sorted((r.line_id, r.account_id, r.usage_month) for r in cost_data.read_curated_lines(spark, curated).collect()) == [
            (1, "B", "2025-12"), (2, "A", "2025-11")]
    # A merge that stopped before it emptied the old month has left the line in both.
    cost_data.curate_lines(first).write.partitionBy("usage_month").mode("append").parquet(curated)
    cost_data.update_curated_lines(spark, curated, same_time)
    assert [r.account_id for r in cost_data.read_curated_lines(spark, curated).where("line_id = 1").collect()] == ["B"]


def test_whole_lines_are_shuffled_once(spark, monkeypatch, capsys):
    written = []
    monkeypatch.setattr(common, "write_partitioned", lambda rows, *_: written.append(rows))
    lines = cost_lines(spark, [cost_line(1, "A", "db", "2025-11-03", 10), cost_line(1, "A", "db", "2025-12-03", 7, billed="2025-12-10T00:00:00")])
    common.write_curated_lines(cost_data.curate_lines(lines), "", [])
    written[0].explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert sum("resource_id" in columns for columns in shuffles) == 1


@pytest.mark.parametrize("job", [corrections.report_corrections, corrections.curated_period_reports])
def test_reports_carry_only_the_columns_they_need(spark, tmp_path, monkeypatch, job):
    written, write = [], common.write_partitioned
    monkeypatch.setattr(common, "write_partitioned", lambda rows, *rest: written.append(rows.columns) or write(rows, *rest))
    cost_lines(spark, [cost_line(1, "A", "db", "2025-08-03", 10)]).write.parquet(f"{tmp_path}/cost_lines.parquet")
    cost_lines(spark, [cost_line(1, "A", "db", "2025-09-03", 7, billed="2025-12-10T00:00:00")]).write.parquet(f"{tmp_path}/cost_restatements.parquet")
    assert {(r.month, r.service) for r in job(spark, str(tmp_path)).collect()} >= {("2025-09", "db")}
    assert len(written) == 2 and not {"tags", "resource_id", "usage_end"} & {c for columns in written for c in columns}


def test_a_merge_keeps_every_delivered_column(spark, tmp_path):
    curated = str(tmp_path / "c")
    tags = [("project", "x")]
    kept = cost_lines(spark, [cost_line(1, "A", "db", "2025-11-03", 10, tags=tags, resource="r-1")])
    cost_data.write_curated_lines(cost_data.curate_lines(kept), curated, [])
    cost_data.update_curated_lines(spark, curated, cost_lines(spark, [cost_line(2, "A", "db", "2025-11-04", 5, tags=tags, resource="r-2")]))
    got = cost_data.read_curated_lines(spark, curated)
    assert [tuple(r) for r in got.select("line_id", "resource_id", "tags.value").orderBy("line_id").collect()] == [(1, "r-1", ["x"]), (2, "r-2", ["x"])]
