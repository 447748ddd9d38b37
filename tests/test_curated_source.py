"""Reports read from the curated, month-partitioned line table equal the
reports computed from the raw export."""

import pytest

from skyfold.plans import cost_data, cost_reports, cross_account

from .conftest import tables


@pytest.mark.parametrize("job", [cost_reports.monthly_charges, cost_reports.service_summary_with_total,
                                 cost_reports.stacked_offsets, cost_reports.cost_kpis,
                                 cross_account.cross_account_cost_report, cross_account.significant_segments])
def test_curated_equals_raw(spark, tmp_path, job):
    folder = tables("odd")
    curated = str(tmp_path / "curated")
    cost_data.cost_lines_curation(spark, folder, output_dir=curated)
    raw = job(spark, folder).collect()
    from_curated = job(spark, folder, curated_dir=curated).collect()
    assert sorted(map(tuple, raw), key=repr) == sorted(map(tuple, from_curated), key=repr)
