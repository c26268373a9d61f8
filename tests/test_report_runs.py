"""The multi-table report runs write every table they list, and the manifest counts them."""

from __future__ import annotations

import pytest

from table_files import data_dir
from orderlens.plans import reports


@pytest.mark.parametrize("run", [reports.batch_sales_report, reports.dashboard_refresh, reports.notebook_value_report])
def test_report_run_writes_every_table(spark, run):
    manifest = run(spark, data_dir("sf0.001")).collect()
    assert len(manifest) >= 20
    assert len({r["report"] for r in manifest}) == len(manifest)
    for r in manifest:
        assert spark.read.parquet(r["path"]).count() == r["n_rows"]
    counts = {r["report"]: r["n_rows"] for r in manifest}
    if "daily_sales" in counts:
        assert counts["daily_sales"] > 0 and counts["abc_summary"] == 3
