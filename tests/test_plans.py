"""Physical plans stay inside the JVM and read only the needed columns."""

from __future__ import annotations

import pytest

from table_files import data_dir
from orderlens.operators import customers, orders, trends


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [customers.rfm_table, trends.daily_sales, orders.order_summary, customers.retention_rate],
)
def test_no_python_evaluation(spark, build):
    from orderlens.sources import read_lines

    p = plan(build(read_lines(spark, data_dir("sf0.001"))))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scan_reads_only_needed_columns(spark):
    from orderlens.sources import read_lines

    p = plan(trends.monthly_sales(read_lines(spark, data_dir("sf0.001"))))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "order_date" in scan and "placed_gmv" in scan
    assert "user_id" not in scan and "sku_id" not in scan and "warehouse_name" not in scan
