"""Rule selection, rows set aside for repair, the tables a load writes, and the reversed segment rules."""

from __future__ import annotations

import tempfile

from compare import assert_same
from orderlens.operators.customers import RFM_SCORES_SQL
from orderlens.plans import jobs
from orderlens.sources.csv_exports import load_csv_exports, read_export_lines, split_exports
from orderlens.sources.order_lines import TYPED_LINES_SQL
from table_files import data_dir, duck


def test_lines_without_a_readable_date_are_set_aside(spark):
    columns = "order_id, user_id, raw_order_date, sku_id, quantity, placed_gmv, warehouse_name, exported_at"
    sql = f"SELECT {columns} FROM ({TYPED_LINES_SQL}) WHERE order_date IS NULL"
    assert_same(jobs.order_lines_quarantine(spark, data_dir("odd")), duck(data_dir("odd")), sql)


def test_a_load_writes_rows_and_quarantine(spark):
    out = tempfile.mkdtemp(prefix="load-")
    exports = read_export_lines(spark, data_dir("odd"))
    loaded = load_csv_exports(exports, f"{out}/rows", f"{out}/quarantine")
    for written, expected in zip((loaded, spark.read.parquet(f"{out}/quarantine")), split_exports(exports)):
        assert sorted(map(str, written.collect())) == sorted(map(str, expected.select(*written.columns).collect())) != []


def test_recent_buyers_are_champions(spark):
    case = """CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champion' WHEN f >= 4 AND m >= 4 THEN 'Loyal Customer'
      WHEN r >= 4 AND f >= 3 THEN 'Potential Loyalist' WHEN r >= 4 THEN 'New Customer' WHEN r <= 3 AND f >= 2 THEN 'At Risk' ELSE 'Lost' END"""
    sql = f"SELECT user_id, {case} AS segment FROM (SELECT user_id, r_score AS r, f_score AS f, m_score AS m FROM ({RFM_SCORES_SQL}))"
    found = jobs.rfm_segments_recent_high(spark, data_dir("odd")).select("user_id", "segment")
    assert_same(found, duck(data_dir("odd")), sql, key=["user_id"])
