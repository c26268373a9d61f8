"""Order summaries move every line once and hold a bounded number of them in a task."""

from __future__ import annotations

from orderlens.operators import orders
from orderlens.operators.grains import write_line_groups
from orderlens.sources import read_lines
from table_files import data_dir


def test_an_order_summary_has_one_exchange(spark, capsys):
    orders.order_summary(read_lines(spark, data_dir("sf0.001"))).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and "REPARTITION_BY_NUM" in plan


def test_a_written_summary_is_not_made_again(spark):
    summary = orders.order_summary(read_lines(spark, data_dir("sf0.001")))
    assert orders.order_summary(summary) is summary
    assert orders.multi_item_share(summary).first() == orders.multi_item_share(read_lines(spark, data_dir("sf0.001"))).first()


def test_items_of_an_order_lie_in_one_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("orderlens.operators.grains.ROWS_PER_DEAL", 500)
    items = write_line_groups(read_lines(spark, data_dir("sf0.001")), str(tmp_path)).items
    files = items.where("order_id is not null").selectExpr("order_id", "_metadata.file_name as file").distinct()
    assert files.select("file").distinct().count() > 1
    assert files.count() == files.select("order_id").distinct().count()
