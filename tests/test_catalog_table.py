"""The SKU table upsert is idempotent and independent of delivery order."""

from __future__ import annotations

import tempfile

from table_files import data_dir
from orderlens.sources.catalog import read_catalog, upsert_sku_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_batches_in_any_order_and_replays_give_the_same_table(spark):
    cat = read_catalog(spark, data_dir("odd"))
    once = upsert_sku_table(spark, tempfile.mkdtemp(prefix="sku-once-"), cat)
    table = tempfile.mkdtemp(prefix="sku-batches-")
    late, early = cat.where("year(updated_at) >= 2022"), cat.where("year(updated_at) < 2022")
    upsert_sku_table(spark, table, late)
    upsert_sku_table(spark, table, early)
    again = upsert_sku_table(spark, table, late)
    assert rows(again) == rows(once)
    assert once.count() == cat.select("sku_id").distinct().count()
