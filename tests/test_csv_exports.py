"""The CSV export parser against Python's csv module, line by line."""

from __future__ import annotations

import pytest

from table_files import data_dir
from csv_python import parse
from orderlens.sources.csv_exports import read_export_lines, split_exports


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_python_csv(spark, folder):
    ex = read_export_lines(spark, data_dir(folder))
    rows, bad = split_exports(ex)
    want, want_bad = parse([tuple(r) for r in ex.collect()])
    assert sorted(tuple(r) for r in rows.collect()) == sorted(want)
    assert sorted((r["file_name"], r["line_no"]) for r in bad.collect()) == sorted(want_bad)


def test_tricky_lines(spark):
    # Made-up export lines for the test: byte-order mark, upper-case header,
    # carriage returns, quoted comma, doubled quote, '3.0', extra and short lines.
    lines = [
        ("f.csv", 1, "﻿SKU_ID,ORDER_ID,user_id,order_date,quantity,placed_gmv,warehouse_name\r"),
        ("f.csv", 2, '0012345,10,7,2023-02-30,3.0,12.50,"North, Annex"\r'),
        ("f.csv", 3, 'abc,11,,2023-01-02T10:11:12,2,NaN,"say ""hi"""\r'),
        ("f.csv", 4, "abc,12,7,2023-01-02\r"),
        ("f.csv", 5, "\r"),
        ("f.csv", 6, "SKU_ID,ORDER_ID,user_id,order_date,quantity,placed_gmv,warehouse_name\r"),
        ("f.csv", 7, "abc,13,7,2023-01-03,1,1.00,W,extra\r"),
    ]
    ex = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rows, bad = split_exports(ex)
    got = {r["line_no"]: r for r in rows.collect()}
    assert set(got) == {2, 3}
    assert got[2]["sku_id"] == "0012345" and got[2]["quantity"] == 3 and got[2]["order_date"] is None
    assert got[2]["warehouse_name"] == "North, Annex"
    assert got[3]["user_id"] is None and got[3]["placed_gmv"] is None and got[3]["warehouse_name"] == 'say "hi"'
    assert str(got[3]["order_date"]) == "2023-01-02"
    assert sorted(r["line_no"] for r in bad.collect()) == [4, 7]
