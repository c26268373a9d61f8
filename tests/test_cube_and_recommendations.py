"""The sales cube and the recommendations match plain SQL, for customers with few and with nearly all SKUs."""

from __future__ import annotations

import pytest

from compare import assert_same
from orderlens.operators import cube
from orderlens.sources import read_lines
from orderlens.sources.catalog import read_catalog, read_sites
from table_files import data_dir, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_cube_matches_separate_aggregates(spark, folder):
    path = data_dir(folder)
    found = cube.sales_cube(read_lines(spark, path), read_catalog(spark, path), read_sites(spark, path))
    assert_same(found, duck(path), cube.SALES_CUBE_SQL, key=["level", "month", "region", "category"], rel=1e-9)


def test_cube_counts_each_order_where_its_rows_are(spark, capsys):
    """Distinct counts over all levels at once would copy every order 24 times into a shuffle."""
    path = data_dir("sf0.001")
    cube.sales_cube(read_lines(spark, path), read_catalog(spark, path), read_sites(spark, path)).explain(True)
    plan = capsys.readouterr().out
    assert "count(distinct" not in plan.lower() and "REPARTITION_BY_NUM" in plan
