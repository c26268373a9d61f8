"""Alternative definitions and odd cases, checked by hand on a few made-up order lines."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.operators import cohorts, customers, trends
from orderlens.sources import csv_exports
from orderlens.sources.order_lines import RAW_COLUMNS, RAW_SCHEMA, type_lines

# order, customer, day, SKU, units, value
ROWS = [
    (1, 7, "2023-01-05", "a", 2, 10.0),
    (1, 7, "2023-01-05", "b", 1, 20.0),
    (2, 7, "2023-02-01 10:00:00", "a", 1, 6.0),
    (3, None, "2023-03-01", "a", 3, 9.0),
    (4, 8, "2023-01-05\n", "c", 1, 100.0),
]


@pytest.fixture(scope="module")
def lines(spark):
    values = dict(warehouse_name="w", exported_at=dt.datetime(2023, 5, 1))
    names = ["order_id", "user_id", "order_date", "sku_id", "quantity", "placed_gmv"]
    rows = [tuple({**values, **dict(zip(names, r))}[c] for c in RAW_COLUMNS) for r in ROWS]
    return type_lines(spark.createDataFrame(rows, RAW_SCHEMA))


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_a_line_break_makes_a_date_unreadable(lines):
    assert [r.order_id for r in lines.where("order_date is null").collect()] == [4]


def test_distinct_orders(lines):
    assert rows(customers.purchase_frequency(lines, count="orders")) == {(7, 2), (8, 1)}


def test_orders_weigh_the_same(lines):
    assert rows(trends.aov_per_order(lines)) == {
        ("day", "2023-01-05", 30.0, 1), ("day", "2023-02-01", 6.0, 1), ("day", "2023-03-01", 9.0, 1),
        ("month_of_year", "01", 30.0, 1), ("month_of_year", "02", 6.0, 1), ("month_of_year", "03", 9.0, 1),
        ("year", "2023", 15.0, 3),
    }


def test_line_totals_count_once(lines):
    assert rows(cohorts.cohort_gmv(lines, revenue="gmv")) == {("2023-01", 0, 30.0, 30.0), ("2023-01", 1, 6.0, 6.0)}


def test_lines_of_a_file_without_header_are_malformed(spark):
    made_up = [("a", 1, "order_id,sku_id"), ("a", 2, "1,x"), ("a", 3, "1"), ("b", 2, "1,x"), ("b", 3, "")]
    good, malformed = csv_exports.split_exports(spark.createDataFrame(made_up, "file_name string, line_no long, line string"))
    assert rows(malformed) == {("a", 3, "1"), ("b", 2, "1,x")} and good.count() == 1
