"""Tables shared by reports: control totals, and analyses from grouped lines equal those from the lines."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same, close
from orderlens.operators import clv, cohorts, customers, grains, pricing, regions, trends
from orderlens.sources import read_lines
from table_files import data_dir, duck


@pytest.fixture(scope="module")
def lines(spark):
    return read_lines(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def groups(lines):
    return grains.write_line_groups(lines, tempfile.mkdtemp(prefix="groups-") + "/out")


def test_control_totals(spark, lines):
    out = tempfile.mkdtemp(prefix="grains-") + "/out"
    assert_same(grains.write_grains(lines, out), duck(data_dir("odd")), grains.BUILD_SHARED_GRAINS_SQL)
    customer = spark.read.parquet(f"{out}/customer")
    want = lines.where("user_id is not null").groupBy("user_id").agg(
        F.count_distinct("order_id").alias("o"), F.min("order_date").alias("a"), F.max("order_date").alias("z")
    )
    same = want.join(customer, "user_id").where("o = n_orders and a <=> first_order_date and z <=> last_order_date")
    assert same.count() == customer.count() == want.count()


FROM_DAYS = [trends.daily_sales, trends.monthly_sales, trends.yoy_growth, regions.calendar_sales]
FROM_VISITS = [
    customers.purchase_frequency, customers.rfm_table, customers.top_customers, customers.retention_rate, clv.customer_clv,
    trends.daily_aov, trends.aov_summary, trends.monthly_line_value, cohorts.cohort_counts, regions.regional_sales,
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: str([x for x in r if not isinstance(x, float)]))


def _same(found, expected):
    found, expected = _rows(found), _rows(expected)
    assert len(found) == len(expected) and all(close(a, b) for a, b in zip(found, expected))


def test_value_tables_made_once_give_the_same_results(lines):
    cells = cohorts.cohort_cells(lines).localCheckpoint()
    for analysis in (cohorts.cohort_counts, cohorts.cohort_retention, cohorts.cohort_gmv, cohorts.cohort_period_summary):
        _same(analysis(cells), analysis(lines))
    _same(pricing.price_opportunities(pricing.price_elasticity(lines)), pricing.price_opportunities(lines))
    _same(customers.segment_counts(customers.rfm_segments(lines)), customers.segment_counts(lines))
