"""Every analysis with an independent SQL statement matches DuckDB on the same tables.

The ``odd`` tables hold nulls, repeated rows, repeated keys and junk values;
``sf0.001`` is a clean small sample.
"""

from __future__ import annotations

import importlib

import pytest

from compare import assert_same
from table_files import data_dir, duck
from orderlens.sources import read_lines, read_raw_lines

RAW_INPUT = {"preview_rows", "null_counts", "duplicate_rows", "distinct_counts"}

CASES = {
    "customers": [
        "purchase_frequency", "customer_gmv", "heavy_buyers", "top_customers", "rfm_table", "rfm_lines",
        "rfm_scores", "rfm_segments", "segment_counts", "retention_rate", "churn_rate", "standardize_rfm",
        "rfm_correlation",
    ],
    "trends": [
        "daily_sales", "weekly_sales", "monthly_sales", "sales_summary", "peak_periods", "seasonal_matrix",
        "mom_growth", "yoy_growth", "cumulative_growth", "daily_aov", "aov_by_month_of_year", "yearly_aov",
        "aov_summary", "aov_sales_correlation", "monthly_line_value",
    ],
    "orders": [
        "order_summary", "order_size_summary", "order_size_distribution", "gmv_by_order_size",
        "size_gmv_correlation", "single_vs_multi_unit", "seasonal_order_patterns", "multi_item_share",
        "multi_item_gmv_share", "item_value_summary", "top_value_skus", "item_value_by_order_type", "box_stats",
        "sku_diversity", "sku_diversity_summary",
    ],
    "skus": [
        "top_skus", "abc_classes", "abc_summary", "top_sku_monthly", "sku_price_variability", "sku_growth",
        "customer_value_tiers", "tier_sku_share", "tier_top_skus",
    ],
    "pricing": ["sku_price_demand", "price_elasticity", "top_sku_price_points", "price_opportunities"],
    "cohorts": ["assign_cohorts", "cohort_counts", "cohort_retention", "cohort_gmv", "cohort_period_summary"],
    "regions": ["regional_sales", "regional_performance", "calendar_sales", "promotion_opportunities"],
    "clv": ["customer_clv", "clv_correlation", "clv_factor_r2", "clv_tiers", "clv_tier_profile"],
    "profile": [
        "preview_rows", "null_counts", "duplicate_rows", "column_types", "distinct_counts", "describe_numeric",
        "value_histogram", "value_density",
    ],
    "baskets": ["order_baskets", "common_combinations", "top_sku_pairs"],
    "correlations": ["sku_correlation", "top_correlated_pairs", "top_sku_daily_correlation"],
}

PARAMS = [(m, n) for m, names in CASES.items() for n in names]


@pytest.fixture(scope="module")
def inputs(spark):
    out = {}
    for folder in ("odd", "sf0.001"):
        path = data_dir(folder)
        out[folder] = (read_lines(spark, path), read_raw_lines(spark, path), duck(path))
    return out


@pytest.mark.parametrize("module,name", PARAMS, ids=[n for _, n in PARAMS])
def test_matches_independent_sql(inputs, module, name):
    mod = importlib.import_module(f"orderlens.operators.{module}")
    for folder in ("odd",) if name not in ("rfm_scores", "abc_classes", "price_elasticity") else ("odd", "sf0.001"):
        lines, raw, con = inputs[folder]
        df = getattr(mod, name)(raw if name in RAW_INPUT else lines)
        assert_same(df, con, getattr(mod, name.upper() + "_SQL"), rel=1e-7, abs_=1e-6)


def test_site_region_sales(spark, inputs):
    from orderlens.operators import regions
    from orderlens.sources.catalog import read_sites

    lines, _, con = inputs["odd"]
    df = regions.site_region_sales(lines, read_sites(spark, data_dir("odd")))
    assert_same(df, con, regions.SITE_REGION_SALES_SQL, rel=1e-7)


def test_catalog_queries(spark, inputs):
    from orderlens.operators import catalog
    from orderlens.sources.catalog import read_catalog, sku_history

    lines, _, con = inputs["odd"]
    cat = read_catalog(spark, data_dir("odd"))
    assert_same(catalog.lines_with_catalog(lines, cat), con, catalog.LINES_WITH_CATALOG_SQL, rel=1e-9)
    assert_same(sku_history(cat), con, catalog.SKU_CATALOG_HISTORY_SQL, rel=1e-9)
