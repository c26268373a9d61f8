"""Multi-table report runs: the whole batch analysis, the dashboard views
with user parameters, and the value report.

Each run first collapses the order lines once, to one row per SKU of an order, per
order and per day (``orderlens.operators.grains``), and every analysis reads the
smallest of these tables that it can be made from. Only profiles of the raw table and
analyses of single lines' prices read the lines themselves, two or three columns each.
Report tables are written as Parquet below a new folder of the session's checkpoint
directory; a run returns a manifest with one row per table: its name, row count and path.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import (
    baskets,
    clv,
    cohorts,
    correlations,
    customers,
    orders,
    pricing,
    profile,
    regions,
    skus,
    trends,
)
from orderlens.operators.grains import write_line_groups
from orderlens.sources.catalog import read_sites
from orderlens.sources.order_lines import read_lines, read_raw_lines
from orderlens.sources.workspace import run_dir

Report = Callable[[], DataFrame]


def write_reports(spark: SparkSession, job: str, reports: dict[str, Report]) -> DataFrame:
    """Write each report table and return the manifest ``report, n_rows, path``."""
    out = run_dir(spark, job)
    rows = []
    for name, build in reports.items():
        path = f"{out}/{name}"
        build().write.mode("errorifexists").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "report string, n_rows bigint, path string")


def _write_orders(spark: SparkSession, items: DataFrame) -> DataFrame:
    """Every order with its SKUs, written once for all analyses of order shape and baskets."""
    path = f"{run_dir(spark, 'order_summary')}/orders"
    orders.orders_with_skus(items).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _write_pairs(spark: SparkSession, per_order: DataFrame) -> DataFrame:
    """The totals of every SKU pair, written once for pair counts and correlations."""
    path = f"{run_dir(spark, 'sku_pairs')}/pairs"
    baskets.pair_totals(per_order).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def batch_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles, customers, trends, SKUs, baskets and order shape, from the raw
    order-line table to every report table."""
    raw = read_raw_lines(spark, data_dir)
    lines = read_lines(spark, data_dir)
    shared = write_line_groups(lines, run_dir(spark, "line_groups"))
    per_order = _write_orders(spark, shared.items)
    pairs = _write_pairs(spark, per_order)
    reports: dict[str, Report] = {
        "null_counts": lambda: profile.null_counts(raw),
        "duplicate_rows": lambda: profile.duplicate_rows(raw),
        "distinct_counts": lambda: profile.distinct_counts(raw),
        "describe_numeric": lambda: profile.describe_numeric(lines),
        "purchase_frequency": lambda: customers.purchase_frequency(shared.visits),
        "customer_gmv": lambda: customers.customer_gmv(shared.visits),
        "rfm_scores": lambda: customers.rfm_scores(shared.visits),
        "retention_rate": lambda: customers.retention_rate(shared.visits),
        "churn_rate": lambda: customers.churn_rate(shared.visits),
        "daily_sales": lambda: trends.daily_sales(shared.days),
        "weekly_sales": lambda: trends.weekly_sales(shared.days),
        "monthly_sales": lambda: trends.monthly_sales(shared.days),
        "sales_summary": lambda: trends.sales_summary(shared.days),
        "peak_periods": lambda: trends.peak_periods(shared.days),
        "seasonal_matrix": lambda: trends.seasonal_matrix(shared.days),
        "mom_growth": lambda: trends.mom_growth(shared.days),
        "yoy_growth": lambda: trends.yoy_growth(shared.days),
        "cumulative_growth": lambda: trends.cumulative_growth(shared.days),
        "daily_aov": lambda: trends.daily_aov(shared.visits),
        "aov_by_month_of_year": lambda: trends.aov_by_month_of_year(shared.visits),
        "yearly_aov": lambda: trends.yearly_aov(shared.visits),
        "aov_summary": lambda: trends.aov_summary(shared.visits),
        "aov_sales_correlation": lambda: trends.aov_sales_correlation(shared.visits),
        "top_skus": lambda: skus.top_skus(shared.items),
        "sku_diversity": lambda: orders.sku_diversity(per_order),
        "abc_classes": lambda: skus.abc_classes(shared.items),
        "abc_summary": lambda: skus.abc_summary(shared.items),
        "top_sku_monthly": lambda: skus.top_sku_monthly(shared.items),
        "sku_correlation": lambda: correlations.sku_correlation(per_order, pairs),
        "top_correlated_pairs": lambda: correlations.top_correlated_pairs(per_order, pairs=pairs),
        "sku_growth": lambda: skus.sku_growth(shared.items),
        "sku_seasonality": lambda: skus.sku_seasonality(shared.items),
        "sku_price_variability": lambda: skus.sku_price_variability(lines),
        "customer_value_tiers": lambda: skus.customer_value_tiers(shared.visits),
        "tier_top_skus": lambda: skus.tier_top_skus(shared.items),
        "association_rules": lambda: baskets.sku_rules(per_order),
        "common_combinations": lambda: baskets.common_combinations(lines),
        "top_sku_pairs": lambda: baskets.top_sku_pairs(pairs),
        "order_size_summary": lambda: orders.order_size_summary(per_order),
        "order_size_distribution": lambda: orders.order_size_distribution(per_order),
        "gmv_by_order_size": lambda: orders.gmv_by_order_size(per_order),
        "size_gmv_correlation": lambda: orders.size_gmv_correlation(per_order),
        "single_vs_multi_unit": lambda: orders.single_vs_multi_unit(per_order),
        "seasonal_order_patterns": lambda: orders.seasonal_order_patterns(shared.visits),
        "multi_item_share": lambda: orders.multi_item_share(per_order),
        "multi_item_gmv_share": lambda: orders.multi_item_gmv_share(per_order),
        "item_value_summary": lambda: orders.item_value_summary(lines),
        "top_value_skus": lambda: orders.top_value_skus(lines),
        "item_value_by_order_type": lambda: orders.item_value_by_order_type(lines),
        "box_stats": lambda: orders.box_stats(lines),
    }
    return write_reports(spark, "batch_sales_report", reports)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 10,
    min_support: float = 0.02,
    min_confidence: float = 0.5,
    min_lift: float = 1.0,
) -> DataFrame:
    """The eight dashboard views (overview, customers, trends, products,
    baskets, orders, correlation, prices) recomputed with the user's choices."""
    raw = read_raw_lines(spark, data_dir)
    lines = read_lines(spark, data_dir)
    shared = write_line_groups(lines, run_dir(spark, "line_groups"))
    per_order = _write_orders(spark, shared.items)
    pairs = _write_pairs(spark, per_order)

    @cache
    def rules() -> DataFrame:
        path = f"{run_dir(spark, 'dashboard_rules')}/rules"
        baskets.sku_rules(per_order, min_support=min_support).write.parquet(path)
        return spark.read.parquet(path)

    reports: dict[str, Report] = {
        "overview_preview": lambda: profile.preview_rows(raw),
        "overview_nulls": lambda: profile.null_counts(raw),
        "overview_summary": lambda: profile.describe_numeric(lines),
        "overview_histogram": lambda: profile.value_histogram(lines),
        "customers_top": lambda: customers.top_customers(shared.visits, top_n),
        "customers_rfm": lambda: customers.rfm_scores(shared.visits),
        "customers_retention": lambda: customers.retention_rate(shared.visits),
        "customers_churn": lambda: customers.churn_rate(shared.visits),
        "trends_daily": lambda: trends.daily_sales(shared.days),
        "trends_weekly": lambda: trends.weekly_sales(shared.days),
        "trends_monthly": lambda: trends.monthly_sales(shared.days),
        "trends_yoy": lambda: trends.yoy_growth(shared.days),
        "trends_aov": lambda: trends.daily_aov(shared.visits),
        "trends_line_value": lambda: trends.monthly_line_value(shared.visits),
        "products_top": lambda: skus.top_skus(shared.items, top_n),
        "products_abc": lambda: skus.abc_summary(shared.items),
        "products_tiers": lambda: skus.tier_top_skus(shared.items),
        "products_monthly": lambda: skus.top_sku_monthly(shared.items),
        "baskets_rules": lambda: baskets.filter_rules(rules(), min_confidence, min_lift),
        "baskets_top_rules": lambda: baskets.top_rules(rules(), 5),
        "orders_multi_item": lambda: orders.multi_item_share(per_order),
        "orders_gmv_share": lambda: orders.multi_item_gmv_share(per_order),
        "orders_pairs": lambda: baskets.top_sku_pairs(pairs, top_n),
        "correlation_daily": lambda: correlations.top_sku_daily_correlation(shared.items, top_n),
        "correlation_pairs": lambda: correlations.top_correlated_pairs(per_order, top_n, pairs=pairs),
        "prices_variability": lambda: skus.sku_price_variability(lines, top_n),
        "prices_growth": lambda: skus.sku_growth(shared.items, top_n),
        "prices_seasonality": lambda: skus.sku_seasonality(shared.items, top_n),
        "prices_unit_values": lambda: orders.item_value_summary(lines),
        "prices_box": lambda: orders.box_stats(lines),
    }
    return write_reports(spark, "dashboard_refresh", reports)


def notebook_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts, regions, promotions, lifetime value and price sensitivity."""
    lines = read_lines(spark, data_dir)
    shared = write_line_groups(lines, run_dir(spark, "line_groups"))
    sites = read_sites(spark, data_dir)

    @cache
    def shared_table(name: str) -> DataFrame:
        """A table that several reports are made from, written when the first of them is."""
        build, source = {
            "segments": (customers.rfm_segments, shared.visits),
            "cohorts": (cohorts.cohort_cells, lines),
            "elasticity": (pricing.price_elasticity, lines),
        }[name]
        path = f"{run_dir(spark, 'value_tables')}/{name}"
        build(source).write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    reports: dict[str, Report] = {
        "rfm_segments": lambda: shared_table("segments"),
        "segment_counts": lambda: customers.segment_counts(shared_table("segments")),
        "standardize_rfm": lambda: customers.standardize_rfm(shared.visits),
        "rfm_correlation": lambda: customers.rfm_correlation(shared.visits),
        "cohort_counts": lambda: cohorts.cohort_counts(shared_table("cohorts")),
        "cohort_retention": lambda: cohorts.cohort_retention(shared_table("cohorts")),
        "cohort_gmv": lambda: cohorts.cohort_gmv(shared_table("cohorts")),
        "cohort_period_summary": lambda: cohorts.cohort_period_summary(shared_table("cohorts")),
        "regional_performance": lambda: regions.regional_performance(shared.visits),
        "site_region_sales": lambda: regions.site_region_sales(shared.visits, sites),
        "calendar_sales": lambda: regions.calendar_sales(shared.days),
        "promotion_opportunities": lambda: regions.promotion_opportunities(shared.days),
        "customer_clv": lambda: clv.customer_clv(shared.visits),
        "clv_correlation": lambda: clv.clv_correlation(shared.visits),
        "clv_factor_r2": lambda: clv.clv_factor_r2(shared.visits),
        "clv_top_factor": lambda: clv.clv_top_factor(shared.visits),
        "clv_tier_profile": lambda: clv.clv_tier_profile(shared.visits),
        "price_elasticity": lambda: shared_table("elasticity"),
        "top_sku_price_points": lambda: pricing.top_sku_price_points(lines),
        "price_opportunities": lambda: pricing.price_opportunities(shared_table("elasticity")),
    }
    return write_reports(spark, "notebook_value_report", reports)
