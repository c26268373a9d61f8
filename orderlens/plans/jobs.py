"""Runnable jobs: one function per analysis, each taking ``(spark, data_dir)``.

``data_dir`` holds the raw tables as Parquet (``order_lines``, ``sku_catalog``,
``warehouse_sites``, ``export_lines``). Each job reads what it needs, runs the
analysis with its default parameters and returns a DataFrame. Jobs that keep
tables (loads, the SKU table, streams) write below the session's checkpoint
directory, in a new folder per run, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import (
    baskets,
    catalog,
    churn,
    clv,
    cohorts,
    correlations,
    cube,
    customers,
    demand,
    grains,
    migration,
    orders,
    pricing,
    profile,
    recommendations,
    regions,
    returns,
    sequences,
    skus,
    trends,
)
from orderlens.sources import catalog as catalog_source
from orderlens.sources import csv_exports
from orderlens.sources.order_lines import load_order_lines as write_order_lines
from orderlens.sources.order_lines import read_lines, read_raw_lines
from orderlens.sources.workspace import run_dir
from orderlens.streaming import ingest

# ---- Loading and profiling ---------------------------------------------------


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the raw order lines into a clean table and quarantine unreadable dates."""
    out = run_dir(spark, "load_order_lines")
    return write_order_lines(read_raw_lines(spark, data_dir), f"{out}/clean", f"{out}/quarantine")


def load_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw CSV export lines into typed rows and quarantine malformed lines."""
    out = run_dir(spark, "load_csv_exports")
    return csv_exports.load_csv_exports(csv_exports.read_export_lines(spark, data_dir), f"{out}/rows", f"{out}/quarantine")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.preview_rows(read_raw_lines(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sample_rows(read_raw_lines(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(read_raw_lines(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_rows(read_raw_lines(spark, data_dir))


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_types(read_lines(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_counts(read_raw_lines(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(read_lines(spark, data_dir))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_histogram(read_lines(spark, data_dir))


def value_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_density(read_lines(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_value_quantiles(read_lines(spark, data_dir))


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_monthly_customers(read_lines(spark, data_dir))


# ---- Customers ---------------------------------------------------------------


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.purchase_frequency(read_lines(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_customers(read_lines(spark, data_dir))


def heavy_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.heavy_buyers(read_lines(spark, data_dir))


def customer_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_gmv(read_lines(spark, data_dir))


def rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_table(read_lines(spark, data_dir))


def rfm_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_lines(read_lines(spark, data_dir))


def rfm_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_correlation(read_lines(spark, data_dir))


def standardize_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.standardize_rfm(read_lines(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_scores(read_lines(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_segments(read_lines(spark, data_dir))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.segment_counts(read_lines(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.approx_rfm_scores(read_lines(spark, data_dir))


def retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.retention_rate(read_lines(spark, data_dir))


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.churn_rate(read_lines(spark, data_dir))


# ---- Sales trends ------------------------------------------------------------


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_sales(read_lines(spark, data_dir))


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.weekly_sales(read_lines(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_sales(read_lines(spark, data_dir))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.sales_summary(read_lines(spark, data_dir))


def peak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.peak_periods(read_lines(spark, data_dir))


def seasonal_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.seasonal_matrix(read_lines(spark, data_dir))


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.mom_growth(read_lines(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.yoy_growth(read_lines(spark, data_dir))


def cumulative_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.cumulative_growth(read_lines(spark, data_dir))


def daily_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_aov(read_lines(spark, data_dir))


def aov_by_month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.aov_by_month_of_year(read_lines(spark, data_dir))


def yearly_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.yearly_aov(read_lines(spark, data_dir))


def aov_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.aov_summary(read_lines(spark, data_dir))


def aov_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.aov_sales_correlation(read_lines(spark, data_dir))


def monthly_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_line_value(read_lines(spark, data_dir))


# ---- SKUs --------------------------------------------------------------------


def top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return skus.top_skus(read_lines(spark, data_dir))


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return skus.abc_classes(read_lines(spark, data_dir))


def abc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return skus.abc_summary(read_lines(spark, data_dir))


def top_sku_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return skus.top_sku_monthly(read_lines(spark, data_dir))


def sku_price_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    return skus.sku_price_variability(read_lines(spark, data_dir))


def sku_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return skus.sku_growth(read_lines(spark, data_dir))


def sku_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return skus.sku_seasonality(read_lines(spark, data_dir))


def customer_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return skus.customer_value_tiers(read_lines(spark, data_dir))


def tier_sku_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return skus.tier_sku_share(read_lines(spark, data_dir))


def tier_top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return skus.tier_top_skus(read_lines(spark, data_dir))


def sku_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlations.sku_correlation(read_lines(spark, data_dir))


def top_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlations.top_correlated_pairs(read_lines(spark, data_dir))


def top_sku_daily_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlations.top_sku_daily_correlation(read_lines(spark, data_dir))


# ---- Baskets -----------------------------------------------------------------


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.order_baskets(read_lines(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    sets = baskets.frequent_itemsets(baskets.order_baskets(read_lines(spark, data_dir)))
    return baskets.drop_helper_columns(sets)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.sku_rules(read_lines(spark, data_dir))


def filtered_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.filter_rules(baskets.sku_rules(read_lines(spark, data_dir)))


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.top_rules(baskets.sku_rules(read_lines(spark, data_dir)))


def common_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.common_combinations(read_lines(spark, data_dir))


def top_sku_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.top_sku_pairs(read_lines(spark, data_dir))


def brand_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.brand_association_rules(read_lines(spark, data_dir), catalog_source.read_catalog(spark, data_dir))


# ---- Orders ------------------------------------------------------------------


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_summary(read_lines(spark, data_dir))


def order_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_size_summary(read_lines(spark, data_dir))


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_size_distribution(read_lines(spark, data_dir))


def gmv_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.gmv_by_order_size(read_lines(spark, data_dir))


def size_gmv_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.size_gmv_correlation(read_lines(spark, data_dir))


def single_vs_multi_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.single_vs_multi_unit(read_lines(spark, data_dir))


def seasonal_order_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.seasonal_order_patterns(read_lines(spark, data_dir))


def multi_item_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.multi_item_share(read_lines(spark, data_dir))


def multi_item_gmv_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.multi_item_gmv_share(read_lines(spark, data_dir))


def item_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.item_value_summary(read_lines(spark, data_dir))


def top_value_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.top_value_skus(read_lines(spark, data_dir))


def item_value_by_order_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.item_value_by_order_type(read_lines(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.box_stats(read_lines(spark, data_dir))


def sku_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.sku_diversity(read_lines(spark, data_dir))


def sku_diversity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.sku_diversity_summary(read_lines(spark, data_dir))


# ---- Cohorts, regions, lifetime value, pricing ---------------------------------


def assign_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.assign_cohorts(read_lines(spark, data_dir))


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_counts(read_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(read_lines(spark, data_dir))


def cohort_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_gmv(read_lines(spark, data_dir))


def cohort_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_period_summary(read_lines(spark, data_dir))


def regional_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions.regional_sales(read_lines(spark, data_dir))


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions.regional_performance(read_lines(spark, data_dir))


def calendar_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions.calendar_sales(read_lines(spark, data_dir))


def promotion_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions.promotion_opportunities(read_lines(spark, data_dir))


def site_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions.site_region_sales(read_lines(spark, data_dir), catalog_source.read_sites(spark, data_dir))


def customer_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.customer_clv(read_lines(spark, data_dir))


def clv_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_correlation(read_lines(spark, data_dir))


def clv_factor_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_factor_r2(read_lines(spark, data_dir))


def clv_top_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_top_factor(read_lines(spark, data_dir))


def clv_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_tiers(read_lines(spark, data_dir))


def clv_tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_tier_profile(read_lines(spark, data_dir))


def sku_price_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.sku_price_demand(read_lines(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_elasticity(read_lines(spark, data_dir))


def top_sku_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.top_sku_price_points(read_lines(spark, data_dir))


def price_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_opportunities(read_lines(spark, data_dir))


# ---- Catalog -----------------------------------------------------------------


def sku_catalog_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the catalog into a new SKU table and return its current rows."""
    return catalog_source.upsert_sku_table(spark, run_dir(spark, "sku_table"), catalog_source.read_catalog(spark, data_dir))


def sku_catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validity intervals of every catalog version and return them."""
    out = run_dir(spark, "sku_catalog_history")
    catalog_source.sku_history(catalog_source.read_catalog(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def lines_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.lines_with_catalog(read_lines(spark, data_dir), catalog_source.read_catalog(spark, data_dir))


# ---- Streams -----------------------------------------------------------------


def _stream(spark: SparkSession, data_dir: str, job: str, derived: dict, store: str | None) -> str:
    """Ingest what is new since the last run over ``store``; without one, start a new store."""
    out = store or run_dir(spark, job)
    query = ingest.run_stream(
        ingest.order_line_stream(spark, ingest.order_lines_source(data_dir)), f"{out}/store", f"{out}/checkpoint", derived
    )
    query.awaitTermination()
    return out


def stream_order_lines_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stream the order lines into a clean table of distinct rows."""
    out = _stream(spark, data_dir, "stream_order_lines_ingest", {}, store)
    return ingest.kept_lines(spark, f"{out}/store")


def stream_daily_sales(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stream the order lines and keep GMV, lines and units per day and warehouse."""
    out = _stream(spark, data_dir, "stream_daily_sales", {"daily_sales": ingest.daily_sales_delta}, store)
    return ingest.merged_daily_sales(spark, f"{out}/store")


def incremental_sku_daily(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stream the order lines and keep units and GMV per day and SKU."""
    out = _stream(spark, data_dir, "incremental_sku_daily", {"sku_daily": ingest.sku_daily_delta}, store)
    return ingest.merged_sku_daily(spark, f"{out}/store")


def incremental_customer_rfm(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stream the order lines and keep each customer's last day, lines and spend."""
    out = _stream(spark, data_dir, "incremental_customer_rfm", {"customers": ingest.customer_delta}, store)
    return ingest.merged_customers(spark, f"{out}/store")


# ---- Shared tables --------------------------------------------------------------


def build_shared_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer, order, order-by-SKU, day and SKU-by-month tables; return their control totals."""
    return grains.write_grains(read_lines(spark, data_dir), run_dir(spark, "shared_grains"))


# ---- Combined and forecast reports -----------------------------------------------


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by RFM segment at each month's end and at the end of the month before."""
    return migration.segment_migration(read_lines(spark, data_dir))


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten SKUs each customer lacks that are most often bought with those it has."""
    return recommendations.customer_recommendations(read_lines(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by month, region and category with all subtotals."""
    sources = catalog_source.read_catalog(spark, data_dir), catalog_source.read_sites(spark, data_dir)
    return cube.sales_cube(read_lines(spark, data_dir), *sources)


def sku_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foretold and actual units of every SKU in the last three months; writes the forecast of the next three."""
    return demand.sku_demand_forecast(read_lines(spark, data_dir), f"{run_dir(spark, 'sku_demand_forecast')}/coming_months")


def churn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a customer had stopped buying 90 days ago, and whether it had; writes that of all customers now."""
    return churn.churn_forecast(read_lines(spark, data_dir), f"{run_dir(spark, 'churn_forecast')}/current_customers")


def time_to_next_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers who have not returned some days after their first, second and later orders."""
    return returns.time_to_next_order(read_lines(spark, data_dir))


def buying_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's orders joined into spells parted by more than 90 days."""
    return returns.buying_spells(read_lines(spark, data_dir))


def frequent_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands that at least a fifth of all customers bought one after another."""
    histories = sequences.brand_histories(read_lines(spark, data_dir), catalog_source.read_catalog(spark, data_dir))
    return sequences.frequent_sequences(histories)


# ---- Other definitions of the same measures ------------------------------------


def purchase_frequency_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders of each customer, however many lines they have."""
    return customers.purchase_frequency(read_lines(spark, data_dir), count="orders")


def aov_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average order value by day, month of the year and year, every order weighing the same."""
    return trends.aov_per_order(read_lines(spark, data_dir))


def rfm_segments_recent_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named segments in which recent buyers are the champions."""
    return customers.rfm_segments(read_lines(spark, data_dir), rules="recent_is_high")


def cohort_gmv_line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per cohort and period that adds up to the value of all lines."""
    return cohorts.cohort_gmv(read_lines(spark, data_dir), revenue="gmv")


def sku_seasonality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strength of the twelve-month pattern of every SKU."""
    return skus.seasonal_strength(read_lines(spark, data_dir))


def order_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines without a readable date, with the original text, to repair them."""
    typed = read_lines(spark, data_dir).where(F.col("order_date").isNull())
    names = ["order_id", "user_id", "raw_order_date", "sku_id", "quantity", "placed_gmv", "warehouse_name", "exported_at"]
    return typed.select(*names)


def export_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed lines of the raw export files, to repair them."""
    return csv_exports.split_exports(csv_exports.read_export_lines(spark, data_dir))[1]
