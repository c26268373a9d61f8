"""Structured Streaming ingestion and incremental aggregates of order lines."""

from orderlens.streaming.ingest import (
    apply_batch,
    customer_delta,
    daily_sales_delta,
    kept_lines,
    merged_customers,
    merged_daily_sales,
    merged_sku_daily,
    order_line_stream,
    order_lines_source,
    run_stream,
    sku_daily_delta,
)

__all__ = [
    "apply_batch",
    "customer_delta",
    "daily_sales_delta",
    "kept_lines",
    "merged_customers",
    "merged_daily_sales",
    "merged_sku_daily",
    "order_line_stream",
    "order_lines_source",
    "run_stream",
    "sku_daily_delta",
]
