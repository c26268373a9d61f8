"""Shared column expressions and distributed statistics."""

from orderlens.functions.columns import (
    ORDER_DAY_PATTERN,
    cents,
    money_sum,
    money_sum_cents,
    month_index,
    month_label,
    nan_to_null,
    order_day,
    safe_corr,
    safe_div,
    unit_price,
    week_label,
    week_start,
    weekday_monday0,
)
from orderlens.functions.ordering import global_positions, id_spread
from orderlens.functions.stats import (
    SUMMARY_COLUMNS,
    correlation_matrix,
    describe,
    exact_quantiles,
    quantile_bins,
    quantile_row,
    value_bucket,
)

__all__ = [
    "ORDER_DAY_PATTERN",
    "SUMMARY_COLUMNS",
    "cents",
    "correlation_matrix",
    "describe",
    "exact_quantiles",
    "global_positions",
    "id_spread",
    "money_sum",
    "money_sum_cents",
    "month_index",
    "month_label",
    "nan_to_null",
    "order_day",
    "quantile_bins",
    "quantile_row",
    "safe_corr",
    "safe_div",
    "unit_price",
    "value_bucket",
    "week_label",
    "week_start",
    "weekday_monday0",
]
